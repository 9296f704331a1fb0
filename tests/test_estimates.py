"""Approximate reports against exact answers, and the failure model against a majority-class guess."""

import math

from conftest import data_dir
from lakeferry.plans import reports as R
from oracle import duck, sql_text


def test_duration_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.1")
    got = {r.mapping_id: r for r in R.report_run_duration_quantiles(spark, root).collect()}
    exact_sql = sql_text("lakeferry.plans", "approx_run_duration_quantiles").replace(
        "quantile_disc(duration_ms, 0.5)::BIGINT AS p50_ms, quantile_disc(duration_ms, 0.95)::BIGINT AS p95_ms",
        "list_sort(list(duration_ms)) AS sorted_ms, 0 AS unused")
    _, rows = duck(root, exact_sql)
    assert rows
    for mapping_id, n, values, _ in rows:
        assert got[mapping_id].loaded_runs == n
        for q, value in ((0.5, got[mapping_id].p50_ms), (0.95, got[mapping_id].p95_ms)):
            ranks = [i for i, v in enumerate(values) if v == value]
            assert ranks, "an approximate quantile must be one of the values"
            slack = max(0.01 * n, 1.0)
            assert any(abs(i - q * (n - 1)) <= slack for i in ranks)


def test_distinct_ids_within_five_percent(spark):
    root = data_dir("sf0.1")
    got = {r.pt_created_at: r for r in R.report_distinct_ids_per_partition(spark, root).collect()}
    _, rows = duck(root, "SELECT pt_created_at, count(*), count(DISTINCT id) FROM users_replica GROUP BY 1")
    assert len(got) == len(rows)
    for day, n, distinct in rows:
        assert got[day].rows == n
        assert abs(got[day].distinct_ids_est - distinct) <= 0.05 * distinct


def test_failure_model_ranks_held_out_runs(spark):
    """On the latest runs, unseen in training, failing runs score above loaded ones (AUC), and the
    predictions beat always answering the outcome most common in training."""
    root = data_dir("sf0.1")
    held_out = R.report_run_failure_model(spark, root).collect()
    assert held_out
    failed = [r.failure_probability for r in held_out if r.failed_or_stalled]
    loaded = [r.failure_probability for r in held_out if not r.failed_or_stalled]
    assert failed and loaded
    pairs = sum((f > ok) + 0.5 * (f == ok) for f in failed for ok in loaded)
    auc = pairs / (len(failed) * len(loaded))
    assert auc >= 0.75
    accuracy = sum(r.predicted_failure == r.failed_or_stalled for r in held_out) / len(held_out)
    assert accuracy > len(loaded) / len(held_out)
