"""Deleted source rows, and a run history that stays short.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeferry.history import compact_log, moved_events, resume_watermark
from lakeferry.history.events import EVENT_COLUMNS, EVENT_SCHEMA, FAILED, LOADED, START, RunLog
from lakeferry.jobs.context import Rejected, Workspace
from lakeferry.jobs.deletes import propagate_deletes
from lakeferry.plans.purchase_log import version_history
from lakeferry.plans.runs import mapping_run_summary
from lakeferry.sources.catalog import DataFrameCatalog
from lakeferry.spec import Endpoint, Mapping, PartitionColumn


@pytest.mark.parametrize("partitioned", [True, False])
def test_deleted_keys_leave_the_target(spark, scratch_dir, partitioned):
    mapping = Mapping(1, Endpoint("mysql", "", None, "t", ("id",)), Endpoint("file_system", "", None, "t", ("id",)), "U", "id", True,
                      (PartitionColumn("p", "v"),) if partitioned else ())
    source = {"t": spark.range(1, 4)}
    ws = Workspace(spark, DataFrameCatalog(spark, {"t": lambda: source["t"]}), RunLog(spark, f"{scratch_dir}/history"),
                   spark.createDataFrame([(1, "2023-01-01 00:00:00")], "mapping_id int, cdc_column_max_value string"),
                   file_path=lambda ep: f"{scratch_dir}/t", staging=f"{scratch_dir}/staging")
    target = ws.target(mapping)
    target.overwrite(spark.createDataFrame([(1, "old", "a"), (1, "old", "a"), (2, "x", "b"), (8, "x", "b"), (9, "x", "c"), (9, "x", None), (None, "x", None)], "id long, v string, p string"))
    untouched = os.listdir(f"{target.path}/p=a") if partitioned else None
    assert propagate_deletes(ws, mapping).replicated_record_count == 3
    assert propagate_deletes(ws, mapping).replicated_record_count == 0
    assert sorted(((r.id or 0), r.p) for r in target.read(spark).collect()) == [(0, None), (1, "a"), (1, "a"), (2, "b")]
    if partitioned:
        assert os.listdir(f"{target.path}/p=a") == untouched and not os.path.exists(f"{target.path}/p=c")
    assert resume_watermark(ws.history.events(), ws.mappings).first().origin == "configured"
    source["t"] = spark.range(0)
    with pytest.raises(Rejected):
        propagate_deletes(ws, mapping)


def test_compacted_history_serves_later_runs(spark, scratch_dir):
    log = RunLog(spark, f"{scratch_dir}/log")
    for mapping_id, last in ((1, LOADED), (1, FAILED), (2, LOADED), (2, None)):
        run = log.start_run(mapping_id)
        run.record("EXTRACTED", cols=["id"], count=5)
        if last:
            run.record(last, watermark="2023-01-02 00:00:00", count=5, duration_ms=7)
            run.record(last, watermark="2023-01-02 00:00:00", count=5, duration_ms=7)
    mappings = spark.createDataFrame([(1, None, "U"), (2, None, "I")], "mapping_id int, cdc_column_max_value string, cdc_type string")
    before = log.events().collect()

    def views():
        return [sorted(map(str, f(log.events(), mappings).collect())) for f in (resume_watermark, mapping_run_summary)]

    expected = views()
    # A compaction that stopped after it had moved events, and before the log was replaced.
    spark.createDataFrame([min(r for r in before if r.status == START)], EVENT_SCHEMA).write.parquet(f"{log.moved_path}/upto=1-a")
    for _ in range(2):
        compact_log(log)
        assert views() == expected
        assert sorted(map(str, log.events().union(moved_events(log)).select(EVENT_COLUMNS).collect())) == sorted(map(str, before))
    assert sorted(r.status for r in log.events().collect() if r.status != LOADED) == ["EXTRACTED", FAILED, FAILED, START]
    run = RunLog(spark, log.path).start_run(1)
    assert run.log.events().agg(F.max("event_id")).first()[0] > max(r.event_id for r in before)


def test_each_moment_has_one_version(spark):
    days = [None, "2023-01-05", "2023-01-09", "2023-03-01", "2023-03-01", "2023-06-30"]
    rows = [(1, s, 0, d and dt.datetime.fromisoformat(d)) for s, d in zip("abcdef", days)] * 2 + [(2, None, None, None)]
    log = spark.createDataFrame(rows, "id long, status_id string, transaction_id long, updated_at timestamp_ntz")
    found = sorted((r.id, str(r.updated_at or ""), r.status_id, str(r.valid_to or ""), r.is_current) for r in version_history(log).collect())
    at = [f"{d} 00:00:00" if d else "" for d in days]
    assert found == [(1, at[0], "a", at[1], False), (1, at[1], "b", at[2], False), (1, at[2], "c", at[3], False),
                     (1, at[3], "e", at[5], False), (1, at[5], "f", "", True), (2, "", None, "", True)]
