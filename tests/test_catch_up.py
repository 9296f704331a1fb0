"""Bounded catch-up runs store their own rows only, and are merged into the table together."""

import pytest
from pyspark.sql import functions as F

from lakeferry.jobs import upsert
from lakeferry.jobs.maintenance import catch_up
from lakeferry.jobs.replicate import run_mapping
from lakeferry.sinks.files import FileTarget
from test_jobs import TARGET_BEFORE, frame, mapping, workspace

PENDING = [
    (12, "moved", "2023-04-25 10:00:00", "2023-04-22 01:00:00"),
    (13, "b1", "2023-04-19 10:00:00", "2023-04-22 02:00:00"),
    (13, "b2", "2023-04-21 10:00:00", "2023-04-22 03:00:00"),
    (20, "new", "2023-04-19 11:00:00", "2023-04-22 04:00:00"),
    (16, "alone", "2023-04-26 11:00:00", "2023-04-22 05:00:00"),
    (None, "no key", "2023-04-19 11:00:00", "2023-04-22 06:00:00"),
    (None, "no key", "2023-04-19 11:00:00", "2023-04-22 07:00:00"),
]
AFTER = ["alone", "b2", "c", "d", "moved", "new", "no key", "no key"]


def payloads(df):
    return sorted(r.payload for r in df.select("payload").collect())


def prepared(spark, folder, strategy=True):
    m = mapping(strategy=strategy)
    ws = workspace(spark, folder, frame(spark, PENDING), m)
    target = ws.target(m)
    before = frame(spark, TARGET_BEFORE, partitioned=strategy)
    (target.overwrite_partitions if strategy else target.overwrite)(before)
    return m, ws, target


@pytest.mark.parametrize("strategy", [True, False])
def test_the_table_is_rewritten_once_whatever_the_number_of_runs(spark, scratch_dir, monkeypatch, strategy):
    m, ws, target = prepared(spark, scratch_dir, strategy)
    writes = []
    for owner, name in ((FileTarget, "overwrite_partitions"), (upsert, "replace_table")):
        def counted(*args, _write=getattr(owner, name), **options):
            writes.append(1)
            return _write(*args, **options)
        monkeypatch.setattr(owner, name, counted)
    outcomes = catch_up(ws, m, max_rows=1)
    assert [o.replicated_record_count for o in outcomes] == [1] * len(PENDING) + [0]
    assert len(writes) == 1
    assert payloads(target.read(spark)) == payloads(spark.read.parquet(target.path)) == AFTER


def test_a_stopped_catch_up_loses_nothing(spark, scratch_dir):
    m, ws, target = prepared(spark, scratch_dir)
    with pytest.raises(RuntimeError):
        catch_up(ws, m, max_rows=1, max_runs=3)
    # Readers see the rows of finished runs, and the next run merges them before its own.
    assert payloads(target.read(spark)) == ["b2", "c", "d", "e", "moved"]
    run_mapping(ws, m, moves=True)
    assert payloads(target.read(spark)) == payloads(spark.read.parquet(target.path)) == AFTER
    assert target.read(spark).where(F.col("id") == 13).count() == 1
