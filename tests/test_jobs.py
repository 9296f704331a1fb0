"""Replication jobs end to end on small made-up tables, in a fresh folder per case."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeferry.history.events import EVENT_SCHEMA, RunLog
from lakeferry.history.status import run_status_current
from lakeferry.jobs.context import Rejected, Workspace
from lakeferry.jobs.maintenance import monthly_backfill
from lakeferry.jobs.replicate import run_mapping
from lakeferry.sinks.files import FileTarget
from lakeferry.sources.catalog import DataFrameCatalog
from lakeferry.spec import Endpoint, Mapping, PartitionColumn

SCHEMA = "id int, payload string, created_at timestamp_ntz, updated_at timestamp_ntz"
TARGET_SCHEMA = SCHEMA + ", pt_created_at date"


def ts(text):
    return dt.datetime.fromisoformat(text)


def mapping(mode="U", watermark="2023-04-21 19:17:28", strategy=True, keys=("id",), fmt="parquet"):
    return Mapping(
        mapping_id=1,
        source=Endpoint("mysql", "jdbc:mysql://db.example.invalid", "app", "users", keys),
        target=Endpoint("file_system", "unused", "lake", "users", keys, fmt=fmt),
        mode=mode, cdc_column="updated_at", is_ever_success=True,
        partition_strategy=(PartitionColumn("pt_created_at", "to_date(created_at)"),) if strategy else (),
        configured_watermark=watermark,
    )


def workspace(spark, folder, source, m):
    mappings = spark.createDataFrame([(m.mapping_id, m.configured_watermark)], "mapping_id int, cdc_column_max_value string")
    return Workspace(spark=spark, catalog=DataFrameCatalog(spark, {"users": source}),
                     history=RunLog(spark, os.path.join(folder, "history")), mappings=mappings,
                     file_path=lambda ep: os.path.join(folder, "lake", ep.object_name),
                     staging=os.path.join(folder, "staging"))


# Shape of a real upsert: two rows of one day updated, one new row on another day, one row at the watermark.
TARGET_BEFORE = [
    (12, "a", "2023-04-19 10:00:00", "2023-04-20 10:03:19"),
    (13, "b", "2023-04-19 10:00:00", "2023-04-20 10:03:19"),
    (14, "c", "2023-04-19 10:00:00", "2023-04-21 19:16:13"),
    (15, "d", "2023-04-19 10:00:00", "2023-04-21 19:16:13"),
    (16, "e", "2023-04-21 09:00:00", "2023-04-21 19:17:28"),
]
SOURCE = [
    (12, "a", "2023-04-19 10:00:00", "2023-04-20 10:03:19"),
    (13, "b", "2023-04-19 10:00:00", "2023-04-20 10:03:19"),
    (14, "c2", "2023-04-19 10:00:00", "2023-04-21 19:21:15"),
    (15, "d2", "2023-04-19 10:00:00", "2023-04-21 19:21:15"),
    (16, "e", "2023-04-21 09:00:00", "2023-04-21 19:17:28"),
    (17, "f", "2023-04-21 11:00:00", "2023-04-21 19:20:46"),
    (18, "late", "2023-04-22 08:00:00", None),
]


def frame(spark, rows, partitioned=False):
    data = [(i, p, ts(c), ts(u) if u else None) for i, p, c, u in rows]
    df = spark.createDataFrame(data, SCHEMA)
    return df.withColumn("pt_created_at", F.to_date("created_at")) if partitioned else df


def test_golden_upsert_and_replay(spark, scratch_dir):
    m = mapping()
    source = frame(spark, SOURCE)
    ws = workspace(spark, scratch_dir, source, m)
    target = ws.target(m)
    target.overwrite_partitions(frame(spark, TARGET_BEFORE, partitioned=True))
    schema = spark.createDataFrame([], TARGET_SCHEMA).schema
    out = run_mapping(ws, m, target_schema=schema)
    assert out.replicated_record_count == 3
    assert out.watermark.startswith("2023-04-21 19:21:15")
    after = {r.id: r.payload for r in target.read(spark, schema).collect()}
    assert after == {12: "a", 13: "b", 14: "c2", 15: "d2", 16: "e", 17: "f"}
    # A replay from the same watermark changes nothing.
    history = spark.read.schema(EVENT_SCHEMA).parquet(os.path.join(scratch_dir, "history"))
    assert [r.status for r in run_status_current(history).collect()] == ["LOADED"]
    ws2 = workspace(spark, scratch_dir + "-replay", source, m)
    FileTarget(ws2.target(m).path, "parquet", ("pt_created_at",)).overwrite_partitions(target.read(spark, schema))
    run_mapping(ws2, m, target_schema=schema)
    again = {r.id: r.payload for r in ws2.target(m).read(spark, schema).collect()}
    assert again == after


def test_empty_batch_changes_nothing_and_carries_watermark(spark, scratch_dir):
    m = mapping(watermark="2030-01-01 00:00:00")
    ws = workspace(spark, scratch_dir, frame(spark, SOURCE), m)
    out = run_mapping(ws, m)
    assert out.replicated_record_count == 0
    assert out.watermark.startswith("2030-01-01 00:00:00")
    assert not ws.target(m).exists(spark)


def test_moves_remove_old_partition_rows_and_drop_empty_partitions(spark, scratch_dir):
    m = mapping()
    moved = [(14, "c", "2023-04-18 10:00:00", "2023-04-20 10:00:00")]  # id 14 sits alone on another day
    source = frame(spark, SOURCE)
    ws = workspace(spark, scratch_dir, source, m)
    target = ws.target(m)
    target.overwrite_partitions(frame(spark, TARGET_BEFORE + moved, partitioned=True))
    schema = spark.createDataFrame([], TARGET_SCHEMA).schema
    run_mapping(ws, m, moves=True, target_schema=schema)
    rows = target.read(spark, schema).collect()
    assert sorted(r.id for r in rows) == [12, 13, 14, 15, 16, 17]
    assert not os.path.exists(os.path.join(target.path, "pt_created_at=2023-04-18"))


def test_unpartitioned_upsert_keeps_previous_version_beside(spark, scratch_dir):
    m = mapping(strategy=False)
    ws = workspace(spark, scratch_dir, frame(spark, SOURCE), m)
    target = ws.target(m)
    target.append(frame(spark, TARGET_BEFORE + TARGET_BEFORE[:1]))
    schema = spark.createDataFrame([], SCHEMA).schema
    run_mapping(ws, m, target_schema=schema)
    ids = sorted(r.id for r in target.read(spark, schema).collect())
    assert ids == [12, 12, 13, 14, 15, 16, 17]
    kept = [p for p in os.listdir(os.path.dirname(target.path)) if ".prev-" in p]
    assert len(kept) == 1


def test_csv_target_round_trip_is_exact(spark, scratch_dir):
    # Made-up odd text: quotes, commas, newlines, spaces, empty strings, non-Latin letters and leading zeros.
    odd = [(1, 'say "hi", then\nleave', "2023-04-19 10:00:00.123456", "2023-04-22 00:00:00.000001"),
           (2, "", "2023-04-19 10:00:00", "2023-04-22 00:00:01"),
           (3, "  padded  ", "2023-04-20 10:00:00", "2023-04-22 00:00:02"),
           (4, "Ünïcödé 名前", "2023-04-20 10:00:00", "2023-04-22 00:00:03"),
           (5, "00123", "2023-04-20 10:00:00", "2023-04-22 00:00:04"),
           (6, None, "2023-04-20 10:00:00", "2023-04-22 00:00:05")]
    m = mapping(mode="F", fmt="csv")
    source = frame(spark, odd)
    ws = workspace(spark, scratch_dir, source, m)
    run_mapping(ws, m)
    schema = spark.createDataFrame([], TARGET_SCHEMA).schema
    back = ws.target(m).read(spark, schema)
    expected = source.withColumn("pt_created_at", F.to_date("created_at"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_refused_configuration_opens_no_run(spark, scratch_dir):
    bad = mapping(mode="X")
    ws = workspace(spark, scratch_dir, frame(spark, SOURCE), bad)
    with pytest.raises(Rejected, match="unknown_mode"):
        run_mapping(ws, bad)
    assert not os.path.exists(os.path.join(scratch_dir, "history"))


def test_failure_is_recorded_and_keeps_watermark(spark, scratch_dir):
    m = mapping()
    ws = workspace(spark, scratch_dir, frame(spark, SOURCE), m)
    target = ws.target(m)
    # The existing target lacks the payload column: the merge must refuse it.
    spark.createDataFrame([(1, ts("2023-04-19 00:00:00"), ts("2023-04-19 00:00:00"))],
                          "id int, created_at timestamp_ntz, updated_at timestamp_ntz") \
        .withColumn("pt_created_at", F.to_date("created_at")).write.partitionBy("pt_created_at").parquet(target.path)
    schema = spark.createDataFrame([], "id int, created_at timestamp_ntz, updated_at timestamp_ntz, pt_created_at date").schema
    with pytest.raises(Exception):
        run_mapping(ws, m, target_schema=schema)
    history = spark.read.schema(EVENT_SCHEMA).parquet(os.path.join(scratch_dir, "history"))
    state = run_status_current(history).first()
    assert state.status == "FAILED"
    assert history.where("status = 'LOADED'").count() == 0


def test_monthly_backfill_loads_rows_without_a_time(spark, scratch_dir):
    target = FileTarget(os.path.join(scratch_dir, "months"), "parquet", ("pt_month",))
    args = spark, frame(spark, SOURCE), "updated_at", target, os.path.join(scratch_dir, "progress")
    assert monthly_backfill(*args) == [None, "2023-04"]
    assert monthly_backfill(*args) == []
    assert target.read(spark).count() == len(SOURCE)
