"""Batches that gain, lose or reorder columns, for every target format; times in other zones.  All rows are made up for the test."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from lakeferry.history.events import FAILED, RunLog
from lakeferry.jobs.context import Workspace
from lakeferry.jobs.replicate import run_mapping
from lakeferry.operators.merge import SchemaMismatch
from lakeferry.sinks.files import write_files
from lakeferry.sources.catalog import DataFrameCatalog
from lakeferry.spec import Endpoint, Mapping, PartitionColumn

SCHEMA = "id int, name string, city string, day string, updated_at timestamp_ntz"
ROWS = [(1, "a", "x", "d1", "2023-01-01 00:00:00"), (2, "b", "y", "d1", "2023-01-01 00:00:00"), (3, "c", "z", "d2", "2023-01-01 00:00:00")]


def table(spark, rows, schema=SCHEMA):
    text = ", ".join(f"{c.split()[0]} {'int' if c.split()[1] == 'int' else 'string'}" for c in schema.split(", "))
    return spark.createDataFrame(rows, text).withColumn("updated_at", F.col("updated_at").cast(schema.split()[-1]))


def workspace(spark, folder, tables, fmt="parquet", mode="U", **changes):
    mapping = Mapping(1, Endpoint("mysql", "", None, "users", ("id",)), Endpoint("file_system", "", None, "t", ("id",), fmt=fmt), mode, "updated_at",
                      True, (PartitionColumn("pt", "day"),), configured_watermark="2023-01-01 00:00:00").with_changes(**changes)
    mappings = spark.createDataFrame([(1, mapping.configured_watermark)], "mapping_id int, cdc_column_max_value string")
    return mapping, Workspace(spark, DataFrameCatalog(spark, {"users": lambda: tables["users"]}), RunLog(spark, f"{folder}/history"), mappings,
                              file_path=lambda ep: f"{folder}/{ep.object_name}", staging=f"{folder}/staging")


@pytest.mark.parametrize("recorded", [True, False])
@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_columns_come_and_go(spark, scratch_dir, fmt, recorded):
    tables = {}
    mapping, ws = workspace(spark, scratch_dir, tables, fmt)
    target = ws.target(mapping)
    old = table(spark, ROWS).withColumn("pt", F.col("day"))
    if recorded:
        target.overwrite(old)
    else:
        write_files(old, target.path, fmt, "errorifexists", ["pt"])
    other_day = {f: os.path.getmtime(f"{target.path}/pt=d2/{f}") for f in os.listdir(f"{target.path}/pt=d2")}

    # The source puts its columns in another order and has a new one.
    changed = table(spark, [(1, "a2", "x2", "d1", "2023-01-02 00:00:00")]).withColumn("code", F.lit("R1"))
    tables["users"] = changed.select("code", "city", "updated_at", "name", "day", "id")
    run_mapping(ws, mapping)
    found = target.read(spark)
    order = ["id", "name", "city", "day", "updated_at", "code", "pt"]
    assert sorted(found.columns) == sorted(order) if fmt == "json" and not recorded else found.columns == order
    rows = sorted((r.id, r.name, r.city, r.code, str(r.updated_at), r.pt) for r in found.collect())
    assert rows == [(1, "a2", "x2", "R1", "2023-01-02 00:00:00", "d1"), (2, "b", "y", None, "2023-01-01 00:00:00", "d1"), (3, "c", "z", None, "2023-01-01 00:00:00", "d2")]
    if fmt != "csv":
        assert other_day == {f: os.path.getmtime(f"{target.path}/pt=d2/{f}") for f in os.listdir(f"{target.path}/pt=d2")}

    # Then it loses one, with and without changed rows.
    for lost in (changed.drop("city"), changed.drop("city").withColumn("updated_at", F.lit("2023-01-03 00:00:00").cast("timestamp_ntz"))):
        tables["users"] = lost
        with pytest.raises(SchemaMismatch, match="city"):
            run_mapping(ws, mapping)
        assert ws.history.events().orderBy(F.desc("event_id")).first().status == FAILED
        assert sorted((r.id, r.name, r.city, r.code, str(r.updated_at), r.pt) for r in target.read(spark).collect()) == rows


@pytest.mark.parametrize("mode", ["I", "U"])
def test_the_hosts_time_zone_does_not_shift_watermarks(spark, scratch_dir, monkeypatch, mode):
    schema = SCHEMA.replace("timestamp_ntz", "timestamp")
    first = table(spark, [(1, "a", "x", "d1", "2023-01-02 00:00:00")], schema)
    tables = {"users": first}
    mapping, ws = workspace(spark, scratch_dir, tables, mode=mode)
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    try:
        assert run_mapping(ws, mapping).watermark == "2023-01-02 00:00:00.000000"
        tables["users"] = first.union(table(spark, [(2, "b", "x", "d1", "2023-01-02 01:00:00")], schema))
        assert [run_mapping(ws, mapping).replicated_record_count for _ in range(2)] == [1, 0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert ws.target(mapping).read(spark).count() == 2
