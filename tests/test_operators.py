import datetime as dt
import time
"""Merge operators, row comparison and versions, on small made-up tables with NULLs and repeats."""

import pytest
from pyspark.sql import functions as F
from lakeferry.operators.dedup import exact_repeats, latest_version
from lakeferry.operators.incremental import condition_sql, fill_condition, incremental_filter
from lakeferry.operators.merge import (
    SchemaMismatch,
    align_to_schema,
    key_anti_join,
    partition_tuple_filter,
    touched_partitions,
    upsert_merge,
)


def test_anti_join_keeps_null_keys_and_repeats(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n"), (3, "c")], "id int, v string")
    batch = spark.createDataFrame([(1, "A"), (None, "N")], "id int, v string")
    kept = sorted(key_anti_join(target, batch, ["id"]).collect(), key=repr)
    assert [tuple(r) for r in kept] == sorted([(2, "b"), (None, "n"), (3, "c")], key=repr)
    merged = upsert_merge(target, batch, ["id"])
    assert merged.count() == 5


def test_composite_key_with_null_part_never_matches(spark):
    target = spark.createDataFrame([(10, 1), (None, 1), (11, 2)], "txn int, id int")
    batch = spark.createDataFrame([(10, 1), (None, 1)], "txn int, id int")
    kept = key_anti_join(target, batch, ["txn", "id"]).collect()
    assert sorted(kept, key=repr) == sorted([(None, 1), (11, 2)], key=repr)


def test_align_by_name_and_refuse_missing_or_extra(spark):
    target = spark.createDataFrame([], "id bigint, dob date, name string").schema
    batch = spark.createDataFrame([("x", "2000-01-02", 1)], "name string, dob string, id int")
    aligned = align_to_schema(batch, target)
    assert aligned.schema == target
    with pytest.raises(SchemaMismatch, match="dob"):
        align_to_schema(batch.drop("dob"), target)
    with pytest.raises(SchemaMismatch, match="extra"):
        align_to_schema(batch.withColumn("more", F.lit(1)), target)


def test_partition_tuples_match_null(spark):
    df = spark.createDataFrame([("2023-03", "android"), ("2023-06", None), ("2023-06", "ios"), ("2023-02", "ios")],
                               "m string, p string")
    pairs = [("2023-03", "android"), ("2023-06", None), ("2024-01", "pc")]
    inline = partition_tuple_filter(df, ["m", "p"], pairs).collect()
    joined = partition_tuple_filter(df, ["m", "p"], spark.createDataFrame(pairs, df.schema)).collect()
    assert sorted(inline, key=repr) == sorted(joined, key=repr) == sorted(
        [("2023-03", "android"), ("2023-06", None)], key=repr)
    assert sorted(touched_partitions(df, ["m"]), key=repr) == sorted([("2023-03",), ("2023-06",), ("2023-02",)], key=repr)


def test_thousands_of_partitions(spark):
    df = spark.range(6000).select(F.expr("date_add(date'2000-01-01', cast(id as int))").alias("d"), "id")
    days = [(r.d,) for r in df.where("id % 6 <> 0").select("d").collect()]
    assert partition_tuple_filter(df, ["d"], days).count() == 5000


def test_watermark_does_not_depend_on_the_host_time_zone(spark, monkeypatch):
    df = spark.createDataFrame([("2023-01-01 00:00:00",), ("2023-01-01 06:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz"))
    for zone in ("Asia/Kolkata", "America/New_York", "UTC"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert incremental_filter(df, "t", dt.datetime(2023, 1, 1, 3)).count() == 1
    monkeypatch.undo()
    time.tzset()


def test_latest_version_orders_nulls_lowest(spark):
    rows = [(1, None, "completed", 5), (1, "2023-01-02", None, 1), (1, "2023-01-02", "pending", None),
            (2, None, None, None), (2, None, "failed", 3)]
    df = spark.createDataFrame(rows, "id int, u string, s string, t int")
    got = {r.id: (r.u, r.s, r.t) for r in latest_version(df, "id", ["u", "s", "t"]).collect()}
    assert got == {1: ("2023-01-02", "pending", None), 2: (None, "failed", 3)}
    assert exact_repeats(df.unionByName(df.limit(1))).count() == 1


def test_incremental_filter_typed_and_text(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, dt.datetime(2023, 1, 1)), (2, dt.datetime(2023, 1, 2)), (3, None)],
                               "id int, u timestamp_ntz")
    assert [r.id for r in incremental_filter(df, "u", dt.datetime(2023, 1, 1)).collect()] == [2]
    assert sorted(r.id for r in incremental_filter(df, "u", None).collect()) == [1, 2]
    text = spark.createDataFrame([("9", "2023-01-09"), ("10", "2023-01-10"), ("x", "10/01/2023"), ("y", "")],
                                 "id string, d string")
    assert [r.id for r in incremental_filter(text, "d", dt.datetime(2023, 1, 9)).collect()] == ["10"]


def test_condition_text_is_typed_and_escaped():
    import datetime as dt

    sql, filled = fill_condition("SELECT * FROM t WHERE {condition} GROUP BY a", "x > 1")
    assert filled and sql == "SELECT * FROM t WHERE (x > 1) GROUP BY a"
    assert fill_condition("SELECT * FROM t", "x > 1") == ("SELECT * FROM t", False)
    assert condition_sql("u", dt.datetime(2023, 1, 2, 3, 4, 5), "mysql") == "u > '2023-01-02 03:04:05.000000'"
    assert condition_sql("u", "it's", "standard") == "u > 'it''s'"
    assert condition_sql("u", None) == "u IS NOT NULL"
