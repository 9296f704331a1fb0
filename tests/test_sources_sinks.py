"""File sources and sinks: text sources, format round trips, safe replace and recovery, create-if-absent."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeferry.sinks.files import (
    FileTarget,
    create_table_if_absent,
    recover_replace,
    replace_table,
    schema_from_ddl,
    write_files,
)
from lakeferry.jobs.upsert import drop_partitions
from lakeferry.sources.catalog import FileSourceCatalog, ParquetCatalog, MissingTable
from lakeferry.sources.files import read_table
from lakeferry.spec import Endpoint

SCHEMA = "id bigint, name string, at timestamp_ntz, day date"


def sample(spark):
    rows = [(1, "a,b", dt.datetime(2023, 1, 1, 1, 2, 3, 456789), dt.date(2023, 1, 1)),
            (2, "", None, None), (3, None, dt.datetime(2023, 1, 2), dt.date(2023, 1, 2))]
    return spark.createDataFrame(rows, SCHEMA)


def test_file_source_reads_every_column_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "drop")
    sample(spark).write.option("header", "true").csv(path)
    ep = Endpoint.parse("file_system", f"{path}|csv", "dropzone", "drop", "id", None, None)
    df = FileSourceCatalog(spark).table(ep)
    assert all(t == "string" for _, t in df.dtypes)
    assert sorted(r.id for r in df.collect()) == ["1", "2", "3"]
    try:
        ParquetCatalog(spark, scratch_dir).table(Endpoint("mysql", "u", "d", "missing"))
        raise AssertionError("a missing table must be reported")
    except MissingTable:
        pass


def test_every_format_round_trips(spark, scratch_dir):
    df = sample(spark)
    for fmt in ("parquet", "orc", "json", "csv"):
        path = os.path.join(scratch_dir, fmt)
        write_files(df, path, fmt, "errorifexists", ["day"])
        back = read_table(spark, path, fmt, df.schema)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, fmt


def test_text_tables_take_less_space_than_their_text(spark, scratch_dir):
    text = "a line that is much like the others"
    for fmt in ("json", "csv"):
        path = os.path.join(scratch_dir, fmt)
        write_files(spark.range(5000).select("id", F.lit(text).alias("text")).coalesce(1), path, fmt, "errorifexists")
        size = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path))
        assert size < 5000 * len(text) / 4, fmt


def test_replace_keeps_old_version_and_recovers_a_stopped_swap(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_files(sample(spark), path, "parquet", "errorifexists")
    kept = replace_table(spark, sample(spark).where("id = 1"), path, "parquet", tag="one")
    assert os.path.exists(kept) and spark.read.parquet(path).count() == 1
    # A replace that stopped after moving the old table aside and before moving the new one in.
    write_files(sample(spark).where("id > 1"), path + ".next-two", "parquet", "errorifexists")
    os.rename(path, path + ".prev-two")
    recover_replace(spark, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [2, 3]


def test_create_only_when_absent_and_ddl_types(spark, scratch_dir):
    schema = schema_from_ddl(spark, "CREATE TABLE t (id BIGINT, at TIMESTAMP_NTZ, d DATE, s STRING)")
    assert [f.dataType.simpleString() for f in schema.fields] == ["bigint", "timestamp_ntz", "date", "string"]
    path = os.path.join(scratch_dir, "created")
    assert create_table_if_absent(spark, path, "csv", schema)
    assert not create_table_if_absent(spark, path, "csv", schema)
    assert read_table(spark, path, "csv", schema).count() == 0


def test_drop_partitions_removes_only_listed_ones(spark, scratch_dir):
    df = sample(spark)
    target = FileTarget(os.path.join(scratch_dir, "p"), "parquet", ("day",))
    target.overwrite_partitions(df)
    drop_partitions(spark, target, df.schema, [(dt.date(2023, 1, 1),), (None,)])
    assert [r.id for r in target.read(spark, df.schema).collect()] == [3]
    assert target.read(spark, df.schema).where(F.col("day").isNull()).count() == 0
