"""Targets survive a stopped replace, lost source columns and empty partition values."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from lakeferry.jobs.upsert import upsert_partitioned
from lakeferry.operators.merge import SchemaMismatch
from lakeferry.sinks.files import FileTarget, replace_table


def test_a_replace_stopped_between_its_renames_loses_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    replace_table(spark, spark.range(3), path, "parquet")
    spark.range(5).write.parquet(f"{path}.next-a")
    os.rename(path, f"{path}.prev-a")
    spark.range(9).write.parquet(f"{path}.next-z")  # left by another stopped write
    assert FileTarget(path).read(spark, spark.range(1).schema).count() == 5


def test_a_deleted_table_stays_deleted(spark, scratch_dir):
    target = FileTarget(os.path.join(scratch_dir, "t"))
    target.overwrite(spark.range(3))
    target.overwrite(spark.range(3, 6))
    shutil.rmtree(target.path)
    target.append(spark.range(9, 10))
    assert [r.id for r in target.read(spark).collect()] == [9]


def test_a_column_that_the_source_lost_is_refused(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    full = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "id int, p string, v string")
    target = FileTarget(path, "parquet", ("p",))
    target.overwrite(full)
    batch = full.drop("v").where("id = 1")
    with pytest.raises(SchemaMismatch):
        upsert_partitioned(spark, target, batch, ["id"], target.merged_schema(spark, batch.schema))
    assert target.read(spark, full.schema).where("v is null").count() == 0


def test_empty_partition_values_keep_the_null_partition(spark, scratch_dir):
    target = FileTarget(os.path.join(scratch_dir, "t"), "parquet", ("p",))
    old = spark.createDataFrame([(1, None), (2, None), (3, "a")], "id int, p string")
    target.overwrite(old)
    upsert_partitioned(spark, target, spark.createDataFrame([(4, "")], old.schema), ["id"], old.schema)
    rows = target.read(spark, old.schema).agg(F.sort_array(F.collect_list("id"))).first()[0]
    assert rows == [1, 2, 3, 4]
