"""Batches that wait beside a file table until they are merged into it.

Merging a batch rewrites the partitions that it touches, which may be the whole
table.  A job of many batches adds each to a folder within the table instead, at
the cost of that batch alone, and merges them all at its end.  Until then every
read through a ``FileTarget`` shows the table as if they were merged already; after
a stop, the next write of the table merges them first.  Other readers see them
from the merge on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from lakeferry.sources.files import _hadoop_path

_FOLDER = "_changes"
_NUMBER = "_batch"


def _batches(spark: SparkSession, path: str, holding: str = "") -> set[str]:
    """The batch folders of a table, or those that hold a file of the given name."""
    pattern, fs = _hadoop_path(spark, f"{path}/{_FOLDER}/{_NUMBER}=*{holding and '/' + holding}")
    found = [s.getPath() for s in fs.globStatus(pattern) or []]
    return {f"{path}/{_FOLDER}/{(p.getParent() if holding else p).getName()}" for p in found}


def add_batch(df: DataFrame, path: str, keys: Sequence[str]) -> str:
    """Store a batch to be merged by ``keys`` after those already there; returns its folder."""
    last = max((int(f.rpartition("=")[2]) for f in _batches(df.sparkSession, path)), default=0)
    folder = f"{path}/{_FOLDER}/{_NUMBER}={last + 1}"
    marked = [F.col(c).alias(c, metadata={"key": True}) if c in keys else F.col(c) for c in df.columns]
    df.select(*marked).write.parquet(folder)
    return folder


def waiting_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete batches that were not merged yet."""
    return sorted(_batches(spark, path, "_SUCCESS") - _batches(spark, path, "_merged"))


def mark_merged(spark: SparkSession, folders: Sequence[str]) -> None:
    for folder in folders:
        name, fs = _hadoop_path(spark, f"{folder}/_merged")
        fs.create(name).close()


def batch_rows(spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """What waiting batches leave when each replaces the keys of those before it, and the key columns.

    A NULL key matches none, so its rows all stay.
    """
    keys = [f.name for f in spark.read.parquet(folders[-1]).schema if f.metadata.get("key")]
    numbered = StructType(list(schema.fields)).add(_NUMBER, IntegerType())
    rows = spark.read.schema(numbered).option("basePath", f"{path}/{_FOLDER}").parquet(*folders)
    if len(folders) > 1:
        last = rows.groupBy(*keys).agg(F.max(_NUMBER).alias("_last"))
        rows = rows.join(last, keys, "left").where(F.col("_last").isNull() | (F.col("_last") == F.col(_NUMBER)))
    return rows.select(*schema.names), keys
