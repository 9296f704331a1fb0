"""Upserts into file targets.

Partitioned: only the partitions the batch touches are read and rewritten
(dynamic partition overwrite), so the cost follows the batch, not the table.
With ``moves``, partitions that hold a batch key in another partition are
rewritten too, so each batch key ends up exactly once; a partition left with
no rows is dropped through a static partition overwrite.

Unpartitioned: the whole table is merged and replaced beside the target, then
swapped in; readers see either the old table or the new one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeferry.operators.merge import align_to_schema, key_anti_join, partition_tuple_filter, touched_partitions
from lakeferry.sinks.changes import batch_rows, mark_merged, waiting_batches
from lakeferry.sinks.files import FileTarget, recorded_schema, recover_replace, replace_table
from lakeferry.sources.files import read_table


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP_NTZ'{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_partitions(spark: SparkSession, target: FileTarget, schema: StructType,
                    values: Sequence[Sequence]) -> None:
    """Remove whole partitions of a file table with Spark's static partition overwrite.

    The table is registered for the duration as an external catalog table
    (dropping it afterwards leaves the files), and each listed partition is
    overwritten by an empty result, which removes it.
    """
    if not values:
        return
    pcols = list(target.partition_columns)
    name = f"lakeferry_drop_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    data_cols = [f for f in schema.fields if f.name not in pcols]
    select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {target.fmt} PARTITIONED BY "
              f"({', '.join(f'`{c}`' for c in pcols)}) LOCATION '{target.path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for tup in values:
            spec = ", ".join(f"`{c}` = {_sql_literal(v)}" for c, v in zip(pcols, tup))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {select} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def merge_changes(spark: SparkSession, target: FileTarget) -> list[str]:
    """Merge the batches that wait beside a table, if any, in one pass; returns their folders, no longer needed."""
    recover_replace(spark, target.path)
    waiting = waiting_batches(spark, target.path)
    if waiting:
        schema = recorded_schema(spark, target.path)
        batch, keys = batch_rows(spark, target.path, schema, waiting)
        current = read_table(spark, target.path, target.fmt, schema)
        if not target.partition_columns:
            # The batches lie within the table, so they are put aside with its old version.
            replace_table(spark, key_anti_join(current, batch, keys).unionByName(batch), target.path, target.fmt)
            return []
        _merge_partitions(spark, target, current, batch, keys, schema, moves=True)
        mark_merged(spark, waiting)
    return waiting


def upsert_partitioned(spark: SparkSession, target: FileTarget, batch: DataFrame, keys: Sequence[str],
                       schema: StructType, moves: bool = False) -> dict:
    """Merge ``batch`` into the partitions it touches; returns the partition sets used.

    A file table keeps an empty text partition value as NULL, so it counts as
    NULL from the start.
    """
    merge_changes(spark, target)
    return _merge_partitions(spark, target, target.read(spark, schema), batch, keys, schema, moves)


def _merge_partitions(spark: SparkSession, target: FileTarget, current: DataFrame, batch: DataFrame,
                      keys: Sequence[str], schema: StructType, moves: bool) -> dict:
    pcols = list(target.partition_columns)
    batch = align_to_schema(batch, schema)
    for c in pcols:
        if isinstance(schema[c].dataType, StringType):
            batch = batch.withColumn(c, F.nullif(F.col(c), F.lit("")))
    touched = touched_partitions(batch, pcols)
    rewrite = touched
    emptied: list[tuple] = []
    if moves:
        holders = current.join(batch.select(*keys).distinct(), list(keys), "left_semi")
        rewrite = list({*touched, *touched_partitions(holders, pcols)})
    survivors = key_anti_join(partition_tuple_filter(current, pcols, rewrite), batch, keys)
    if moves:
        kept = {*touched, *touched_partitions(survivors, pcols)}
        emptied = [t for t in rewrite if t not in kept]
    target.overwrite_partitions(survivors.unionByName(batch))
    if emptied:
        drop_partitions(spark, target, schema, emptied)
    return {"touched": touched, "emptied": emptied}


def upsert_unpartitioned(spark: SparkSession, target: FileTarget, batch: DataFrame, keys: Sequence[str],
                         schema: StructType, tag: str | None = None) -> str | None:
    """Merge ``batch`` into a whole unpartitioned table, written beside it and swapped in."""
    batch = align_to_schema(batch, schema)
    current = target.read(spark, schema)
    merged = key_anti_join(current, batch, keys).unionByName(batch)
    return replace_table(spark, merged, target.path, target.fmt, (), tag)
