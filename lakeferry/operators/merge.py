"""Merging a batch into a partitioned target.

An upsert rewrites only the partitions its batch touches.  In those
partitions, target rows whose key appears in the batch are dropped (a left
anti join on the key columns, so a NULL key never matches and always stays)
and the batch rows are added.  The batch always wins.

The set of touched partitions is small metadata (one tuple per partition,
not per row; Spark lists the same folders to read the table).  It is collected
to build a partition filter that the scan applies before reading any file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.sources.files import MOST_INLINE, partition_predicate


class SchemaMismatch(ValueError):
    """A batch does not have exactly the target's columns."""


def align_to_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Reorder (and where needed cast) batch columns to the target schema, by name.

    A batch that lacks a target column, or has a column the target lacks,
    raises before anything is written.
    """
    have = {c.lower(): c for c in batch.columns}
    want = [f.name for f in schema.fields]
    missing = [c for c in want if c.lower() not in have]
    extra = [c for c in batch.columns if c.lower() not in {w.lower() for w in want}]
    if missing or extra:
        raise SchemaMismatch(f"batch columns differ from the target: missing {missing}, extra {extra}")
    batch_types = {f.name.lower(): f.dataType for f in batch.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(have[f.name.lower()])
        if batch_types[f.name.lower()] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return batch.select(*cols)


def key_anti_join(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key matches no batch key; NULL keys never match, so they stay.

    Only the key columns of the batch take part in the join.
    """
    return target.join(batch.select(*keys), list(keys), "left_anti")


def upsert_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows with no batch key, then every batch row (aligned by name)."""
    return key_anti_join(target, batch, keys).unionByName(batch)


def touched_partitions(batch: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Distinct partition tuples of the batch: one for each partition folder, not for each row."""
    return [tuple(r) for r in batch.select(*columns).distinct().toLocalIterator()]


def partition_tuple_filter(df: DataFrame, columns: Sequence[str], values: Sequence[Sequence] | DataFrame) -> DataFrame:
    """Rows whose partition tuple equals one of ``values``, NULL matching NULL.

    A list first becomes a flat predicate that lets the scan skip partitions;
    unless that is exact, a null-safe left semi join then selects the tuples.
    """
    if not isinstance(values, DataFrame):
        df = df.where(partition_predicate(columns, values))
        if len(columns) == 1 and len(values) <= MOST_INLINE or not values:
            return df
        values = df.sparkSession.createDataFrame([tuple(v) for v in values], df.select(*columns).schema)
    vals = values.select(*[F.col(c).alias(f"_v_{c}") for c in columns]).distinct()
    cond = F.lit(True)
    for c in columns:
        cond = cond & df[c].eqNullSafe(vals[f"_v_{c}"])
    return df.join(vals, cond, "left_semi")
