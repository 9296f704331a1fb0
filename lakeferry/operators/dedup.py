"""Versions and repeats in an append-only target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest), then by its other columns.

    A single aggregation with map-side partial maxima, so a key with many
    versions never gathers its rows in one place.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(*[(F.col(key) if c == key else F.col(f"_best.{c}")).alias(c) for c in df.columns])


def exact_repeats(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each distinct row that occurs more than once, with how many times (NULL equal to NULL)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
