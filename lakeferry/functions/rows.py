"""Whole-row comparison with NULL equal to NULL.

Rows are compared as one struct: Spark's struct equality treats NULL fields
as equal, compares text byte for byte, and stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_struct(columns: Sequence[str], prefix: str | None = None) -> Column:
    """A struct of the given columns, optionally qualified by a DataFrame alias."""
    return F.struct(*[F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in columns])


def same_row(left: Column, right: Column) -> Column:
    """True when two row structs are equal field by field, NULL matching NULL."""
    return left.eqNullSafe(right)


def common_columns(a: DataFrame, b: DataFrame) -> list[str]:
    """Columns of ``a`` that ``b`` also has, in ``a``'s order."""
    names = set(b.columns)
    return [c for c in a.columns if c in names]
