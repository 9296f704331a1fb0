"""Derived columns from an ordered list of SQL expressions.

A partition strategy is a list of (column, expression) pairs.  They apply in
order: each may use columns derived before it and may replace a column of the
same name.  Expressions are SQL text (or ``Column`` objects) resolved by Spark,
so every built-in function, and any function registered on the session, is
available.  An invalid expression raises before anything runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.spec import PartitionColumn


class InvalidExpression(ValueError):
    """A derived-column expression is not valid SQL over the batch columns."""


def _as_pairs(strategy: Iterable) -> list[tuple[str, Column | str]]:
    pairs = []
    for p in strategy or ():
        if isinstance(p, PartitionColumn):
            pairs.append((p.name, p.expression))
        elif isinstance(p, dict):
            pairs.append((p["column"], p["expression"]))
        else:
            name, expression = p
            pairs.append((name, expression))
    return pairs


def derive_columns(df: DataFrame, strategy: Sequence) -> DataFrame:
    """Add (or replace) each derived column in order.

    Resolution happens here, eagerly, so a bad expression fails before any
    data is read or written.
    """
    pairs = _as_pairs(strategy)
    if not pairs:
        return df
    out = df
    for name, expression in pairs:
        try:
            column = F.expr(expression) if isinstance(expression, str) else expression
            out = out.withColumn(name, column)
            out.schema  # force analysis of this step
        except (AnalysisException, ParseException) as exc:
            raise InvalidExpression(f"derived column {name!r}: {expression!r} is not valid: {exc}") from exc
    return out


def check_expressions(df: DataFrame, strategy: Sequence) -> str | None:
    """The first problem with a strategy over ``df``'s columns, or None when valid."""
    try:
        derive_columns(df.limit(0), strategy)
    except InvalidExpression as exc:
        return str(exc)
    return None
