"""Incremental extraction: rows whose change column is strictly above the watermark.

The comparison is typed.  A timestamp or date column is compared with the
watermark as a value of the column's own type, which Spark pushes into the
Parquet or JDBC scan.  A text column (file sources deliver text) is read
strictly as a date or timestamp first, so ``'10' > '9'`` never decides what is
copied; text that does not read as one never qualifies.  NULL change values
never qualify either: a strictly-greater run cannot see them.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from lakeferry.functions.text import STRICT_DATE_PATTERN, WATERMARK_PATTERN, parse_strict_date, parse_watermark_text, typed_literal


def typed_change_column(df: DataFrame, column: str) -> Column:
    """The change column as a comparable value; text is read strictly as a date or timestamp."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, StringType):
        return F.coalesce(parse_strict_date(c).cast("timestamp_ntz"), parse_watermark_text(c))
    return c


def incremental_filter(df: DataFrame, column: str, watermark) -> DataFrame:
    """Rows with ``column`` strictly above ``watermark``; with no watermark, rows with a value."""
    value = typed_change_column(df, column)
    if watermark is None:
        return df.where(value.isNotNull())
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        bound = typed_literal(watermark, "timestamp_ntz")
    else:
        bound = typed_literal(watermark, dtype)
    return df.where(value > bound)


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "''")


def condition_sql(column: str, watermark, dialect: str = "spark", dtype=None) -> str:
    """The watermark predicate as SQL text for a source query's ``{condition}`` slot.

    The value is an escaped, typed literal.  ``dialect`` picks the literal form:
    Spark SQL, MySQL, or standard SQL for other databases.
    """
    if watermark is None:
        return f"{column} IS NOT NULL"
    if isinstance(watermark, dt.datetime):
        text = watermark.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(watermark, dt.date):
        text = watermark.isoformat()
    else:
        text = str(watermark)
    lit = f"'{_escape(text)}'"
    if dialect == "spark":
        if isinstance(dtype, TimestampNTZType) or (dtype is None and re.match(WATERMARK_PATTERN, text)):
            lit = f"CAST({lit} AS TIMESTAMP_NTZ)"
        elif isinstance(dtype, TimestampType):
            lit = f"CAST({lit} AS TIMESTAMP)"
        elif isinstance(dtype, DateType) or re.match(STRICT_DATE_PATTERN, text):
            lit = f"CAST({lit} AS DATE)"
    elif dialect != "mysql":
        if isinstance(watermark, dt.datetime):
            lit = f"CAST({lit} AS TIMESTAMP)"
        elif isinstance(watermark, dt.date):
            lit = f"CAST({lit} AS DATE)"
    return f"{column} > {lit}"


def fill_condition(query: str, condition: str) -> tuple[str, bool]:
    """Put ``condition`` into the query's ``{condition}`` slot, in place.

    The slot may sit before a GROUP BY or inside a subquery, so it is filled
    where it is.  Returns the SQL and whether a slot was found; without one the
    caller must filter the query's result instead.
    """
    if "{condition}" in query:
        return query.replace("{condition}", f"({condition})"), True
    return query, False
