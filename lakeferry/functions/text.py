"""Reading typed values out of text, strictly.

Watermarks are stored as text in the run history and in the configuration, in
more than one layout.  File sources deliver every column as text.  These
helpers turn such text into typed values with built-in expressions only, and
give NULL for anything that does not have the expected shape, so a bad value
is never silently read as a different one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text accepted as a watermark: date, a space or "T", time, and up to
# six fractional digits.
WATERMARK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# A whole number, optionally surrounded by spaces; leading zeros are allowed.
WHOLE_NUMBER_PATTERN = r"^\s*[0-9]+\s*$"

# A calendar date written exactly as yyyy-MM-dd.
STRICT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_watermark_text(c: Column | str) -> Column:
    """Watermark text to TIMESTAMP_NTZ; NULL for NULL, ``None`` or any other shape."""
    c = _col(c)
    return F.when(c.rlike(WATERMARK_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def format_watermark(c: Column | str) -> Column:
    """A timestamp as watermark text with microseconds, readable by ``parse_watermark_text``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def parse_whole_number(c: Column | str, precision: int | None = None) -> Column:
    """Text to a whole number, ignoring surrounding spaces; NULL when not all digits.

    With ``precision`` the value is an exact ``DECIMAL(precision, 0)``,
    otherwise a ``BIGINT`` (NULL when it does not fit).
    """
    c = _col(c)
    target = f"decimal({precision},0)" if precision else "bigint"
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.trim(c).try_cast(target))


def parse_strict_date(c: Column | str) -> Column:
    """Text written exactly as yyyy-MM-dd to DATE; NULL for any other text or an invalid day."""
    c = _col(c)
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def digits_only(c: Column | str) -> Column:
    """Text without surrounding spaces to BIGINT when it is all digits, else NULL."""
    c = _col(c)
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def typed_literal(value, dtype) -> Column:
    """A Python value as a literal of a column's type.

    Dates and times go through their text: a Python datetime would otherwise
    be read in the host's time zone instead of the session's.
    """
    if isinstance(value, (dt.date, dt.datetime)):
        value = str(value)
    return F.lit(value).cast(dtype)
