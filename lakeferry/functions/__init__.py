"""Column expressions shared by the jobs and reports (all built-in Spark functions)."""

from lakeferry.functions.text import (
    parse_watermark_text,
    parse_whole_number,
    parse_strict_date,
    digits_only,
    format_watermark,
)
from lakeferry.functions.rows import row_struct, same_row
from lakeferry.functions.derive import derive_columns, check_expressions

__all__ = [
    "parse_watermark_text",
    "parse_whole_number",
    "parse_strict_date",
    "digits_only",
    "format_watermark",
    "row_struct",
    "same_row",
    "derive_columns",
    "check_expressions",
]
