"""Loading a text-only file drop: type each line, quarantine the lines that cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.plans.files import typed_columns
from lakeferry.sinks.files import FileTarget


def load_file_drop(rows: DataFrame, accepted: FileTarget, quarantine: FileTarget) -> None:
    """Append lines with a readable key and change date, typed, to ``accepted``; append the
    others, with their original text and the reason, to ``quarantine``."""
    typed = rows.withColumn("_typed", F.struct(*[c.alias(n) for n, c in typed_columns().items()]))
    good = typed.where(F.col("_typed.reason").isNull()).select("_typed.*")
    bad = typed.where(F.col("_typed.reason").isNotNull()).select(
        *rows.columns, F.col("_typed.id").alias("typed_id"), F.col("_typed.created_on").alias("typed_created_on"),
        F.col("_typed.dob").alias("typed_dob"), F.col("_typed.mobile_number").alias("typed_mobile_number"),
        F.col("_typed.reason").alias("reason"))
    accepted.append(good)
    quarantine.append(bad)
