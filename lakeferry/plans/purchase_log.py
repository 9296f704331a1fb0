"""Reports over an append-only target that holds several versions of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.text import typed_literal
from lakeferry.operators.dedup import exact_repeats, latest_version
from lakeferry.plans.replica import reconcile_keys

# How versions of a purchase are ordered: latest change, then status, then payment reference.
VERSION_ORDER = ["updated_at", "status_id", "transaction_id"]


def latest_versions(log: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: its most recent version."""
    return latest_version(log, key, VERSION_ORDER)


def replay_duplicates(log: DataFrame) -> DataFrame:
    """Rows written more than once (every column equal), with how many copies exist."""
    return exact_repeats(log, "copies")


def append_target_reconciliation(source: DataFrame, log: DataFrame, watermark, key: str = "id",
                                 change_column: str = "updated_at") -> DataFrame:
    """Per key not in order: missing, extra or differs, and whether the next run picks it up."""
    per_key = reconcile_keys(source, log, key, carry=[change_column])
    status = (F.when(F.col("replica_rows") == 0, F.lit("missing"))
              .when(~F.col("in_source"), F.lit("extra"))
              .when(~F.col("has_equal"), F.lit("differs")))
    change = F.col(change_column)
    if watermark is None:
        above = change.isNotNull()
    else:
        above = change > typed_literal(watermark, source.schema[change_column].dataType)
    return (per_key.select(key, status.alias("status"), F.coalesce(above, F.lit(False)).alias("pending"))
            .where(F.col("status").isNotNull()))


def status_transitions(log: DataFrame, key: str = "id") -> DataFrame:
    """How purchases move between statuses across the versions the append target holds.

    Versions of a key are its distinct rows in version order; statuses are
    compared case- and space-insensitively, so ``Completed`` and
    `` completed `` are one status.  One row per (from, to) pair of
    consecutive versions with different statuses: how many such steps and how
    many keys made them.
    """
    versions = log.dropDuplicates().withColumn("_status", F.lower(F.trim("status_id")))
    order = [F.col(c).asc_nulls_first() for c in VERSION_ORDER]
    w = Window.partitionBy(key).orderBy(*order)
    steps = (versions.select(key, F.lag("_status").over(w).alias("from_status"), F.col("_status").alias("to_status"),
                             F.row_number().over(w).alias("_n"))
             .where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status"))))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(key).alias("purchases"))


def version_history(log: DataFrame, key: str = "id", change_column: str = "updated_at") -> DataFrame:
    """Each version of a key with the period in which it held.

    A version holds from its change time until that of the next one
    (``valid_to``, NULL for the current version).  One without a change time
    comes first.  Repeated rows count once; of different rows with one key and
    change time only the greatest in version order stays.

    The versions of a key are ordered month by month, so a key with very many
    versions is spread over tasks; only the first change time of each month
    is compared across months.
    """
    month = F.coalesce(F.trunc(change_column, "month"), F.lit("0001-01-01").cast("date"))
    rest = [c for c in (*VERSION_ORDER, *log.columns) if c not in (key, change_column)]
    placed = log.withColumn("_month", month).repartition(key, "_month")
    versions = placed.groupBy(key, "_month", change_column).agg(F.max(F.struct(*dict.fromkeys(rest))).alias("_row"))
    within = Window.partitionBy(key, "_month").orderBy(F.col(change_column).asc_nulls_first())
    versions = versions.withColumn("_next", F.lead(change_column).over(within))
    months = placed.groupBy(key, "_month").agg(F.min(change_column).alias("_first"))
    months = months.select(key, "_month", F.lead("_first").over(Window.partitionBy(key).orderBy("_month")).alias("_later"))
    until = F.coalesce("_next", "_later")
    columns = [F.col(c) if c in (key, change_column) else F.col(f"_row.{c}").alias(c) for c in log.columns]
    return versions.join(months, [key, "_month"]).select(*columns, until.alias("valid_to"), until.isNull().alias("is_current"))


def buyers_without_account(log: DataFrame, replica: DataFrame, users: DataFrame, watermark) -> DataFrame:
    """Buyers of landed purchases whose number no replicated account has, and why.

    ``waiting``: the next incremental run of the accounts brings one.
    ``missed``: the source has one, but its change time is not above the
    watermark.  ``no_account``: the source has none.
    """
    number = "mobile_number"
    buyers = log.where(F.col(number).isNotNull()).select(number, "id").distinct().groupBy(number).agg(F.count("*").alias("purchases"))
    above = F.lit(False) if watermark is None else F.col("updated_at") > typed_literal(watermark, users.schema["updated_at"].dataType)
    known = users.groupBy(number).agg(F.max(F.coalesce(above, F.lit(False))).alias("_waiting"))
    cause = F.when(F.col("_waiting"), "waiting").when(~F.col("_waiting"), "missed").otherwise("no_account")
    lacking = buyers.join(replica.select(number), number, "left_anti").join(known, number, "left")
    return lacking.select(number, "purchases", cause.alias("cause"))
