"""Matching events with the latest earlier state of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, states: DataFrame, key: str, time: str, id_col: str = "id") -> DataFrame:
    """For each event, which state of its key began last at or before it, and how many had begun.

    Returns one row for each event: its id, ``state_id`` (of states that began
    together the greatest id; NULL if there is none) and ``candidates``.  A NULL key or
    time never matches.

    Events and states are put in one order instead of being joined pair by
    pair, so a key with very many of both costs no more than its rows.  Its
    rows are ordered month by month, in different tasks; only each month's
    last state and number of states are carried over to later months.
    """
    month = F.trunc(time, "month")
    left = events.select(F.lit(1).alias("kind"), key, F.col(time).alias("at"), month.alias("month"), F.col(id_col).alias("id"))
    right = states.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    right = right.select(F.lit(0).alias("kind"), key, F.col(time).alias("at"), month.alias("month"), F.col(id_col).alias("id"))
    can_match = F.col(key).isNotNull() & F.col("at").isNotNull()
    both = left.where(can_match).unionByName(right).withColumn("state", F.when(F.col("kind") == 0, F.col("id"))).repartition(key, "month")

    so_far = Window.partitionBy(key, "month").orderBy("at", "kind", "id").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumns({"last": F.last("state", ignorenulls=True).over(so_far), "n": F.count("state").over(so_far)}).where("kind = 1")
    months = both.groupBy(key, "month").agg(F.count("state").alias("_n"), F.max(F.when(F.col("kind") == 0, F.struct("at", "state"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(key, "month", F.sum("_n").over(earlier).alias("_before"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    matched = within.join(months, [key, "month"]).select(
        "id", F.coalesce("last", "_carried.state").alias("state_id"), (F.col("n") + F.coalesce("_before", F.lit(0))).alias("candidates"))
    never = left.where(~can_match).select("id", F.lit(None).cast(states.schema[id_col].dataType).alias("state_id"), F.lit(0).cast("long").alias("candidates"))
    return matched.unionByName(never)
