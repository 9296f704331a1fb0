"""Current run state and resume watermarks, derived from the status log.

Both are plain aggregations over the log, so they are correct whatever the
event order, repeats or crashes: the latest event of a run wins, ties broken
by the status order, and the next incremental run of a mapping starts from
the largest watermark any of its successful runs recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.text import parse_watermark_text
from lakeferry.history.events import FAILED, LOADED, distinct_events, status_rank


def _latest(value: str, ordering):
    """The value on the latest event where it is not NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), ordering))


def run_status_current(events: DataFrame) -> DataFrame:
    """One row per run: last status, finish time, duration, record count and recorded watermark."""
    ev = distinct_events(events)
    ordering = F.struct(F.col("event_time"), status_rank())
    return ev.groupBy("replication_id").agg(
        F.max("mapping_id").alias("mapping_id"),
        F.max("created_at").alias("created_at"),
        F.max_by("status", ordering).alias("status"),
        F.max(F.when(F.col("status").isin(LOADED, FAILED), F.col("event_time"))).alias("finished_at"),
        _latest("duration_ms", ordering).alias("duration_ms"),
        _latest("replicated_record_count", ordering).alias("replicated_record_count"),
        _latest("cdc_column_max_value", ordering).alias("cdc_column_max_value"),
    )


def resume_watermark(events: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per mapping, the watermark the next incremental run starts from.

    The greatest parseable watermark on LOADED events; else the configured
    value; else NULL.  ``origin`` says which case applied.  Watermarks on
    FAILED events never count.
    """
    from_history = (
        events.where(F.col("status") == LOADED)
        .select("mapping_id", parse_watermark_text("cdc_column_max_value").alias("w"))
        .groupBy("mapping_id")
        .agg(F.max("w").alias("history_w"))
    )
    configured = mappings.select("mapping_id", parse_watermark_text("cdc_column_max_value").alias("config_w"))
    joined = configured.join(from_history, "mapping_id", "left")
    return joined.select(
        "mapping_id",
        F.coalesce("history_w", "config_w").alias("watermark"),
        F.when(F.col("history_w").isNotNull(), F.lit("history"))
        .when(F.col("config_w").isNotNull(), F.lit("configured"))
        .otherwise(F.lit("none"))
        .alias("origin"),
    )


def watermark_for(events: DataFrame, mappings: DataFrame, mapping_id: int) -> dt.datetime | None:
    """The resumed watermark of one mapping, as a value for a typed filter."""
    mine = F.col("mapping_id") == mapping_id
    row = resume_watermark(events.where(mine), mappings.where(mine)).select("watermark").first()
    return None if row is None else row[0]
