"""Keeping the run history short.

Later runs need little of a finished run: its final event holds its start, its
outcome and its watermark.  Everything else moves to a folder beside the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.history.events import EVENT_COLUMNS, EVENT_SCHEMA, FAILED, LOADED, RunLog
from lakeferry.sinks.files import replace_table
from lakeferry.sources.files import path_exists


def moved_events(log: RunLog) -> DataFrame:
    """The events that compactions moved out of a log."""
    if not path_exists(log.spark, log.moved_path):
        return log.spark.createDataFrame([], EVENT_SCHEMA)
    return log.spark.read.schema(EVENT_SCHEMA).parquet(log.moved_path).select(*EVENT_COLUMNS)


def compact_log(log: RunLog) -> None:
    """Leave only the LOADED and FAILED events of finished runs, and all events of others.

    Events that differ in nothing but their id stay once, with the smallest.
    The moved events are written before the shorter log takes the place of the
    old one; after a stop in between, the next compaction does not move them again.
    """
    if log.archive is not None:
        raise ValueError("a log read together with an older one cannot be compacted")
    events = log.events()
    final = F.col("status").isin(LOADED, FAILED)
    closed = events.where(final).select("replication_id").distinct()
    repeated = [c for c in EVENT_COLUMNS if c != "event_id"]
    once = events.groupBy(*repeated).agg(F.min("event_id").alias("event_id")).select(*EVENT_COLUMNS)
    kept = once.where(final).unionByName(once.where(~final).join(closed, "replication_id", "left_anti").select(*EVENT_COLUMNS))
    moved = events.join(kept.select("event_id"), "event_id", "left_anti")
    moved = moved.join(moved_events(log).select("event_id"), "event_id", "left_anti").select(*EVENT_COLUMNS)
    # The folder's name keeps the greatest id that was given out, for new events to go on from.
    top = events.agg(F.max("event_id")).first()[0] or 0
    moved.write.parquet(f"{log.moved_path}/upto={top}-{uuid.uuid4().hex[:8]}")
    replace_table(log.spark, kept, log.path, "parquet")
