"""Reports over the run history.

Every report first reduces the event log to one row per event (repeats
removed) or one row per run, with partial aggregation, before any window or
join: a mapping can own most runs, so nothing is grouped per mapping until
the rows are already run-level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.text import parse_watermark_text
from lakeferry.history.events import (
    EXTRACTED,
    FAILED,
    LOADED,
    START,
    TRANSFORMED,
    distinct_events,
    status_rank,
)
from lakeferry.spec import APPEND, UPSERT


def _ordering():
    return F.struct(F.col("event_time"), status_rank())


def mapping_run_summary(events: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per mapping: runs, how they ended, rows loaded and successful run durations."""
    ev = distinct_events(events)
    runs = ev.groupBy("replication_id").agg(
        F.max("mapping_id").alias("mapping_id"),
        F.max((F.col("status") == LOADED).cast("int")).alias("loaded"),
        F.max((F.col("status") == FAILED).cast("int")).alias("failed"),
    )
    per_run = runs.groupBy("mapping_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("loaded").alias("loaded_runs"),
        F.sum("failed").alias("failed_runs"),
        F.sum(((F.col("loaded") == 0) & (F.col("failed") == 0)).cast("int")).alias("open_runs"),
    )
    loaded = ev.where(F.col("status") == LOADED).groupBy("mapping_id").agg(
        F.sum("replicated_record_count").alias("rows_loaded"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("event_time").alias("last_loaded_at"),
    )
    out = mappings.select("mapping_id").join(per_run, "mapping_id", "left").join(loaded, "mapping_id", "left")
    return out.select(
        "mapping_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("runs", "loaded_runs", "failed_runs", "open_runs", "rows_loaded")],
        F.col("avg_duration_ms").cast("double").alias("avg_duration_ms"),
        "last_loaded_at",
    )


def failed_runs_report(events: DataFrame) -> DataFrame:
    """Failed runs with the step they reached and the watermark they reported."""
    ev = distinct_events(events)
    is_failed = F.col("status") == FAILED
    failed_order = F.when(is_failed, F.col("event_time"))
    runs = ev.groupBy("replication_id").agg(
        F.max("mapping_id").alias("mapping_id"),
        F.max("created_at").alias("created_at"),
        F.max(failed_order).alias("failed_at"),
        F.max_by("status", F.when(~is_failed, _ordering())).alias("last_step"),
        F.max_by("cdc_column_max_value", failed_order).alias("reported_watermark"),
        F.max_by("replicated_record_count", failed_order).alias("replicated_record_count"),
    )
    return runs.where(F.col("failed_at").isNotNull()).select(
        "replication_id", "mapping_id", "created_at", "failed_at", "last_step", "reported_watermark",
        "replicated_record_count")


def stuck_runs(events: DataFrame) -> DataFrame:
    """Runs that never reached LOADED or FAILED, with the last step they logged."""
    ev = distinct_events(events)
    runs = ev.groupBy("replication_id").agg(
        F.max("mapping_id").alias("mapping_id"),
        F.max("created_at").alias("created_at"),
        F.max(F.col("status").isin(LOADED, FAILED).cast("int")).alias("finished"),
        F.max_by("status", _ordering()).alias("last_status"),
        F.max("event_time").alias("last_event_time"),
    )
    return runs.where(F.col("finished") == 0).select(
        "replication_id", "mapping_id", "created_at", "last_status", "last_event_time")


def loaded_watermarks(events: DataFrame) -> DataFrame:
    """One row per successful run with a readable watermark: mapping, start and watermark."""
    return (events.where(F.col("status") == LOADED)
            .select("replication_id", "mapping_id", "created_at",
                    parse_watermark_text("cdc_column_max_value").alias("watermark"))
            .where(F.col("watermark").isNotNull())
            .groupBy("replication_id")
            .agg(F.max("mapping_id").alias("mapping_id"), F.max("created_at").alias("created_at"),
                 F.max("watermark").alias("watermark")))


def watermark_regressions(events: DataFrame) -> DataFrame:
    """Successful runs whose watermark is below an earlier successful run's of the same mapping."""
    runs = loaded_watermarks(events)
    # One row per (mapping, start time) first, so "earlier" is simply "an earlier row".
    starts = runs.groupBy("mapping_id", "created_at").agg(F.max("watermark").alias("start_max"))
    w = Window.partitionBy("mapping_id").orderBy("created_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = starts.select("mapping_id", "created_at", F.max("start_max").over(w).alias("previous_max"))
    return (runs.join(prior, ["mapping_id", "created_at"])
            .where(F.col("watermark") < F.col("previous_max"))
            .select("replication_id", "mapping_id", "created_at", "watermark", "previous_max"))


def daily_replicated_rows(events: DataFrame) -> DataFrame:
    """Rows and successful runs per mapping per calendar day of the LOADED event."""
    loaded = distinct_events(events).where(F.col("status") == LOADED)
    return (loaded.groupBy("mapping_id", F.to_date("event_time").alias("day"))
            .agg(F.count_distinct("replication_id").alias("loaded_runs"),
                 F.coalesce(F.sum("replicated_record_count"), F.lit(0)).cast("bigint").alias("rows_loaded")))


def duplicate_status_events(events: DataFrame) -> DataFrame:
    """Status events logged more than once for the same run."""
    content = [c for c in events.columns if c not in ("event_id",)]
    return (events.groupBy("replication_id", "status")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list("event_id")).alias("event_ids"),
                 (F.count_distinct(F.struct(*content)) == 1).alias("same_content"))
            .where(F.col("copies") > 1))


def _ms_between(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end}) div 1000").cast("bigint")


def run_step_durations(events: DataFrame) -> DataFrame:
    """Extraction, transformation and load time of every successful run, in whole milliseconds."""
    ev = distinct_events(events)

    def at(status):
        return F.min(F.when(F.col("status") == status, F.col("event_time"))).alias(status.replace(" ", "_"))

    runs = ev.groupBy("replication_id").agg(
        F.max("mapping_id").alias("mapping_id"), at(START), at(EXTRACTED), at(TRANSFORMED), at(LOADED))
    runs = runs.where(F.col(START).isNotNull() & F.col(EXTRACTED).isNotNull()
                      & F.col(TRANSFORMED).isNotNull() & F.col(LOADED).isNotNull())
    return runs.select(
        "replication_id", "mapping_id",
        _ms_between(START, EXTRACTED).alias("extract_ms"),
        _ms_between(EXTRACTED, TRANSFORMED).alias("transform_ms"),
        _ms_between(TRANSFORMED, LOADED).alias("load_ms"),
        _ms_between(START, LOADED).alias("total_ms"),
    )


def schema_drift_report(events: DataFrame) -> DataFrame:
    """Runs whose extracted column set differs from the previous run of the same mapping."""
    runs = (events.where(F.col("cols").isNotNull())
            .groupBy("replication_id")
            .agg(F.max("mapping_id").alias("mapping_id"), F.max("created_at").alias("created_at"),
                 F.max("cols").alias("cols")))
    w = Window.partitionBy("mapping_id").orderBy("created_at")
    with_prev = runs.withColumn("prev", F.lag("cols").over(w))
    added = F.array_sort(F.array_except(F.array_distinct("cols"), F.col("prev")))
    removed = F.array_sort(F.array_except(F.array_distinct("prev"), F.col("cols")))
    return (with_prev.where(F.col("prev").isNotNull())
            .select("replication_id", "mapping_id", "created_at", added.alias("added"), removed.alias("removed"))
            .where((F.size("added") > 0) | (F.size("removed") > 0)))


def approx_run_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of successful run duration per mapping.

    ``percentile_approx`` keeps a bounded summary per group, merged across
    tasks; its rank error is at most 1/``accuracy`` of the list length.
    """
    per_run = (distinct_events(events)
               .where((F.col("status") == LOADED) & F.col("duration_ms").isNotNull())
               .groupBy("replication_id")
               .agg(F.max("mapping_id").alias("mapping_id"), F.max("duration_ms").alias("duration_ms")))
    return per_run.groupBy("mapping_id").agg(
        F.count(F.lit(1)).alias("loaded_runs"),
        F.percentile_approx("duration_ms", 0.5, accuracy).cast("bigint").alias("p50_ms"),
        F.percentile_approx("duration_ms", 0.95, accuracy).cast("bigint").alias("p95_ms"),
    )


def batch_size_forecast(events: DataFrame, mappings: DataFrame, alpha: float = 0.3,
                        history_runs: int | None = None) -> DataFrame:
    """Forecast each incremental mapping's next batch size from its successful runs.

    Two forecasts from the counts of all successful runs, or of the last
    ``history_runs``: an exponentially weighted mean (weight ``alpha`` on the latest
    run), and a least-squares trend over run order extrapolated one run
    ahead (never below zero).  ``forecast_rows`` is the weighted mean,
    rounded; the trend is reported beside it to show direction.
    """
    incremental = mappings.where(F.col("cdc_type").isin(APPEND, UPSERT)).select("mapping_id")
    runs = (distinct_events(events)
            .where((F.col("status") == LOADED) & F.col("replicated_record_count").isNotNull())
            .groupBy("replication_id")
            .agg(F.max("mapping_id").alias("mapping_id"), F.max("created_at").alias("created_at"),
                 F.max("replicated_record_count").alias("n")))
    w = Window.partitionBy("mapping_id").orderBy(F.col("created_at").desc(), F.col("replication_id").desc())
    recent = runs.withColumn("age", F.row_number().over(w) - 1)
    if history_runs is not None:
        recent = recent.where(F.col("age") < history_runs)
    weight = F.lit(alpha) * F.pow(F.lit(1.0 - alpha), F.col("age"))
    stats = recent.groupBy("mapping_id").agg(
        F.count(F.lit(1)).alias("runs_observed"),
        F.max_by("n", F.struct(F.col("created_at"), F.col("replication_id"))).alias("last_rows"),
        (F.sum(weight * F.col("n")) / F.sum(weight)).alias("ewma"),
        F.regr_slope(F.col("n").cast("double"), (-F.col("age")).cast("double")).alias("slope"),
        F.regr_intercept(F.col("n").cast("double"), (-F.col("age")).cast("double")).alias("intercept"),
    )
    trend = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope"))
    return incremental.join(stats, "mapping_id", "left").select(
        "mapping_id",
        F.coalesce("runs_observed", F.lit(0)).cast("bigint").alias("runs_observed"),
        F.col("last_rows").cast("bigint").alias("last_rows"),
        F.col("ewma").alias("ewma_rows"),
        trend.alias("trend_rows"),
        F.round("ewma").cast("bigint").alias("forecast_rows"),
    )


def run_throughput(events: DataFrame) -> DataFrame:
    """Per mapping, rows loaded per second of successful run time.

    One LOADED event per run (repeats count once); runs without a duration
    are left out of both rows and time, so the rate compares like with like.
    """
    per_run = (distinct_events(events)
               .where((F.col("status") == LOADED) & F.col("duration_ms").isNotNull())
               .groupBy("replication_id")
               .agg(F.max("mapping_id").alias("mapping_id"), F.max("duration_ms").alias("duration_ms"),
                    F.max("replicated_record_count").alias("n")))
    out = per_run.groupBy("mapping_id").agg(
        F.count(F.lit(1)).alias("loaded_runs"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        (F.sum("duration_ms") / F.lit(1000.0)).alias("seconds_loaded"),
    )
    return out.withColumn("rows_per_second", F.when(F.col("seconds_loaded") > 0,
                                                     F.col("rows_loaded") / F.col("seconds_loaded")))


def partition_write_audit(events: DataFrame, mappings: DataFrame, listings: DataFrame) -> DataFrame:
    """What each finished upsert run did to each partition of its target.

    Compares the target's files before and after the write.  A file is the same
    only if its partition, name, size and time are; listed twice it counts once.
    """
    upserts = mappings.where(F.col("cdc_type") == UPSERT).select("mapping_id")
    runs = (events.where(F.col("status").isin(LOADED, FAILED)).join(upserts, "mapping_id", "left_semi")
            .groupBy("replication_id").agg(F.max(F.col("status") == LOADED).alias("_loaded")))
    files = (listings.join(runs, "replication_id", "left_semi")
             .groupBy("replication_id", "partition_path", "file_name", "size_bytes", "modified_at")
             .agg(F.max(F.col("taken") == "before").alias("_before"), F.max(F.col("taken") == "after").alias("_after")))
    counts = files.groupBy("replication_id", "partition_path").agg(
        F.count_if("_before").alias("files_before"), F.count_if("_after").alias("files_after"),
        F.count_if(F.col("_before") & F.col("_after")).alias("files_kept"))
    kept = (F.col("files_before") == F.col("files_kept")) & (F.col("files_after") == F.col("files_kept"))
    outcome = (F.when(F.col("files_before") == 0, "created").when(F.col("files_after") == 0, "dropped")
               .when(kept, "left_alone").otherwise("rewritten"))
    return counts.join(runs, "replication_id").select(
        "replication_id", "partition_path", F.when(F.col("_loaded"), LOADED).otherwise(FAILED).alias("run_status"),
        "files_before", "files_after", "files_kept", outcome.alias("outcome"))
