"""Maintenance jobs: compaction, bounded catch-up, month-by-month backfill and partition repair."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.derive import derive_columns
from lakeferry.functions.text import typed_literal
from lakeferry.history.events import EXTRACTED, EXTRACTION_START, FAILED, LOADED, TRANSFORMED
from lakeferry.history.status import watermark_for
from lakeferry.jobs.context import RunOutcome, Workspace
from lakeferry.jobs.replicate import _wm_text, run_mapping
from lakeferry.jobs.upsert import drop_partitions, merge_changes
from lakeferry.operators.dedup import latest_version
from lakeferry.operators.merge import partition_tuple_filter
from lakeferry.sinks.files import FileTarget, replace_table, write_files
from lakeferry.sources.files import path_exists
from lakeferry.spec import Mapping


def compact_latest(spark: SparkSession, target: FileTarget, key: str, order: Sequence[str],
                   schema: StructType, tag: str | None = None) -> str | None:
    """Rewrite an append target so it keeps only the latest version of each key.

    The new table is complete before it replaces the old one, which is kept
    beside it; returns where.
    """
    current = target.read(spark, schema)
    return replace_table(spark, latest_version(current, key, order), target.path, target.fmt,
                         target.partition_columns, tag)


def bounded_batch(column: str, max_rows: int) -> Callable[[DataFrame], DataFrame]:
    """Limit a batch to its ``max_rows`` smallest change values, extended to all ties of the last."""

    def limit(df: DataFrame) -> DataFrame:
        bound = df.select(column).orderBy(column).limit(max_rows).agg(F.max(column).cast("string")).first()[0]
        return df if bound is None else df.where(F.col(column) <= typed_literal(bound, df.schema[column].dataType))

    return limit


def catch_up(ws: Workspace, mapping: Mapping, max_rows: int = 50_000, moves: bool = True,
             max_runs: int = 10_000) -> list[RunOutcome]:
    """Repeat bounded runs, each resuming from the watermark the previous one recorded,
    until a run finds nothing pending.  Raises RuntimeError if ``max_runs`` runs do not get there.

    Each run stores its own rows only, and all are merged into the table at the
    end, so the cost follows the table and the pending rows, not their product.
    Without ``moves``, which partitions a row leaves depends on the run it came
    with, so each run merges its own.
    """
    outcomes = []
    target = ws.target(mapping)
    later = isinstance(target, FileTarget) and (moves or not target.partition_columns)
    for _ in range(max_runs):
        out = run_mapping(ws, mapping, moves=moves, merge_later=later, adjust_batch=bounded_batch(mapping.cdc_column, max_rows))
        outcomes.append(out)
        if not out.replicated_record_count:
            for folder in merge_changes(ws.spark, target) if later else []:
                if ws.owns(folder):
                    ws.release(folder)
            return outcomes
        if len(outcomes) > 1 and outcomes[-2].replicated_record_count and out.watermark <= outcomes[-2].watermark:
            raise RuntimeError("catch-up runs stopped advancing the watermark")
    raise RuntimeError(f"rows are still pending after {max_runs} runs")


PROGRESS_SCHEMA = "month STRING, rows BIGINT, finished_at TIMESTAMP_NTZ"


def monthly_backfill(spark: SparkSession, source: DataFrame, time_column: str, target: FileTarget,
                     progress_path: str, max_months: int | None = None) -> list[str]:
    """Full load in calendar-month slices, oldest first, resumable.

    Each month is written with a dynamic partition overwrite of its own
    partition, so a month interrupted mid-write is rewritten whole on restart,
    and is then recorded in the progress table.  A restart skips recorded
    months.  Rows without a time come first, as a month of their own (None).
    ``max_months`` bounds the months loaded by one call.  Returns the months
    loaded by this call.
    """
    pcol = target.partition_columns[0]
    months = [r[0] for r in source.select(F.date_format(time_column, "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    done = set()
    if path_exists(spark, progress_path):
        done = {r[0] for r in spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).select("month").collect()}
    loaded = []
    for month in months:
        if month in done:
            continue
        if max_months is not None and len(loaded) >= max_months:
            break
        if month is None:
            within = F.col(time_column).isNull()
        else:
            start = dt.datetime.strptime(month + "-01", "%Y-%m-%d")
            end = (start + dt.timedelta(days=32)).replace(day=1)
            within = ((F.col(time_column) >= typed_literal(start, "timestamp_ntz"))
                      & (F.col(time_column) < typed_literal(end, "timestamp_ntz")))
        part = source.where(within).withColumn(pcol, F.date_format(time_column, "yyyy-MM"))
        obs = Observation()
        part = part.observe(obs, F.count(F.lit(1)).alias("rows"))
        write_files(part, target.path, target.fmt, "overwrite", target.partition_columns, dynamic=True)
        rows = int(obs.get["rows"])
        (spark.createDataFrame([(month, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                               PROGRESS_SCHEMA)
         .coalesce(1).write.mode("append").parquet(progress_path))
        loaded.append(month)
    return loaded


def repair_partitions(ws: Workspace, mapping: Mapping, target: FileTarget, schema: StructType,
                      days: DataFrame) -> RunOutcome:
    """Reload whole partitions of a replica from the current source.

    ``days`` lists the partition values to rebuild.  Every listed partition
    gets exactly the source rows that belong to it; a listed partition with
    no source rows is dropped.  Partitions not listed keep their files.  The
    repair is recorded as a full run of the mapping.
    """
    spark = ws.spark
    pcols = list(target.partition_columns)
    merge_changes(spark, target)
    run = ws.history.start_run(mapping.mapping_id, defer=True)
    try:
        run.record(EXTRACTION_START)
        source = ws.catalog.table(mapping.source)
        cols = list(source.columns)
        values = [tuple(r) for r in days.select(*pcols).distinct().collect()]
        run.record(EXTRACTED, cols=cols, defer=True)
        rebuilt = partition_tuple_filter(derive_columns(source, mapping.partition_strategy), pcols, values)
        rebuilt = rebuilt.select(*[f.name for f in schema.fields])
        run.record(TRANSFORMED, cols=cols)
        present = {tuple(r) for r in rebuilt.select(*pcols).distinct().collect()}
        obs = Observation()
        rebuilt = rebuilt.observe(obs, F.count(F.lit(1)).alias("n"))
        write_files(rebuilt, target.path, target.fmt, "overwrite", pcols, dynamic=True)
        stats = obs.get
        drop_partitions(spark, target, schema, [v for v in values if v not in present])
        watermark = watermark_for(ws.history.events(), ws.mappings, mapping.mapping_id)
        run.record(LOADED, cols=cols, duration_ms=run.elapsed_ms(), watermark=_wm_text(watermark),
                   count=int(stats["n"]))
        return RunOutcome(mapping.mapping_id, LOADED, run.replication_id, int(stats["n"]), _wm_text(watermark))
    except Exception:
        run.record(FAILED)
        raise
