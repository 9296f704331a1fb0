"""Replicating one mapping: extract, derive, load, record.

A run logs START, EXTRACTION START, EXTRACTED, TRANSFORMED and LOADED (or
FAILED) to the run history.  The batch is the source in full mode, and the
rows strictly above the resumed watermark in append and upsert modes.

The batch of an upsert is staged once as Parquet under the shared checkpoint
folder: the upsert reads it three times (touched partitions, keys, rows), and a
staged batch cannot change between those reads or when a task is retried after a
lost executor.  An append writes its batch straight to the target.  Counts and the
new watermark come from the same pass that stages or writes the rows
(``observe``), never from a second scan.

A batch that lacks a column of its target is refused before any write, even if it
has no rows; a new column is taken over.

Ordering of data and history: data is written first, LOADED second.  A run
that stops in between has no LOADED event, so the next run resumes from the
same watermark.  For an upsert that rerun gives the same target (batch rows
replace their own keys).  For an append it adds the batch again: appends are
at-least-once across such a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from lakeferry.functions.derive import InvalidExpression, check_expressions, derive_columns
from lakeferry.history.events import EXTRACTED, EXTRACTION_START, FAILED, LOADED, TRANSFORMED
from lakeferry.history.status import watermark_for
from lakeferry.jobs.context import Rejected, RunOutcome, SourceMissing, Workspace
from lakeferry.jobs.upsert import merge_changes, upsert_partitioned, upsert_unpartitioned
from lakeferry.operators.incremental import condition_sql, fill_condition, incremental_filter, typed_change_column
from lakeferry.operators.merge import align_to_schema
from lakeferry.operators.transform import sql_over_batch
from lakeferry.sinks.files import FileTarget
from lakeferry.sources.catalog import MissingTable
from lakeferry.spec import APPEND, FULL, MODES, UPSERT, Mapping

WATERMARK_TEXT = "%Y-%m-%d %H:%M:%S.%f"


def _wm_text(value) -> str | None:
    if value is None:
        return None
    return value.strftime(WATERMARK_TEXT) if hasattr(value, "strftime") else str(value)


def validate_mapping(ws: Workspace, mapping: Mapping, watermark=None, source_columns=None) -> str | None:
    """The first reason a mapping cannot run, or None.

    Checked in order: the mode, a watermark for an established incremental
    mapping, an upsert into a database, and the partition expressions over
    the source's columns.
    """
    if mapping.mode not in MODES:
        return "unknown_mode"
    if mapping.mode in (APPEND, UPSERT) and mapping.is_ever_success and watermark is None:
        return "missing_watermark"
    if mapping.mode == UPSERT and mapping.target.is_database:
        return "upsert_to_database"
    if mapping.partition_strategy:
        if source_columns is None:
            try:
                source_columns = ws.catalog.table(mapping.source).schema
            except MissingTable:
                source_columns = None
        if source_columns is not None:
            empty = ws.spark.createDataFrame([], source_columns)
            if check_expressions(empty, mapping.partition_strategy) is not None:
                return "invalid_partition_expression"
    return None


def extract_batch(ws: Workspace, mapping: Mapping, watermark, incremental: bool) -> DataFrame:
    """The rows a run takes from its source.

    A source query runs with its ``{condition}`` slot filled by the typed,
    escaped watermark predicate; a query without a slot is filtered on its
    result instead.  Without a query the whole table is read and filtered.
    """
    try:
        table = ws.catalog.table(mapping.source)
    except MissingTable as exc:
        raise SourceMissing(mapping.source.object_name) from exc
    if mapping.source_query:
        if incremental:
            dialect = ws.catalog.dialect_for(mapping.source)
            dtype = table.schema[mapping.cdc_column].dataType if mapping.cdc_column in table.columns else None
            if isinstance(dtype, StringType):
                cond = "1=1"
            else:
                cond = condition_sql(mapping.cdc_column, watermark, dialect, dtype)
        else:
            cond = "1=1"
        sql, filled = fill_condition(mapping.source_query, cond)
        df = ws.catalog.query(mapping.source, sql)
        if incremental and (not filled or cond == "1=1"):
            df = incremental_filter(df, mapping.cdc_column, watermark)
        return df
    if incremental:
        return incremental_filter(table, mapping.cdc_column, watermark)
    return table


def _observed(df: DataFrame, cdc_column: str) -> tuple[DataFrame, Observation]:
    """Count the rows and find the greatest change value while they are written.

    A time leaves Spark as wall-clock time of the session's zone, as the host's
    zone would shift it otherwise.
    """
    obs = Observation()
    change = typed_change_column(df, cdc_column) if cdc_column in df.columns else F.lit(None)
    if cdc_column in df.columns and isinstance(df.schema[cdc_column].dataType, (DateType, TimestampType)):
        change = change.cast("timestamp_ntz")
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(change).alias("high")), obs


def transform_batch(batch: DataFrame, mapping: Mapping) -> DataFrame:
    """Add the partition columns, then apply the mapping's own SQL over the result."""
    batch = derive_columns(batch, mapping.partition_strategy)
    return sql_over_batch(batch, mapping.load_query) if mapping.load_query else batch


def run_mapping(ws: Workspace, mapping: Mapping, *, moves: bool = False, merge_later: bool = False, full: bool | None = None,
                adjust_batch: Callable[[DataFrame], DataFrame] | None = None,
                after_write: Callable[[], None] | None = None,
                target_schema=None) -> RunOutcome:
    """Run one mapping once and record it.

    ``full`` forces a full load (first runs); ``moves`` makes an upsert also
    remove batch keys from other partitions; ``merge_later`` leaves the batch of
    such an upsert waiting beside its file target (see ``sinks.changes``);
    ``adjust_batch`` is applied to
    the extracted rows before they are staged (bounding a catch-up run,
    casting to declared types); ``after_write`` is called between the data
    write and the LOADED record.  Raises ``Rejected`` before any run is opened when
    the configuration cannot run; any failure after that is recorded as
    FAILED, keeps the old watermark, and is raised again.
    """
    spark = ws.spark
    watermark = watermark_for(ws.history.events(), ws.mappings, mapping.mapping_id)
    reason = validate_mapping(ws, mapping, watermark)
    if reason:
        raise Rejected(reason)
    incremental = mapping.mode in (APPEND, UPSERT) and not full and mapping.is_ever_success
    run = ws.history.start_run(mapping.mapping_id, defer=True)
    staged = None
    count = None
    high = None
    try:
        run.record(EXTRACTION_START)
        source = extract_batch(ws, mapping, watermark if incremental else None, incremental)
        if mapping.engine_query:
            source = sql_over_batch(source, mapping.engine_query)
        if adjust_batch is not None:
            source = adjust_batch(source)
        cols = list(source.columns)
        target = ws.target(mapping)

        if incremental and mapping.mode == UPSERT:
            staged = ws.stage_path(f"batch-{mapping.mapping_id}")
            observed, obs = _observed(source, mapping.cdc_column)
            observed.write.mode("errorifexists").parquet(staged)
            m = obs.get
            count, high = int(m["rows"]), m["high"]
            batch = spark.read.schema(source.schema).parquet(staged)
        else:
            batch = source
            if incremental and source.isEmpty():
                count = 0
        run.record(EXTRACTED, cols=cols, count=count, defer=True)

        if staged is None:
            batch, obs = _observed(batch, mapping.cdc_column)
        batch = transform_batch(batch, mapping)
        run.record(TRANSFORMED, cols=cols, count=count)

        if incremental:
            schema = target_schema or (target.merged_schema(spark, batch.schema) if isinstance(target, FileTarget) else batch.schema)
            batch = align_to_schema(batch, schema)
        if incremental and count == 0:
            new_mark = _wm_text(watermark)
        else:
            _load(ws, mapping, target, batch, moves, run.replication_id, full=not incremental, merge_later=merge_later)
            if staged is None:
                m = obs.get
                count, high = int(m["rows"]), m["high"]
            new_mark = _wm_text(high) if high is not None else _wm_text(watermark)
        if after_write is not None:
            after_write()
        run.record(LOADED, cols=cols, duration_ms=run.elapsed_ms(), watermark=new_mark, count=count)
        return RunOutcome(mapping.mapping_id, LOADED, run.replication_id, count, new_mark)
    except Exception:
        run.record(FAILED, count=count, watermark=_wm_text(high))
        raise
    finally:
        if staged is not None:
            ws.release(staged)


def _load(ws: Workspace, mapping: Mapping, target, batch: DataFrame, moves: bool, tag: str, full: bool = False,
          merge_later: bool = False) -> None:
    spark = ws.spark
    files = isinstance(target, FileTarget)
    if full or mapping.mode == FULL:
        if files:
            target.overwrite(batch, tag=_safe_tag(tag))
        else:
            target.overwrite(batch)
        return
    if files:
        target.widen(spark, batch.schema)
    if mapping.mode == APPEND:
        if files:
            merge_changes(spark, target)
        target.append(batch)
    elif files and merge_later:
        ws.own(target.add_changes(batch, mapping.keys))
    elif files and target.partition_columns:
        upsert_partitioned(spark, target, batch, mapping.keys, batch.schema, moves=moves)
    elif files:
        upsert_unpartitioned(spark, target, batch, mapping.keys, batch.schema, tag=_safe_tag(tag))
    else:
        raise Rejected("upsert_to_database")


def _safe_tag(replication_id: str) -> str:
    return "".join(ch if ch.isalnum() else "-" for ch in replication_id)


__all__ = ["run_mapping", "extract_batch", "validate_mapping", "InvalidExpression"]
