"""Removing rows whose key the source no longer has.

Incremental runs select changed rows, and a deleted row has no change to
select, so deletes need a pass of their own over the keys of both sides.
"""

from __future__ import annotations

from lakeferry.history.events import EXTRACTED, EXTRACTION_START, FAILED, LOADED, TRANSFORMED
from lakeferry.jobs.context import Rejected, RunOutcome, Workspace
from lakeferry.jobs.upsert import drop_partitions, merge_changes
from lakeferry.operators.merge import key_anti_join, partition_tuple_filter, touched_partitions
from lakeferry.spec import Mapping


def propagate_deletes(ws: Workspace, mapping: Mapping, target_schema=None) -> RunOutcome:
    """Delete the target rows of all keys that the source lacks; the outcome counts them.

    Only partitions that hold such a key are rewritten, and those left without
    rows are removed.  Rows with a NULL key stay.  The deleted keys are staged
    first, so that they cannot change while the job runs.  The run is recorded without a
    watermark: the next incremental run resumes where it would have before.  A
    source without any row is refused, as more likely a failed read than a wish to
    empty the target.
    """
    spark, keys, target = ws.spark, mapping.keys, ws.target(mapping)
    known = ws.catalog.table(mapping.source).select(*keys)
    if known.isEmpty():
        raise Rejected("empty_source")
    run = ws.history.start_run(mapping.mapping_id, defer=True)
    staged = ws.stage_path(f"deleted-{mapping.mapping_id}")
    try:
        run.record(EXTRACTION_START)
        merge_changes(spark, target)
        current = target.read(spark, target_schema)
        partitions = list(target.partition_columns)
        with_key = current.dropna(subset=keys)
        key_anti_join(with_key, known, keys).select(*keys, *partitions).write.parquet(staged)
        gone = spark.read.schema(current.select(*keys, *partitions).schema).parquet(staged)
        count = gone.count()
        run.record(EXTRACTED, cols=keys, count=count, defer=True)
        run.record(TRANSFORMED, cols=keys, count=count)
        if count and partitions:
            touched = touched_partitions(gone, partitions)
            kept = key_anti_join(partition_tuple_filter(current, partitions, touched), gone, keys)
            filled = set(touched_partitions(kept, partitions))
            target.overwrite_partitions(kept.select(*current.columns))
            drop_partitions(spark, target, current.schema, [t for t in touched if t not in filled])
        elif count:
            target.overwrite(key_anti_join(current, gone, keys).select(*current.columns))
        run.record(LOADED, cols=keys, duration_ms=run.elapsed_ms(), count=count)
        return RunOutcome(mapping.mapping_id, LOADED, run.replication_id, count)
    except Exception:
        run.record(FAILED)
        raise
    finally:
        ws.release(staged)
