"""Changing how a stored table is partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from lakeferry.functions.derive import derive_columns
from lakeferry.jobs.context import Workspace
from lakeferry.spec import Mapping, PartitionColumn


def change_partitions(ws: Workspace, mapping: Mapping, strategy: Sequence[PartitionColumn], target_schema=None) -> Mapping:
    """Move a mapping's target to new partition columns, and return the mapping as it is from then on.

    Rows come from the target itself, so the source is not read and the resumed
    watermark stays.  The old layout can be read until the new one is complete and
    takes its place.  The new strategy is stored in the workspace's configuration
    table, if it has one; run this again after a stop between the two.
    """
    changed = mapping.with_changes(partition_strategy=tuple(strategy))
    old, new = ws.target(mapping), ws.target(changed)
    rows = old.read(ws.spark, target_schema)
    rows = derive_columns(rows.drop(*(set(old.partition_columns) - set(new.partition_columns))), changed.partition_strategy)
    new.overwrite(rows)
    if ws.configuration is not None:
        stored = F.array(*(F.struct(F.lit(p.name).alias("column"), F.lit(p.expression).alias("expression")) for p in strategy))
        table = ws.configuration.read(ws.spark)
        kept = table.schema["partition_strategy"].dataType
        own = F.when(F.col("mapping_id") == mapping.mapping_id, stored.cast(kept)).otherwise(F.col("partition_strategy"))
        ws.configuration.overwrite(table.withColumn("partition_strategy", own))
        ws.mappings = ws.configuration.read(ws.spark)
    return changed
