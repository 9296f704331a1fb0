"""DataFrame -> DataFrame building blocks of a replication run."""

from lakeferry.operators.incremental import incremental_filter, condition_sql, fill_condition, typed_change_column
from lakeferry.operators.merge import (
    SchemaMismatch,
    align_to_schema,
    key_anti_join,
    touched_partitions,
    partition_tuple_filter,
    upsert_merge,
)
from lakeferry.operators.dedup import latest_version, exact_repeats
from lakeferry.operators.transform import sql_over_batch

__all__ = [
    "incremental_filter",
    "condition_sql",
    "fill_condition",
    "typed_change_column",
    "SchemaMismatch",
    "align_to_schema",
    "key_anti_join",
    "touched_partitions",
    "partition_tuple_filter",
    "upsert_merge",
    "latest_version",
    "exact_repeats",
    "sql_over_batch",
]
