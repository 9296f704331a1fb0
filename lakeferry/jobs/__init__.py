"""End-to-end replication jobs: one mapping, many mappings, first runs and maintenance."""

from lakeferry.jobs.context import Workspace, RunOutcome, Rejected, SourceMissing
from lakeferry.jobs.replicate import run_mapping, extract_batch, validate_mapping
from lakeferry.jobs.upsert import upsert_partitioned, upsert_unpartitioned, drop_partitions
from lakeferry.jobs.deletes import propagate_deletes
from lakeferry.jobs.file_drop import load_file_drop
from lakeferry.jobs.layout import change_partitions
from lakeferry.jobs.retry import retry_failed
from lakeferry.jobs.replicate_all import replicate_all
from lakeferry.jobs.maintenance import compact_latest, catch_up, monthly_backfill, repair_partitions

__all__ = [
    "Workspace",
    "RunOutcome",
    "Rejected",
    "SourceMissing",
    "run_mapping",
    "extract_batch",
    "validate_mapping",
    "upsert_partitioned",
    "upsert_unpartitioned",
    "drop_partitions",
    "propagate_deletes",
    "change_partitions",
    "load_file_drop",
    "retry_failed",
    "replicate_all",
    "compact_latest",
    "catch_up",
    "monthly_backfill",
    "repair_partitions",
]
