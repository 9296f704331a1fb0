"""Rerunning mappings whose latest run failed or never finished."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.history.events import LOADED
from lakeferry.history.status import run_status_current
from lakeferry.jobs.context import Rejected, Workspace
from lakeferry.jobs.replicate import run_mapping
from lakeferry.spec import load_mappings

RESULT_SCHEMA = ("mapping_id INT, previous_status STRING, attempts INT, status STRING, "
                 "replicated_record_count BIGINT")


def mappings_to_retry(events: DataFrame) -> DataFrame:
    """Mappings whose latest run (by start time) did not reach LOADED, with that run's status."""
    state = run_status_current(events)
    latest = state.groupBy("mapping_id").agg(
        F.max_by("status", F.struct("created_at", "replication_id")).alias("previous_status"))
    return latest.where(F.col("previous_status") != LOADED)


def retry_failed(ws: Workspace, max_attempts: int = 3, base_delay: float = 30.0,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Rerun each such mapping until it loads or ``max_attempts`` runs have failed.

    Attempts wait ``base_delay`` seconds, doubling after each failure.  A
    mapping whose configuration is refused is not retried.
    """
    todo = {r["mapping_id"]: r["previous_status"] for r in mappings_to_retry(ws.history.events()).collect()}
    results = []
    for mapping in load_mappings(ws.mappings):
        if mapping.mapping_id not in todo:
            continue
        attempts, status, count = 0, "FAILED", None
        while attempts < max_attempts:
            attempts += 1
            try:
                outcome = run_mapping(ws, mapping)
                status, count = outcome.status, outcome.replicated_record_count
                break
            except Rejected:
                status = "REJECTED"
                break
            except Exception:
                status = "FAILED"
                if attempts < max_attempts:
                    sleep(base_delay * (2 ** (attempts - 1)))
        results.append((mapping.mapping_id, todo[mapping.mapping_id], attempts, status, count))
    return ws.spark.createDataFrame(results, RESULT_SCHEMA)
