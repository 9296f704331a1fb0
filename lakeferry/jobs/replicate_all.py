"""Running every configured mapping once, each on its own.

A mapping that is refused or fails never stops the others.  The result is a
small DataFrame with one outcome per mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeferry.history.events import FAILED, LOADED
from lakeferry.jobs.bootstrap import bootstrap_mapping
from lakeferry.jobs.context import Rejected, RunOutcome, SourceMissing, Workspace
from lakeferry.jobs.replicate import run_mapping, validate_mapping
from lakeferry.spec import load_mappings

REJECTED = "REJECTED"
OUTCOME_SCHEMA = "mapping_id INT, status STRING, replicated_record_count BIGINT, reason STRING"


def replicate_all(ws: Workspace, mappings: DataFrame | None = None) -> DataFrame:
    """Run each mapping; first runs bootstrap, established ones run their mode."""
    outcomes: list[RunOutcome] = []
    for mapping in load_mappings(mappings if mappings is not None else ws.mappings):
        try:
            if mapping.is_ever_success:
                outcomes.append(run_mapping(ws, mapping))
            else:
                reason = validate_mapping(ws, mapping, None)
                if reason:
                    raise Rejected(reason)
                outcomes.append(bootstrap_mapping(ws, mapping).outcome)
        except Rejected as exc:
            outcomes.append(RunOutcome(mapping.mapping_id, REJECTED, reason=str(exc)))
        except SourceMissing as exc:
            outcomes.append(RunOutcome(mapping.mapping_id, FAILED, reason=f"source_missing: {exc}"))
        except Exception as exc:  # one mapping's failure must not stop the others
            outcomes.append(RunOutcome(mapping.mapping_id, FAILED, reason=type(exc).__name__))
    rows = [(o.mapping_id, o.status, o.replicated_record_count if o.status == LOADED else None, o.reason)
            for o in outcomes]
    return ws.spark.createDataFrame(rows, OUTCOME_SCHEMA)
