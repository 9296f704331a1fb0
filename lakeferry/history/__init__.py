"""Run history: an append-only log of status events, and views derived from it."""

from lakeferry.history.compaction import compact_log, moved_events
from lakeferry.history.events import (
    EVENT_SCHEMA,
    STATUS_ORDER,
    START,
    EXTRACTION_START,
    EXTRACTED,
    TRANSFORMED,
    LOADED,
    FAILED,
    RunLog,
    Run,
    distinct_events,
)
from lakeferry.history.status import run_status_current, resume_watermark, watermark_for

__all__ = [
    "compact_log",
    "moved_events",
    "EVENT_SCHEMA",
    "STATUS_ORDER",
    "START",
    "EXTRACTION_START",
    "EXTRACTED",
    "TRANSFORMED",
    "LOADED",
    "FAILED",
    "RunLog",
    "Run",
    "distinct_events",
    "run_status_current",
    "resume_watermark",
    "watermark_for",
]
