"""The run-status log.

Every run writes one event per status change, in order: START, EXTRACTION
START, EXTRACTED, TRANSFORMED and then LOADED, or FAILED at any point.  A run
that crashes simply stops logging.  Events are appended, never updated, so the
log survives crashes and concurrent readers; current state is derived from it
by aggregation (see ``status.py``).

The log is a Parquet table at a path.  Each event is one small append; the
table stays small (a few rows per run) whatever the size of the data copied, and
``compaction.py`` shortens it to what later runs need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.sinks.files import recover_replace
from lakeferry.sources.files import _hadoop_path, path_exists

START = "START"
EXTRACTION_START = "EXTRACTION START"
EXTRACTED = "EXTRACTED"
TRANSFORMED = "TRANSFORMED"
LOADED = "LOADED"
FAILED = "FAILED"

# Status order within a run; breaks ties between events logged at the same time.
STATUS_ORDER = [START, EXTRACTION_START, EXTRACTED, TRANSFORMED, LOADED, FAILED]

EVENT_SCHEMA = (
    "event_id BIGINT, replication_id STRING, mapping_id INT, created_at TIMESTAMP_NTZ, "
    "event_time TIMESTAMP_NTZ, status STRING, cols ARRAY<STRING>, duration_ms BIGINT, "
    "cdc_column_max_value STRING, replicated_record_count BIGINT"
)

EVENT_COLUMNS = [
    "event_id", "replication_id", "mapping_id", "created_at", "event_time", "status",
    "cols", "duration_ms", "cdc_column_max_value", "replicated_record_count",
]


def status_rank(status_col="status"):
    """Position of a status in ``STATUS_ORDER`` (NULL for an unknown status)."""
    c = F.col(status_col) if isinstance(status_col, str) else status_col
    expr = None
    for i, s in enumerate(STATUS_ORDER):
        expr = (F.when(c == s, F.lit(i)) if expr is None else expr.when(c == s, F.lit(i)))
    return expr


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with repeats removed: rows equal in every column but ``event_id`` count once."""
    return events.dropDuplicates([c for c in events.columns if c != "event_id"])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    """One run of one mapping; records its status events as it goes."""

    log: "RunLog"
    replication_id: str
    mapping_id: int
    created_at: dt.datetime

    pending: list = field(default_factory=list)

    def record(self, status: str, cols: Sequence[str] | None = None, duration_ms: int | None = None,
               watermark: str | None = None, count: int | None = None, defer: bool = False) -> None:
        """Log a status event.  A deferred event is written together with the next one;
        use it only when no work happens between the two."""
        self.pending.append(self.log.event_row(self, status, cols, duration_ms, watermark, count))
        if not defer:
            self.log.write_rows(self.pending)
            self.pending = []

    def elapsed_ms(self) -> int:
        return int((_now() - self.created_at).total_seconds() * 1000)


class RunLog:
    """Append-only run history stored as a Parquet table at ``path``.

    ``archive`` is an optional read-only log (for example one migrated from
    an older status table) that is read together with the events written
    here; new events always go to ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, archive: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.archive = archive.select(*EVENT_COLUMNS) if archive is not None else None
        self._next_id: int | None = None
        self._last_start: dict[int, dt.datetime] = {}

    @property
    def moved_path(self) -> str:
        """Where compaction puts events that later runs do not need."""
        return f"{self.path}.moved"

    def _top_moved(self) -> int:
        pattern, fs = _hadoop_path(self.spark, f"{self.moved_path}/upto=*")
        names = [s.getPath().getName() for s in fs.globStatus(pattern) or []]
        return max((int(n.removeprefix("upto=").partition("-")[0]) for n in names), default=0)

    def events(self) -> DataFrame:
        recover_replace(self.spark, self.path)
        live = (self.spark.read.schema(EVENT_SCHEMA).parquet(self.path) if path_exists(self.spark, self.path)
                else None)
        if self.archive is None:
            return live if live is not None else self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.archive if live is None else self.archive.unionByName(live)

    def _allocate_id(self) -> int:
        if self._next_id is None:
            top = self.events().agg(F.max("event_id")).first()[0]
            self._next_id = max(top or 0, self._top_moved()) + 1
        value = self._next_id
        self._next_id += 1
        return value

    def start_run(self, mapping_id: int, defer: bool = False) -> Run:
        """Open a run and log START.

        The run id is the start time to the second and the mapping id.  Two
        runs of one mapping never share an id: a start in the same second as
        the mapping's latest run moves to the next free second.
        """
        now = _now().replace(microsecond=0)
        last = self._last_start.get(mapping_id)
        if last is None or self._next_id is None:
            # One pass over the log for both the next event id and the mapping's latest start.
            top_id, top_start = self.events().agg(
                F.max("event_id"), F.max(F.when(F.col("mapping_id") == mapping_id, F.col("created_at")))).first()
            if self._next_id is None:
                self._next_id = max(top_id or 0, self._top_moved()) + 1
            if last is None:
                last = top_start
        if last is not None and now <= last:
            now = last + dt.timedelta(seconds=1)
        self._last_start[mapping_id] = now
        run = Run(self, f"{now:%Y-%m-%d %H:%M:%S}~{mapping_id}", mapping_id, now)
        run.record(START, defer=defer)
        return run

    def event_row(self, run: Run, status: str, cols, duration_ms, watermark, count) -> tuple:
        return (
            self._allocate_id(), run.replication_id, run.mapping_id, run.created_at, _now(), status,
            list(cols) if cols is not None else None, duration_ms, watermark, count,
        )

    def write_rows(self, rows: list[tuple]) -> None:
        recover_replace(self.spark, self.path)
        (self.spark.createDataFrame(rows, EVENT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.path))
