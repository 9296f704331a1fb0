"""What a job needs besides its mapping: sources, targets, history and a staging area."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeferry.history.events import RunLog
from lakeferry.sinks.files import FileTarget
from lakeferry.sinks.jdbc import JdbcTarget
from lakeferry.sources.catalog import TableCatalog
from lakeferry.sources.files import _hadoop_path
from lakeferry.sources.jdbc import JdbcTable
from lakeferry.spec import Endpoint, Mapping


class Rejected(ValueError):
    """A mapping's configuration cannot run; nothing was read or written."""


class SourceMissing(LookupError):
    """The mapping's source table does not exist."""


@dataclass
class RunOutcome:
    mapping_id: int
    status: str
    replication_id: str | None = None
    replicated_record_count: int | None = None
    watermark: str | None = None
    reason: str | None = None


def default_file_path(endpoint: Endpoint) -> str:
    """``<path>/<database>/<table>``, the layout of configured file targets."""
    parts = [endpoint.url.rstrip("/")]
    if endpoint.db_name:
        parts.append(endpoint.db_name)
    parts.append(endpoint.object_name)
    return "/".join(parts)


def staging_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; staged batches go under it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    return root.rstrip("/")


@dataclass
class Workspace:
    """Sources, targets, run history and staging for a set of jobs.

    ``file_path`` maps a file endpoint to its table path and ``database``
    maps a database endpoint to a target; both default to the configured
    locations and may be redirected (for another environment, or for tests).
    ``configuration`` is the table that ``mappings`` comes from; first runs that
    succeed are marked there, so that the next run of the mapping is incremental.
    """

    spark: SparkSession
    catalog: TableCatalog
    history: RunLog
    mappings: DataFrame
    file_path: Callable[[Endpoint], str] = default_file_path
    database: Callable[[Endpoint], FileTarget | JdbcTarget] | None = None
    staging: str | None = None
    configuration: FileTarget | None = None
    _made: list[str] = field(default_factory=list)

    def target(self, mapping: Mapping) -> FileTarget | JdbcTarget:
        ep = mapping.target
        if ep.is_database:
            if self.database is not None:
                return self.database(ep)
            name = f"{ep.db_name}.{ep.object_name}" if ep.db_name else ep.object_name
            return JdbcTarget(JdbcTable(ep.url, ep.user, ep.password), name)
        return FileTarget(self.file_path(ep), ep.fmt or "parquet", tuple(mapping.partition_columns))

    def stage_path(self, label: str) -> str:
        root = self.staging or staging_root(self.spark)
        return self.own(f"{root}/lakeferry-staging/{label}-{uuid.uuid4().hex[:12]}")

    def own(self, path: str) -> str:
        """Note a folder that this workspace makes, and may remove."""
        self._made.append(path)
        return path

    def owns(self, path: str) -> bool:
        return path in self._made

    def release(self, path: str) -> None:
        """Remove a staged folder this workspace made; any other path is refused."""
        if path not in self._made:
            raise ValueError(f"{path} was not staged by this workspace")
        p, fs = _hadoop_path(self.spark, path)
        fs.delete(p, True)
        self._made.remove(path)
