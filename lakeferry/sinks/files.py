"""File targets.

Four write paths, each the standard Spark writer with the options that make
it safe:

* append: new files only; existing files are never touched.
* dynamic partition overwrite: replaces exactly the partitions present in the
  output and leaves every other partition's files in place.  Output files are
  staged and moved in at job commit, so a task retried after a lost executor
  still reads the old files.
* replace: the new table is written beside the target and swapped in only
  when complete, so the target is never empty or half written and may be
  read by the same job.  The previous version is kept beside it
  (``<path>.prev-<tag>``) for the caller to retire.
* create: an empty table with a declared schema, only when absent.

Every write through a ``FileTarget`` records the table's columns and types in a
small file in its folder.  Text files keep no types, and after a column was added
no single file shows all columns, so this record decides what a later batch must
bring.

Partitioned writes are rebalanced on the partition columns first, which gives
few files per partition and lets adaptive execution split a hot partition
over several tasks.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.sinks.changes import add_batch, batch_rows, waiting_batches
from lakeferry.sources.files import _hadoop_path, path_exists, read_options, read_table, write_options


def write_files(df: DataFrame, path: str, fmt: str, mode: str, partition_columns: Sequence[str] = (),
                dynamic: bool = False, rebalance: bool = True) -> None:
    """Write ``df`` as a file table with the exact-round-trip options for ``fmt``."""
    out = df
    if partition_columns and rebalance:
        out = out.hint("rebalance", *partition_columns)
    writer = out.write.format(fmt).options(**write_options(fmt)).mode(mode)
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.save(path)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _hadoop_path(spark, src)
    d, _ = _hadoop_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def recover_replace(spark: SparkSession, path: str) -> None:
    """Finish a replace that stopped between its two renames.

    The target is missing then, and beside it lie both the previous version and
    the complete new one of the same tag, which is moved in.  A target whose last
    replace was finished has no such pair: if it is missing, its owner deleted it,
    and it stays deleted.  Every read and write of a target does this first.
    """
    if path_exists(spark, path):
        return
    pattern, fs = _hadoop_path(spark, f"{path}.prev-*")
    for status in sorted(fs.globStatus(pattern) or [], key=lambda s: s.getModificationTime(), reverse=True):
        head, _, tag = status.getPath().toString().rpartition(".prev-")
        if _complete(spark, f"{head}.next-{tag}"):
            _rename(spark, f"{head}.next-{tag}", path)
            return


_RECORD = "_schema-"


def recorded_schema(spark: SparkSession, path: str) -> StructType | None:
    """The columns and types last recorded for a table, or None."""
    pattern, fs = _hadoop_path(spark, f"{path}/{_RECORD}*.json")
    found = sorted(s.getPath().toString() for s in fs.globStatus(pattern) or [])
    if not found:
        return None
    stream = fs.open(_hadoop_path(spark, found[-1])[0])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return StructType.fromJson(json.loads(text))


def record_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Record a table's columns if they differ from the last record.

    Each record is a new file, complete before it gets its name, so a stopped
    write leaves the record before it in force.
    """
    last = recorded_schema(spark, path)
    if last is not None and last.simpleString() == schema.simpleString():
        return
    pattern, fs = _hadoop_path(spark, f"{path}/{_RECORD}*.json")
    name = f"{path}/{_RECORD}{len(fs.globStatus(pattern) or []) + 1:06d}.json"
    written = f"{path}/_writing-{uuid.uuid4().hex}"
    stream = fs.create(_hadoop_path(spark, written)[0])
    try:
        stream.write(bytearray(schema.json().encode()))
    finally:
        stream.close()
    _rename(spark, written, name)


def replace_table(spark: SparkSession, df: DataFrame, path: str, fmt: str,
                  partition_columns: Sequence[str] = (), tag: str | None = None) -> str | None:
    """Replace a whole file table without ever leaving it empty or partial.

    Returns the path where the previous version was kept, or None if there was none.
    """
    tag = tag or uuid.uuid4().hex[:12]
    recover_replace(spark, path)
    staged = f"{path}.next-{tag}"
    write_files(df, staged, fmt, "errorifexists", partition_columns)
    record_schema(spark, staged, df.schema)
    kept = None
    if path_exists(spark, path):
        kept = f"{path}.prev-{tag}"
        _rename(spark, path, kept)
    _rename(spark, staged, path)
    return kept


_DDL = re.compile(r"^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?[\w.`\"]+\s*\((.*)\)\s*;?\s*$",
                  re.IGNORECASE | re.DOTALL)


def schema_from_ddl(spark: SparkSession, ddl: str) -> StructType:
    """The column list of a CREATE TABLE statement as a schema, typed by Spark's own DDL parser."""
    m = _DDL.match(ddl)
    columns = m.group(1) if m else ddl
    return spark.createDataFrame([], columns).schema


def create_table_if_absent(spark: SparkSession, path: str, fmt: str, schema: StructType,
                           partition_columns: Sequence[str] = ()) -> bool:
    """Create an empty table with ``schema`` unless one exists; True when created."""
    recover_replace(spark, path)
    if path_exists(spark, path):
        return False
    write_files(spark.createDataFrame([], schema), path, fmt, "errorifexists", partition_columns)
    record_schema(spark, path, schema)
    return True


@dataclass(frozen=True)
class FileTarget:
    """A file table: where it is, its format and its partition columns."""

    path: str
    fmt: str = "parquet"
    partition_columns: tuple[str, ...] = ()
    schema: StructType | None = field(default=None, compare=False)

    def exists(self, spark: SparkSession) -> bool:
        recover_replace(spark, self.path)
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """All rows, with the given columns or else those recorded for the table."""
        recover_replace(spark, self.path)
        schema = schema or self.schema or recorded_schema(spark, self.path)
        rows = read_table(spark, self.path, self.fmt, schema, missing_ok=schema is not None)
        waiting = waiting_batches(spark, self.path)
        if not waiting:
            return rows
        batch, keys = batch_rows(spark, self.path, rows.schema, waiting)
        return rows.join(batch.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(batch)

    def merged_schema(self, spark: SparkSession, batch: StructType) -> StructType:
        """The table's own columns, then those that only the batch has, partition columns last.

        A table without a record shows its columns by its files.  Text files
        and partition folders keep no types, so there the batch's types hold.
        Without a table the batch's schema does.
        """
        if not self.exists(spark):
            return self.schema or batch
        stored = recorded_schema(spark, self.path)
        new = {f.name.lower(): f for f in batch.fields}
        if stored is None:
            reader = spark.read.format(self.fmt).options(**read_options(self.fmt))
            typed = self.fmt in ("parquet", "orc")
            found = (reader.option("mergeSchema", "true") if typed else reader).load(self.path).schema
            stored = [f if typed and f.name not in self.partition_columns else new.get(f.name.lower(), f) for f in found.fields]
        own = {f.name.lower() for f in stored}
        fields = [*stored, *(f for name, f in new.items() if name not in own)]
        return StructType(sorted(fields, key=lambda f: f.name in self.partition_columns))

    def widen(self, spark: SparkSession, schema: StructType) -> None:
        """Make room for columns that the table lacks.

        Columns have no names within CSV files, only places, so a CSV table is
        rewritten whole.  In other formats older files read as NULL there.
        """
        if self.fmt != "csv" or not self.exists(spark):
            return
        types = {f.name.lower(): f for f in schema.fields}
        own = StructType([types.pop(f.name.lower(), f) for f in self.merged_schema(spark, StructType([])).fields])
        new = types.values()
        if new:
            rows = self.read(spark, own).select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in new))
            self.overwrite(rows.select(*schema.names))

    def append(self, df: DataFrame) -> None:
        recover_replace(df.sparkSession, self.path)
        write_files(df, self.path, self.fmt, "append", self.partition_columns)
        record_schema(df.sparkSession, self.path, df.schema)

    def add_changes(self, df: DataFrame, keys: Sequence[str]) -> str:
        """Replace the rows of the batch's keys, but leave the merge for later; returns where the batch waits."""
        recover_replace(df.sparkSession, self.path)
        folder = add_batch(df, self.path, keys)
        record_schema(df.sparkSession, self.path, df.schema)
        return folder

    def overwrite(self, df: DataFrame, tag: str | None = None) -> str | None:
        return replace_table(df.sparkSession, df, self.path, self.fmt, self.partition_columns, tag)

    def overwrite_partitions(self, df: DataFrame) -> None:
        recover_replace(df.sparkSession, self.path)
        write_files(df, self.path, self.fmt, "overwrite", self.partition_columns, dynamic=True)
        record_schema(df.sparkSession, self.path, df.schema)

    def create(self, spark: SparkSession, schema: StructType) -> bool:
        return create_table_if_absent(spark, self.path, self.fmt, schema, self.partition_columns)
