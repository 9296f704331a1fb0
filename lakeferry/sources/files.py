"""File tables: reading Parquet, ORC, JSON and CSV with an explicit schema.

Text formats lose data under Spark's defaults (microseconds, empty strings,
leading spaces, embedded newlines), so every read and write of a text format
goes through the option sets below, which make the round trip exact.  With a
schema given, nothing is inferred: the scan reads only the footers or lines it
needs, and partition columns come back with their declared types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Marker written for NULL in text files, so NULL and the empty string stay apart.
NULL_MARKER = "\\N"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}
CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""', "quoteAll": "false",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {**_CSV_COMMON, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
JSON_COMMON = {"timestampNTZFormat": TIMESTAMP_NTZ_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
               "dateFormat": DATE_FORMAT, "encoding": "UTF-8"}
JSON_READ = {**JSON_COMMON, "mode": "FAILFAST"}
# Text takes several times the space of its compressed form; Spark reads both, also side by side.
TEXT_COMPRESSION = {"compression": "gzip"}


def read_options(fmt: str) -> dict[str, str]:
    fmt = fmt.lower()
    if fmt == "csv":
        return dict(CSV_READ)
    if fmt == "json":
        return dict(JSON_READ)
    return {}


def write_options(fmt: str) -> dict[str, str]:
    fmt = fmt.lower()
    if fmt == "csv":
        return CSV_WRITE | TEXT_COMPRESSION
    if fmt == "json":
        return JSON_COMMON | TEXT_COMPRESSION
    return {}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or directory exists, on any Hadoop-compatible file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def read_table(spark: SparkSession, path: str, fmt: str, schema: StructType | str | None = None,
               missing_ok: bool = False) -> DataFrame:
    """Read a file table (partitioned or not) with the exact-round-trip options.

    With ``missing_ok`` an absent table reads as empty, which needs a schema.
    """
    if missing_ok and not path_exists(spark, path):
        if schema is None:
            raise ValueError(f"{path} does not exist and no schema was given")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).options(**read_options(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_text_source(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A file source as delivered: header on, and every CSV column read as text.

    CSV is read with the same quoting, NULL marker and multi-line rules the
    sinks write with, and without type inference.
    """
    return spark.read.format(fmt).options(**read_options(fmt)).load(path)


def csv_inferred_scan(spark: SparkSession, paths: Sequence[str], base_path: str | None = None,
                      sample_ratio: float = 1.0) -> DataFrame:
    """Read a list of CSV paths or globs of one table as one DataFrame, inferring column types.

    With ``base_path`` (the table root) partition columns are restored from
    ``column=value`` folder names even when the paths name single partitions.
    Inference costs a pass over the input (or over ``sample_ratio`` of it); use
    ``read_table`` with a schema wherever the schema is known.
    """
    reader = (spark.read.options(**CSV_READ)
              .option("inferSchema", "true")
              .option("samplingRatio", str(sample_ratio)))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.csv(list(paths))


#: More values of a partition column than this are given to a scan as a range.
MOST_INLINE = 500


def partition_predicate(columns: Sequence[str], values: Sequence[Sequence]) -> Column:
    """A flat condition that holds for all listed partition tuples, for the scan to skip other partitions.

    Each column must have one of its listed values, or lie between the smallest
    and the largest where there are many; NULL matches NULL.  With one column
    and few values the condition is exact; otherwise it may also hold for
    tuples that are not listed.
    """
    cond = F.lit(bool(values))
    for k, c in enumerate(columns):
        listed = {v[k] for v in values}
        some = sorted(listed - {None})
        among = F.col(c).isin(some) if len(some) <= MOST_INLINE else F.col(c).between(some[0], some[-1])
        cond = cond & ((among | F.col(c).isNull()) if None in listed else among)
    return cond


def read_partitions(spark: SparkSession, path: str, fmt: str, schema: StructType,
                    columns: Sequence[str], values: Sequence[Sequence]) -> DataFrame:
    """Read only the partitions whose values are listed; absent ones read as empty."""
    from lakeferry.operators.merge import partition_tuple_filter

    return partition_tuple_filter(read_table(spark, path, fmt, schema, missing_ok=True), columns, values)
