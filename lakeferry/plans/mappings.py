"""Reports over the mapping configuration."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeferry.functions.derive import check_expressions
from lakeferry.functions.text import typed_literal
from lakeferry.history.status import resume_watermark
from lakeferry.spec import APPEND, DATABASE, MODES, UPSERT, Mapping

SECRET_COLUMNS = ("source_password", "target_password")
REDACTED = "[redacted]"


def _scrub(column, secrets):
    return F.aggregate(secrets, column, lambda acc, p: F.replace(acc, p, F.lit(REDACTED)))


def mapping_redacted_view(mappings: DataFrame) -> DataFrame:
    """The configuration without its password columns, and with any password text that
    appears inside another value (a URL, a query) replaced.

    The set of passwords is one small array computed by a scalar subquery, so
    no secret leaves Spark.
    """
    spark = mappings.sparkSession
    with_secrets = spark.sql(
        "SELECT m.*, (SELECT array_distinct(filter(concat(collect_list(source_password), "
        "collect_list(target_password)), x -> x IS NOT NULL AND x <> '')) FROM {m}) AS _secrets FROM {m} m",
        m=mappings,
    )
    secrets = F.col("_secrets")
    out = []
    for field in mappings.schema.fields:
        if field.name in SECRET_COLUMNS:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = _scrub(c, secrets)
        elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            names = [f.name for f in field.dataType.elementType.fields]
            c = F.transform(c, lambda e: F.struct(*[_scrub(e[n], secrets).alias(n) for n in names]))
        out.append(c.alias(field.name))
    return with_secrets.select(*out)


def expression_problems(spark: SparkSession, mappings: Iterable[Mapping], source_schema) -> DataFrame:
    """Per mapping with a partition strategy, whether its expressions resolve over its source.

    Checking an expression needs Spark's analyzer, which runs on the driver;
    it reads only schemas, never rows.  ``source_schema`` maps a mapping to
    its source schema, or None when the source does not exist.
    """
    rows = []
    for m in mappings:
        ok = True
        if m.partition_strategy:
            schema = source_schema(m)
            if schema is not None:
                ok = check_expressions(spark.createDataFrame([], schema), m.partition_strategy) is None
        rows.append((m.mapping_id, ok))
    return spark.createDataFrame(rows, "mapping_id INT, expressions_ok BOOLEAN")


def mapping_validation(mappings: DataFrame, events: DataFrame, expressions: DataFrame) -> DataFrame:
    """Per mapping, the first reason it cannot run (NULL when it can) and ``valid``."""
    w = resume_watermark(events, mappings)
    j = mappings.join(w, "mapping_id", "left").join(expressions, "mapping_id", "left")
    mode = F.col("cdc_type")
    reason = (F.when(~mode.isin(*MODES) | mode.isNull(), F.lit("unknown_mode"))
              .when(mode.isin(APPEND, UPSERT) & (F.col("is_ever_success") == 1) & F.col("watermark").isNull(),
                    F.lit("missing_watermark"))
              .when((mode == UPSERT) & (F.col("target_db_type") == DATABASE), F.lit("upsert_to_database"))
              .when(F.col("expressions_ok") == F.lit(False), F.lit("invalid_partition_expression")))
    return j.select("mapping_id", reason.isNull().alias("valid"), reason.alias("reason"))


def source_freshness_lag(mappings: list[Mapping], watermarks: dict[int, object], tables: dict[str, DataFrame],
                         spark: SparkSession) -> DataFrame:
    """Per incremental mapping: resumed watermark, newest source change, rows waiting and lag.

    Each source table is scanned once for all mappings that read it: the
    pending counts are conditional counts in one aggregation.
    """
    by_source: dict[str, list[Mapping]] = {}
    for m in mappings:
        if m.mode in (APPEND, UPSERT) and m.source.object_name in tables:
            by_source.setdefault(m.source.object_name, []).append(m)
    schema = ("mapping_id INT, watermark TIMESTAMP_NTZ, source_max TIMESTAMP_NTZ, "
              "pending_rows BIGINT, lag_seconds BIGINT")
    frames = []
    for name, ms in by_source.items():
        df = tables[name]
        aggs = []
        for m in ms:
            change = F.col(m.cdc_column)
            w = watermarks.get(m.mapping_id)
            cond = change.isNotNull() if w is None else change > typed_literal(w, df.schema[m.cdc_column].dataType)
            aggs += [F.max(change).alias(f"max_{m.mapping_id}"), F.count_if(cond).alias(f"n_{m.mapping_id}")]
        stats = df.agg(*aggs)
        per_mapping = []
        for m in ms:
            wm = typed_literal(watermarks.get(m.mapping_id), "timestamp_ntz")
            smax = F.col(f"max_{m.mapping_id}").cast("timestamp_ntz")
            lag = F.when(wm.isNull() | smax.isNull(), F.lit(None).cast("bigint")).otherwise(
                F.greatest(F.lit(0).cast("bigint"), F.timestamp_diff("SECOND", wm, smax).cast("bigint")))
            per_mapping.append(F.struct(
                F.lit(m.mapping_id).cast("int").alias("mapping_id"),
                wm.alias("watermark"),
                smax.alias("source_max"),
                F.col(f"n_{m.mapping_id}").cast("bigint").alias("pending_rows"),
                lag.alias("lag_seconds"),
            ))
        frames.append(stats.select(F.inline(F.array(*per_mapping))))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
