"""Reports over a lake folder of Parquet tables, one function per report.

Each function takes a session and the folder holding the tables
(``<root>/<name>.parquet``) and returns a lazy DataFrame.  The tables are the
replication workload's own: the mapping configuration (``table_mappings``),
the run-status log (``run_events``), the source tables (``app_users``,
``purchases``, ``user_file_rows``) and the targets earlier runs left
(``users_replica``, ``purchase_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.derive import derive_columns
from lakeferry.history.status import resume_watermark, run_status_current, watermark_for
from lakeferry.operators.asof import latest_before
from lakeferry.operators.incremental import incremental_filter
from lakeferry.operators.merge import key_anti_join
from lakeferry.operators.transform import sql_over_batch
from lakeferry.plans import files as file_checks
from lakeferry.plans import mappings as mapping_checks
from lakeferry.plans import purchase_log as log_checks
from lakeferry.plans import replica as replica_checks
from lakeferry.plans import runs as run_reports
from lakeferry.plans.failure_model import failure_model
from lakeferry.sources.catalog import MissingTable, ParquetCatalog
from lakeferry.spec import load_mappings

# Mapping ids of the configured workload: the users upsert and the purchases append.
USERS_MAPPING = 1
PURCHASES_MAPPING = 2
FILE_MAPPING = 3


class Lake:
    """The workload's tables in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def watermark(self, mapping_id: int):
        return watermark_for(self.table("run_events"), self.table("table_mappings"), mapping_id)

    def changed_users(self) -> DataFrame:
        """The users upsert batch: app_users rows above the mapping's resumed watermark, with partitions."""
        batch = incremental_filter(self.table("app_users"), "updated_at", self.watermark(USERS_MAPPING))
        return derive_columns(batch, [("pt_created_at", "to_date(created_at)")])


# Run history.

def report_resume_watermark(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return resume_watermark(lake.table("run_events"), lake.table("table_mappings"))


def report_run_status_current(spark: SparkSession, root: str) -> DataFrame:
    return run_status_current(Lake(spark, root).table("run_events"))


def report_mapping_run_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return run_reports.mapping_run_summary(lake.table("run_events"), lake.table("table_mappings"))


def report_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.failed_runs_report(Lake(spark, root).table("run_events"))


def report_stuck_runs(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.stuck_runs(Lake(spark, root).table("run_events"))


def report_watermark_regressions(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.watermark_regressions(Lake(spark, root).table("run_events"))


def report_daily_replicated_rows(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.daily_replicated_rows(Lake(spark, root).table("run_events"))


def report_duplicate_status_events(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.duplicate_status_events(Lake(spark, root).table("run_events"))


def report_run_step_durations(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.run_step_durations(Lake(spark, root).table("run_events"))


def report_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.schema_drift_report(Lake(spark, root).table("run_events"))


def report_run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.approx_run_duration_quantiles(Lake(spark, root).table("run_events"))


def report_batch_size_forecast(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return run_reports.batch_size_forecast(lake.table("run_events"), lake.table("table_mappings"))


# Replica against source.

def report_replica_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return replica_checks.replica_reconciliation(lake.table("app_users"), lake.table("users_replica"))


def report_sampled_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return replica_checks.sampled_reconciliation_estimate(lake.table("app_users"), lake.table("users_replica"))


def report_partition_control_totals(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return replica_checks.partition_control_totals(lake.table("app_users"), lake.table("users_replica"))


def report_key_partition_moves(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return replica_checks.key_partition_moves(lake.table("app_users"), lake.table("users_replica"))


def report_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return replica_checks.duplicate_key_report(Lake(spark, root).table("users_replica"))


def report_missed_changes(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return replica_checks.missed_changes_report(lake.table("app_users"), lake.table("users_replica"),
                                                lake.watermark(USERS_MAPPING))


def report_changed_column_counts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return replica_checks.changed_column_counts(lake.table("app_users"), lake.table("users_replica"))


def report_distinct_ids_per_partition(spark: SparkSession, root: str) -> DataFrame:
    return replica_checks.approx_distinct_ids_per_partition(Lake(spark, root).table("users_replica"))


def report_touched_partitions(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return replica_checks.touched_partition_report(lake.changed_users(), lake.table("users_replica"))


def report_key_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """Replica rows an upsert of the current batch would keep: keys absent from the batch."""
    lake = Lake(spark, root)
    return key_anti_join(lake.table("users_replica"), lake.changed_users(), ["id"])


# Append target.

def report_purchase_log_latest(spark: SparkSession, root: str) -> DataFrame:
    return log_checks.latest_versions(Lake(spark, root).table("purchase_log"))


def report_purchase_log_replays(spark: SparkSession, root: str) -> DataFrame:
    return log_checks.replay_duplicates(Lake(spark, root).table("purchase_log"))


def report_purchase_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return log_checks.append_target_reconciliation(lake.table("purchases"), lake.table("purchase_log"),
                                                   lake.watermark(PURCHASES_MAPPING))


# File drop.

def report_file_control_totals(spark: SparkSession, root: str) -> DataFrame:
    return file_checks.control_totals(Lake(spark, root).table("user_file_rows"))


def report_file_validation(spark: SparkSession, root: str) -> DataFrame:
    return file_checks.typed_file_rows(Lake(spark, root).table("user_file_rows"))


def report_file_incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return file_checks.incremental_file_rows(lake.table("user_file_rows"), lake.watermark(FILE_MAPPING))


# Configuration.

def report_mapping_redacted(spark: SparkSession, root: str) -> DataFrame:
    return mapping_checks.mapping_redacted_view(Lake(spark, root).table("table_mappings"))


def _source_schemas(spark: SparkSession, root: str):
    catalog = ParquetCatalog(spark, root)

    def schema(mapping):
        try:
            return catalog.table(mapping.source).schema
        except MissingTable:
            return None

    return schema


def report_mapping_validation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    mappings = lake.table("table_mappings")
    problems = mapping_checks.expression_problems(spark, load_mappings(mappings), _source_schemas(spark, root))
    return mapping_checks.mapping_validation(mappings, lake.table("run_events"), problems)


def report_source_freshness(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    mappings = load_mappings(lake.table("table_mappings"))
    marks = {r["mapping_id"]: r["watermark"]
             for r in resume_watermark(lake.table("run_events"), lake.table("table_mappings")).collect()}
    tables = {name: lake.table(name) for name in ("app_users", "purchases")}
    return mapping_checks.source_freshness_lag(mappings, marks, tables, spark)


# Transform steps.

USERS_PARTITIONS = [("pt_day", "to_date(created_at)"),
                    ("pt_month", "date_format(pt_day, 'yyyy-MM')"),
                    ("city", "lower(trim(city))")]


def report_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """app_users with a three-step derived-column strategy applied in order."""
    return derive_columns(Lake(spark, root).table("app_users"), USERS_PARTITIONS)


ENGINE_QUERY = ("SELECT id, mobile_number, created_at, lower(trim(platform)) AS platform, updated_at "
                "FROM {batch}")
LOAD_QUERY = ("SELECT id, city, pt_created_at, CAST(year(pt_created_at) AS INT) AS pt_year "
              "FROM {batch} WHERE pt_created_at IS NOT NULL")


def report_engine_transform(spark: SparkSession, root: str) -> DataFrame:
    """The users batch through user SQL before partition columns are derived."""
    lake = Lake(spark, root)
    batch = incremental_filter(lake.table("app_users"), "updated_at", lake.watermark(USERS_MAPPING))
    return derive_columns(sql_over_batch(batch, ENGINE_QUERY), [("pt_created_at", "to_date(created_at)")])


def report_load_transform(spark: SparkSession, root: str) -> DataFrame:
    """The users batch with partition columns, through user SQL just before the write."""
    return sql_over_batch(Lake(spark, root).changed_users(), LOAD_QUERY)


def report_run_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of the latest runs, from a model trained on the earlier ones."""
    lake = Lake(spark, root)
    return failure_model(lake.table("run_events"), lake.table("table_mappings"))


def report_run_throughput(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.run_throughput(Lake(spark, root).table("run_events"))


def report_purchase_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return log_checks.status_transitions(Lake(spark, root).table("purchase_log"))


def report_purchase_version_history(spark: SparkSession, root: str) -> DataFrame:
    return log_checks.version_history(Lake(spark, root).table("purchase_log"))


def report_landed_purchases_without_account(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return log_checks.buyers_without_account(lake.table("purchase_log"), lake.table("users_replica"), lake.table("app_users"),
                                             lake.watermark(USERS_MAPPING))


def report_partition_write_audit(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return run_reports.partition_write_audit(lake.table("run_events"), lake.table("table_mappings"), lake.table("target_file_listings"))


def report_purchases_with_account(spark: SparkSession, root: str) -> DataFrame:
    """The account that most likely made each purchase: the newest one with its number at that time."""
    lake = Lake(spark, root)
    found = latest_before(lake.table("purchases"), lake.table("app_users"), "mobile_number", "created_at")
    return found.withColumnRenamed("state_id", "account_id")
