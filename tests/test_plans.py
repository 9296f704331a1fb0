"""Plan shapes: filters reach the scan, upserts read only touched partitions, no Python runs per row."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from lakeferry.operators.incremental import incremental_filter
from lakeferry.operators.merge import key_anti_join, partition_tuple_filter
from lakeferry.plans import reports as R
from lakeferry.sinks.files import write_files
from lakeferry.sources.files import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_filter_is_pushed_to_the_scan(spark):
    users = spark.read.parquet(f"{data_dir('sf0.01')}/app_users.parquet")
    text = plan(incremental_filter(users, "updated_at", dt.datetime(2023, 6, 1)))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in text


def test_upsert_reads_only_touched_partitions_and_batch_keys(spark, scratch_dir):
    root = data_dir("sf0.01")
    replica = spark.read.parquet(f"{root}/users_replica.parquet")
    path = f"{scratch_dir}/replica"
    write_files(replica, path, "parquet", "errorifexists", ["pt_created_at"])
    target = read_table(spark, path, "parquet", replica.schema)
    old = partition_tuple_filter(target, ["pt_created_at"], [(dt.date(2023, 6, 1),), (None,)])
    batch = spark.read.parquet(f"{root}/app_users.parquet").withColumn("pt_created_at", F.to_date("created_at"))
    text = plan(key_anti_join(old, batch, ["id"]))
    assert "PartitionFilters: [" in text and "pt_created_at" in text.split("PartitionFilters: [")[1].split("]")[0]
    assert "LeftAnti" in text
    assert "ReadSchema: struct<id:bigint>" in text


def test_reports_run_no_python_per_row(spark):
    root = data_dir("sf0.01")
    for name in ("report_replica_reconciliation", "report_run_status_current", "report_purchase_log_latest",
                 "report_partition_control_totals", "report_missed_changes", "report_file_validation"):
        text = plan(getattr(R, name)(spark, root))
        assert "EvalPython" not in text and "PythonUDF" not in text, name
