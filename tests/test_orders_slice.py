"""A year-partitioned copy of orders: full load of an early snapshot, then an upsert of a later one.

The later snapshot updates some 1999-2000 orders and adds orders up to 2001;
the upsert resumes from the watermark the full load recorded and must leave
the copy equal to the later snapshot, with the untouched years' files intact.
"""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from lakeferry.history.events import RunLog
from lakeferry.jobs.context import Workspace
from lakeferry.jobs.replicate import run_mapping
from lakeferry.sources.catalog import DataFrameCatalog
from lakeferry.spec import Endpoint, Mapping, PartitionColumn

SNAPSHOT_V1 = """
SELECT o_orderkey AS id, o_custkey AS customer_id, o_orderstatus AS status, o_totalprice AS amount,
       CAST(o_orderdate AS TIMESTAMP_NTZ) AS created_at, CAST(o_orderdate AS TIMESTAMP_NTZ) AS updated_at
FROM {orders} WHERE o_orderdate < DATE'2000-10-01'
"""
SNAPSHOT_V2 = """
SELECT o_orderkey AS id, o_custkey AS customer_id,
       CASE WHEN changed THEN 'X' ELSE o_orderstatus END AS status, o_totalprice AS amount,
       CAST(o_orderdate AS TIMESTAMP_NTZ) AS created_at,
       CAST(CASE WHEN changed THEN o_orderdate + INTERVAL 1000 DAY ELSE o_orderdate END AS TIMESTAMP_NTZ) AS updated_at
FROM (SELECT *, o_orderkey % 10 = 0 AND o_orderdate >= DATE'1999-01-01' AND o_orderdate < DATE'2000-10-01'
             AS changed FROM {orders})
"""


def _files(path):
    return {os.path.join(r, n): os.stat(os.path.join(r, n)).st_mtime_ns
            for r, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_full_load_then_upsert_equals_later_snapshot(spark, scratch_dir):
    orders = spark.read.parquet(f"{data_dir('sf0.01')}/orders.parquet")
    v1 = spark.sql(SNAPSHOT_V1, orders=orders)
    v2 = spark.sql(SNAPSHOT_V2, orders=orders)
    source = {"orders": v1}
    mapping = Mapping(
        mapping_id=7, mode="F", cdc_column="updated_at", is_ever_success=True,
        source=Endpoint("mysql", "jdbc:mysql://db.example.invalid", "shop", "orders", ("id",)),
        target=Endpoint("file_system", "unused", "lake", "orders", ("id",), fmt="parquet"),
        partition_strategy=(PartitionColumn("pt_year", "CAST(year(created_at) AS INT)"),),
    )
    ws = Workspace(spark=spark, catalog=DataFrameCatalog(spark, {"orders": lambda: source["orders"]}),
                   history=RunLog(spark, os.path.join(scratch_dir, "history")),
                   mappings=spark.createDataFrame([(7, None)], "mapping_id int, cdc_column_max_value string"),
                   file_path=lambda ep: os.path.join(scratch_dir, "lake", ep.object_name),
                   staging=os.path.join(scratch_dir, "staging"))
    first = run_mapping(ws, mapping)
    assert first.replicated_record_count == v1.count()
    target = ws.target(mapping)
    old_years = {p: t for p, t in _files(target.path).items() if any(f"pt_year={y}" in p for y in range(1992, 1999))}
    assert old_years

    source["orders"] = v2
    second = run_mapping(ws, mapping.with_changes(mode="U"))
    expected = v2.withColumn("pt_year", F.year("created_at").cast("int"))
    delta = v2.where(F.col("updated_at") > F.lit(first.watermark).cast("timestamp_ntz"))
    assert second.replicated_record_count == delta.count() > 0
    back = target.read(spark, expected.schema)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    after = _files(target.path)
    assert all(after.get(p) == t for p, t in old_years.items())
