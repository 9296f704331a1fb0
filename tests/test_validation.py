"""The first reason a mapping cannot run, checked rule by rule against an independent reading."""

import os

from conftest import data_dir
from lakeferry.plans import reports as R
from oracle import duck, sql_text


def expression_ok(spark, root, source, expressions):
    path = os.path.join(root, f"{source}.parquet")
    if not os.path.exists(path):
        return True
    df = spark.read.parquet(path)
    try:
        for e in expressions:
            df = df.selectExpr("*", f"{e} AS _probe").drop("_probe")
        df.schema
    except Exception:
        return False
    return True


def test_mapping_validation_rules(spark):
    root = data_dir("sf0.01")
    got = {r.mapping_id: (r.valid, r.reason) for r in R.report_mapping_validation(spark, root).collect()}
    _, marks = duck(root, sql_text("lakeferry.history", "resume_watermark"))
    marks = {m: w for m, w, _ in marks}
    _, rows = duck(root, "SELECT mapping_id, cdc_type, is_ever_success, target_db_type, source_object_name, "
                         "[x.expression FOR x IN coalesce(partition_strategy, [])] FROM table_mappings")
    for mapping_id, mode, established, target_type, source, expressions in rows:
        if mode not in ("F", "I", "U"):
            want = "unknown_mode"
        elif mode in ("I", "U") and established == 1 and marks[mapping_id] is None:
            want = "missing_watermark"
        elif mode == "U" and target_type == "mysql":
            want = "upsert_to_database"
        elif not expression_ok(spark, root, source, expressions):
            want = "invalid_partition_expression"
        else:
            want = None
        assert got[mapping_id] == (want is None, want), mapping_id
