"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb

TABLES = ["app_users", "users_replica", "user_file_rows", "purchases", "purchase_log", "table_mappings",
          "run_events", "target_file_listings"]


def sql_text(package: str, name: str) -> str:
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text()


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, root: str, sql: str):
    cols, expected = duck(root, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = bag([tuple(r) for r in got_rows])
    exp = bag(expected)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
