"""Command line: run every configured mapping once, or print a report.

    spark-submit -m lakeferry replicate --mappings /lake/config/table_mappings \\
        --history /lake/history/run_events [--lake-root /lake/targets] [--split-column id --partitions 64]
    spark-submit -m lakeferry report run_status_current --tables /lake/tables [--output /lake/reports/x]

The session is the one spark-submit provides; it must name a shared
``spark.checkpoint.dir`` for staged batches.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeferry.history.events import RunLog
from lakeferry.jobs.context import Workspace, default_file_path
from lakeferry.jobs.replicate_all import replicate_all
from lakeferry.plans import reports
from lakeferry.sinks.files import FileTarget
from lakeferry.sources.catalog import EndpointCatalog

REPORTS = {name[len("report_"):]: getattr(reports, name) for name in dir(reports) if name.startswith("report_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeferry")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("replicate", help="run every configured mapping once")
    rep.add_argument("--mappings", required=True, help="Parquet table of mappings")
    rep.add_argument("--history", required=True, help="Parquet run history (appended to)")
    rep.add_argument("--lake-root", help="place file targets under this folder instead of their configured paths")
    rep.add_argument("--split-column", help="column to split JDBC reads on")
    rep.add_argument("--partitions", type=int, default=1, help="parallel JDBC key ranges")
    show = sub.add_parser("report", help="compute one report over a folder of Parquet tables")
    show.add_argument("name", choices=sorted(REPORTS))
    show.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    show.add_argument("--output", help="write the report as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("lakeferry").getOrCreate()
    if args.command == "replicate":
        file_path = default_file_path
        if args.lake_root:
            root = args.lake_root.rstrip("/")

            def file_path(ep):
                return "/".join(p for p in (root, ep.db_name, ep.object_name) if p)
        ws = Workspace(spark=spark, catalog=EndpointCatalog(spark, args.split_column, args.partitions),
                       history=RunLog(spark, args.history), mappings=spark.read.parquet(args.mappings),
                       file_path=file_path, configuration=FileTarget(args.mappings))
        outcomes = replicate_all(ws)
        outcomes.show(truncate=False)
        return 0 if outcomes.where("status = 'FAILED'").count() == 0 else 1
    df = REPORTS[args.name](spark, args.tables)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
