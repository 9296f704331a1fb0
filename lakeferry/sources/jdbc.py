"""Database tables over JDBC.

A whole table is read in parallel key ranges: the bounds come from one
aggregate query run in the database, and Spark's JDBC source splits the key
range into ``num_partitions`` strides.  The first stride also takes keys below
the lower bound and NULL keys, the last takes keys above the upper bound, so
the union of the ranges is always exactly the table.

Source SQL runs inside the database as a derived table, so its filters,
projections and joins execute where the data is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """Connection details for one database; the password is kept out of ``repr``."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False, compare=False)
    driver: str | None = None
    fetch_size: int = 10_000
    extra: tuple[tuple[str, str], ...] = ()

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true"}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        opts.update(dict(self.extra))
        return opts


def split_bounds(spark: SparkSession, db: JdbcTable, table: str, column: str) -> tuple[int, int] | None:
    """Smallest and largest value of the split column, computed by the database."""
    row = (spark.read.format("jdbc").options(**db.options())
           .option("dbtable", f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b")
           .load().first())
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc(spark: SparkSession, db: JdbcTable, table: str, split_column: str | None = None,
              num_partitions: int = 1, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a whole table, typed, optionally in ``num_partitions`` parallel key ranges."""
    reader = spark.read.format("jdbc").options(**db.options()).option("dbtable", table)
    if split_column and num_partitions > 1:
        if bounds is None:
            bounds = split_bounds(spark, db, table, split_column)
        if bounds is not None:
            lo, hi = bounds
            reader = (reader.option("partitionColumn", split_column)
                      .option("lowerBound", str(lo))
                      .option("upperBound", str(hi + 1))
                      .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_jdbc_query(spark: SparkSession, db: JdbcTable, sql: str, split_column: str | None = None,
                    num_partitions: int = 1, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read the result of SQL run in the database, as a derived table."""
    return read_jdbc(spark, db, f"({sql}) q", split_column, num_partitions, bounds)
