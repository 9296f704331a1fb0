"""Database targets over JDBC."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.sources.jdbc import JdbcTable, read_jdbc


@dataclass(frozen=True)
class JdbcTarget:
    """A database table.  ``column_types`` sets column types when Spark creates it."""

    db: JdbcTable
    table: str
    column_types: str | None = None
    batch_size: int = 10_000

    def _writer(self, df: DataFrame, mode: str):
        w = (df.write.format("jdbc").options(**self.db.options())
             .option("dbtable", self.table).option("batchsize", str(self.batch_size)).mode(mode))
        if self.column_types:
            w = w.option("createTableColumnTypes", self.column_types)
        return w

    def exists(self, spark: SparkSession) -> bool:
        try:
            read_jdbc(spark, self.db, f"(SELECT * FROM {self.table} WHERE 1=0) e").schema
        except Exception:
            return False
        return True

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        return read_jdbc(spark, self.db, self.table)

    def append(self, df: DataFrame) -> None:
        self._writer(df, "append").save()

    def overwrite(self, df: DataFrame, tag: str | None = None) -> None:
        # truncate keeps the table's declared types where the database allows it.
        self._writer(df, "overwrite").option("truncate", "true").save()

    def create(self, spark: SparkSession, schema: StructType) -> bool:
        if self.exists(spark):
            return False
        self._writer(spark.createDataFrame([], schema), "errorifexists").save()
        return True
