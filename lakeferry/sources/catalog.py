"""Where a mapping's source table lives.

A catalog resolves a configured source (database, table name) to a
DataFrame, and runs the mapping's source SQL against it: inside the database
for JDBC, or with Spark SQL over the table for file and lake sources.  Jobs
take a catalog as an argument, so the same job runs against a production
database, a lake of Parquet tables, or DataFrames built by the caller.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping as MappingType

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.files import path_exists, read_text_source
from lakeferry.sources.jdbc import JdbcTable, read_jdbc, read_jdbc_query
from lakeferry.spec import Endpoint


class MissingTable(LookupError):
    """The configured source table does not exist."""


class TableCatalog:
    """Resolves endpoints to DataFrames. Subclasses implement ``table``."""

    dialect = "spark"

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, endpoint: Endpoint) -> DataFrame:
        raise NotImplementedError

    def dialect_for(self, endpoint: Endpoint) -> str:
        """How SQL text sent to this source must write literals: spark, mysql or standard."""
        if self.dialect == "jdbc":
            return "mysql" if (endpoint.url or "").startswith("jdbc:mysql") else "standard"
        return self.dialect

    def exists(self, endpoint: Endpoint) -> bool:
        try:
            self.table(endpoint)
        except MissingTable:
            return False
        return True

    def query(self, endpoint: Endpoint, sql: str) -> DataFrame:
        """Run source SQL that names the endpoint's table, with Spark SQL over that table."""
        names = [re.escape(endpoint.object_name)]
        if endpoint.db_name:
            names.insert(0, re.escape(f"{endpoint.db_name}.{endpoint.object_name}"))
        pattern = r"(?i)(\b(?:from|join)\s+)(" + "|".join(names) + r")\b"
        rewritten, n = re.subn(pattern, r"\1{source_table}", sql)
        if n == 0:
            raise ValueError(f"source query does not read {endpoint.object_name}: {sql}")
        return self.spark.sql(rewritten, source_table=self.table(endpoint))


class DataFrameCatalog(TableCatalog):
    """Source tables given as DataFrames, by object name."""

    def __init__(self, spark: SparkSession, tables: MappingType[str, DataFrame | Callable[[], DataFrame]]):
        super().__init__(spark)
        self.tables = dict(tables)

    def table(self, endpoint: Endpoint) -> DataFrame:
        if endpoint.object_name not in self.tables:
            raise MissingTable(endpoint.object_name)
        t = self.tables[endpoint.object_name]
        return t() if callable(t) else t


class ParquetCatalog(TableCatalog):
    """A folder of Parquet tables, one per object name (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, endpoint: Endpoint) -> str:
        return f"{self.root}/{endpoint.object_name}{self.suffix}"

    def table(self, endpoint: Endpoint) -> DataFrame:
        p = self.path(endpoint)
        if not path_exists(self.spark, p):
            raise MissingTable(endpoint.object_name)
        return self.spark.read.parquet(p)


class FileSourceCatalog(TableCatalog):
    """File sources as delivered: every CSV column is read as text, with a header.

    ``locate`` maps an endpoint to its path; by default the configured
    ``<path>|<format>`` URL.
    """

    def __init__(self, spark: SparkSession, locate: Callable[[Endpoint], str] | None = None):
        super().__init__(spark)
        self.locate = locate or (lambda ep: ep.url)

    def table(self, endpoint: Endpoint) -> DataFrame:
        path = self.locate(endpoint)
        if not path_exists(self.spark, path):
            raise MissingTable(path)
        return read_text_source(self.spark, path, endpoint.fmt or "csv")


class CatalogByKind(TableCatalog):
    """Database endpoints from one catalog, file endpoints from another."""

    def __init__(self, spark: SparkSession, databases: TableCatalog, files: TableCatalog):
        super().__init__(spark)
        self.databases = databases
        self.files = files

    def _pick(self, endpoint: Endpoint) -> TableCatalog:
        return self.files if endpoint.is_files else self.databases

    def table(self, endpoint: Endpoint) -> DataFrame:
        return self._pick(endpoint).table(endpoint)

    def query(self, endpoint: Endpoint, sql: str) -> DataFrame:
        return self._pick(endpoint).query(endpoint, sql)

    def dialect_for(self, endpoint: Endpoint) -> str:
        return self._pick(endpoint).dialect_for(endpoint)


class JdbcCatalog(TableCatalog):
    """Database sources: reads run in parallel key ranges, source SQL runs in the database."""

    dialect = "jdbc"

    def __init__(self, spark: SparkSession, db: JdbcTable, split_column: str | None = None,
                 num_partitions: int = 1):
        super().__init__(spark)
        self.db = db
        self.split_column = split_column
        self.num_partitions = num_partitions

    def _name(self, endpoint: Endpoint) -> str:
        return f"{endpoint.db_name}.{endpoint.object_name}" if endpoint.db_name else endpoint.object_name

    def table(self, endpoint: Endpoint) -> DataFrame:
        return read_jdbc(self.spark, self.db, self._name(endpoint), self.split_column, self.num_partitions)

    def query(self, endpoint: Endpoint, sql: str) -> DataFrame:
        return read_jdbc_query(self.spark, self.db, sql, self.split_column, self.num_partitions)


class EndpointCatalog(TableCatalog):
    """Each source read where its mapping says: a database through JDBC with the endpoint's own
    URL and login (in parallel key ranges over ``split_column``), or files as delivered."""

    def __init__(self, spark: SparkSession, split_column: str | None = None, num_partitions: int = 1,
                 fetch_size: int = 10_000):
        super().__init__(spark)
        self.split_column = split_column
        self.num_partitions = num_partitions
        self.fetch_size = fetch_size
        self.files = FileSourceCatalog(spark)

    def _jdbc(self, endpoint: Endpoint) -> JdbcCatalog:
        db = JdbcTable(endpoint.url, endpoint.user, endpoint.password, fetch_size=self.fetch_size)
        return JdbcCatalog(self.spark, db, self.split_column, self.num_partitions)

    def table(self, endpoint: Endpoint) -> DataFrame:
        return self.files.table(endpoint) if endpoint.is_files else self._jdbc(endpoint).table(endpoint)

    def query(self, endpoint: Endpoint, sql: str) -> DataFrame:
        return self.files.query(endpoint, sql) if endpoint.is_files else self._jdbc(endpoint).query(endpoint, sql)

    def dialect_for(self, endpoint: Endpoint) -> str:
        return self.files.dialect_for(endpoint) if endpoint.is_files else self._jdbc(endpoint).dialect_for(endpoint)

    def exists(self, endpoint: Endpoint) -> bool:
        if endpoint.is_files:
            return self.files.exists(endpoint)
        try:
            self._jdbc(endpoint).table(endpoint).schema
        except Exception:
            return False
        return True
