"""Readers: file tables in any Spark format, and database tables over JDBC."""

from lakeferry.sources.files import (
    path_exists,
    read_options,
    read_table,
    read_text_source,
    csv_inferred_scan,
    read_partitions,
)
from lakeferry.sources.jdbc import JdbcTable, read_jdbc, read_jdbc_query, split_bounds
from lakeferry.sources.catalog import (
    TableCatalog,
    DataFrameCatalog,
    ParquetCatalog,
    FileSourceCatalog,
    CatalogByKind,
    EndpointCatalog,
    JdbcCatalog,
)

__all__ = [
    "path_exists",
    "read_options",
    "read_table",
    "read_text_source",
    "csv_inferred_scan",
    "read_partitions",
    "JdbcTable",
    "read_jdbc",
    "read_jdbc_query",
    "split_bounds",
    "TableCatalog",
    "DataFrameCatalog",
    "ParquetCatalog",
    "FileSourceCatalog",
    "CatalogByKind",
    "EndpointCatalog",
    "JdbcCatalog",
]
