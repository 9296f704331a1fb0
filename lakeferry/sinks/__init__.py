"""Writers: file tables (append, overwrite, dynamic partition overwrite, safe replace) and JDBC."""

from lakeferry.sinks.files import (
    FileTarget,
    write_files,
    replace_table,
    create_table_if_absent,
    schema_from_ddl,
)
from lakeferry.sinks.jdbc import JdbcTarget

__all__ = [
    "FileTarget",
    "write_files",
    "replace_table",
    "create_table_if_absent",
    "schema_from_ddl",
    "JdbcTarget",
]
