"""Mapping configuration: what to copy, from where, to where, and how.

A mapping names one source table, one target table and a replication mode.
Mappings arrive as rows of a configuration table (one row per mapping); this
module turns such a row into a validated, immutable ``Mapping``.  Passwords are
held out of ``repr`` so a mapping can be logged safely.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Any

FULL, APPEND, UPSERT = "F", "I", "U"
MODES = (FULL, APPEND, UPSERT)

DATABASE, FILES = "mysql", "file_system"


@dataclass(frozen=True)
class Endpoint:
    """One side of a mapping: a database table or a file table.

    For a database, ``url`` is the JDBC URL.  For files, the configured URL is
    ``<path>|<format>``; it is split into ``url`` (the path) and ``fmt``.
    """

    kind: str
    url: str
    db_name: str | None
    object_name: str
    keys: tuple[str, ...] = ()
    fmt: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False, compare=False)

    @property
    def is_database(self) -> bool:
        return self.kind == DATABASE

    @property
    def is_files(self) -> bool:
        return self.kind == FILES

    @staticmethod
    def parse(kind: str, url: str, db_name: str | None, object_name: str,
              keys: str | None, user: str | None, password: str | None) -> "Endpoint":
        fmt = None
        if kind == FILES and url is not None and "|" in url:
            url, fmt = url.rsplit("|", 1)
        key_list = tuple(k.strip() for k in (keys or "").split(",") if k.strip())
        return Endpoint(kind=kind, url=url, db_name=db_name, object_name=object_name,
                        keys=key_list, fmt=fmt, user=user, password=password)


@dataclass(frozen=True)
class PartitionColumn:
    """A derived column: ``name`` computed by the SQL ``expression``."""

    name: str
    expression: str


@dataclass(frozen=True)
class Mapping:
    """One source-to-target copy, as configured."""

    mapping_id: int
    source: Endpoint
    target: Endpoint
    mode: str
    cdc_column: str
    is_ever_success: bool
    partition_strategy: tuple[PartitionColumn, ...] = ()
    source_query: str | None = None
    configured_watermark: str | None = None
    create_table_ddl: str | None = None
    engine_query: str | None = None
    load_query: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return [p.name for p in self.partition_strategy]

    @property
    def keys(self) -> list[str]:
        return list(self.target.keys or self.source.keys)

    def secrets(self) -> list[str]:
        return [s for s in (self.source.password, self.target.password) if s]

    @staticmethod
    def from_row(row: Any) -> "Mapping":
        """Build a mapping from a configuration row (a ``Row`` or a dict)."""
        r = row.asDict(recursive=True) if hasattr(row, "asDict") else dict(row)
        strategy = tuple(
            PartitionColumn(p["column"], p["expression"]) for p in (r.get("partition_strategy") or [])
        )
        source = Endpoint.parse(r["source_db_type"], r["source_db_url"], r.get("source_db_name"),
                                r["source_object_name"], r.get("source_object_p_key"),
                                r.get("source_user_name"), r.get("source_password"))
        target = Endpoint.parse(r["target_db_type"], r["target_db_url"], r.get("target_db_name"),
                                r["target_object_name"], r.get("target_object_p_key"),
                                r.get("target_user_name"), r.get("target_password"))
        return Mapping(
            mapping_id=int(r["mapping_id"]),
            source=source,
            target=target,
            mode=r["cdc_type"],
            cdc_column=r["cdc_column"],
            is_ever_success=bool(r.get("is_ever_success")),
            partition_strategy=strategy,
            source_query=r.get("source_transformation_query"),
            configured_watermark=r.get("cdc_column_max_value"),
            create_table_ddl=r.get("create_table_ddl"),
            engine_query=r.get("engine_transformation_query"),
            load_query=r.get("load_transformation_query"),
        )

    def with_changes(self, **changes: Any) -> "Mapping":
        return replace(self, **changes)


def load_mappings(mappings_df) -> list[Mapping]:
    """Read the configuration table into mappings.

    The configuration table holds one row per mapping (a handful to a few
    thousand rows), so it is brought to the driver; table data never is.
    """
    return [Mapping.from_row(r) for r in mappings_df.orderBy("mapping_id").collect()]
