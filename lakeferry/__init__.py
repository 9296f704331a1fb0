"""lakeferry: table replication between databases and file tables, on Spark.

A mapping names a source table, a target table and a mode: full refresh,
append of rows changed since a high-water mark, or keyed upsert that
rewrites only the partitions the change touches.  Every run is logged to an
append-only status table from which current state, resume points and
reports are derived.  All data work is DataFrame and Spark SQL operations.
"""

__version__ = "0.1.0"
