"""The folder for intermediate data that all executors share."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one in its warehouse is set from now on."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()
