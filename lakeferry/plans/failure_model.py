"""Which runs are likely to fail or stall: a logistic model over the run history.

Each run becomes one example: its mapping, mode, start hour, how the
mapping's recent runs ended, how many failed in a row before it and how
long since the mapping last loaded; the label is whether it failed or never
finished.  Runs are split by start time: the earliest share trains the
model and the latest runs are held out, so the model is judged on runs it
has not seen, in the order they would arrive.  Training is Spark MLlib's
distributed logistic regression.
"""

from __future__ import annotations

import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.checkpoints import checkpoint_folder
from lakeferry.history.events import FAILED, LOADED, distinct_events

RECENT_RUNS = 5


def run_examples(events: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row per run with its features and its outcome (1 failed or stalled, 0 loaded)."""
    runs = distinct_events(events).groupBy("replication_id").agg(
        F.max("mapping_id").alias("mapping_id"),
        F.max("created_at").alias("created_at"),
        F.max((F.col("status") == LOADED).cast("int")).alias("loaded"),
        F.max((F.col("status") == FAILED).cast("int")).alias("failed"),
    )
    runs = runs.withColumn("label", F.when(F.col("loaded") == 1, 0.0).otherwise(1.0))
    recent = (Window.partitionBy("mapping_id").orderBy("created_at", "replication_id")
              .rowsBetween(-RECENT_RUNS, -1))
    prev = Window.partitionBy("mapping_id").orderBy("created_at", "replication_id")
    before = prev.rowsBetween(Window.unboundedPreceding, -1)
    hour = F.hour("created_at").cast("double")
    start_s = F.unix_micros(F.col("created_at").cast("timestamp")) / F.lit(1e6)
    modes = mappings.select("mapping_id", F.coalesce("cdc_type", F.lit("?")).alias("mode"))
    return (runs.join(modes, "mapping_id", "left")
            .withColumn("_seq", F.row_number().over(prev))
            .withColumn("_start_s", start_s)
            .withColumn("recent_fail_rate", F.coalesce(F.avg("label").over(recent), F.lit(0.0)))
            .withColumn("previous_failed", F.coalesce(F.lag("label").over(prev), F.lit(0.0)))
            # Failures in a row just before this run, and hours since the last successful run.
            .withColumn("_last_ok_seq", F.max(F.when(F.col("label") == 0, F.col("_seq"))).over(before))
            .withColumn("_last_ok_s", F.max(F.when(F.col("label") == 0, F.col("_start_s"))).over(before))
            .withColumn("failure_streak", F.log1p(
                (F.col("_seq") - 1 - F.coalesce(F.col("_last_ok_seq"), F.lit(0))).cast("double")))
            .withColumn("hours_since_success", F.log1p(F.coalesce(
                (F.col("_start_s") - F.col("_last_ok_s")) / F.lit(3600.0), F.lit(24.0 * 365))))
            .withColumn("hour_sin", F.sin(hour * F.lit(2 * math.pi / 24)))
            .withColumn("hour_cos", F.cos(hour * F.lit(2 * math.pi / 24)))
            .withColumn("mapping_key", F.col("mapping_id").cast("string"))
            .withColumn("mode", F.coalesce("mode", F.lit("?"))))


def failure_model(events: DataFrame, mappings: DataFrame, train_share: float = 0.8,
                  threshold: float = 0.5) -> DataFrame:
    """Held-out runs with their predicted failure probability and the actual outcome."""
    examples = run_examples(events, mappings)
    ordered = examples.withColumn("t", F.unix_micros(F.col("created_at").cast("timestamp")))
    cut = ordered.approxQuantile("t", [train_share], 0.001)[0]
    train = ordered.where(F.col("t") <= F.lit(cut))
    test = ordered.where(F.col("t") > F.lit(cut))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["mapping_key", "mode"], outputCols=["mapping_ix", "mode_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["mapping_ix", "mode_ix"], outputCols=["mapping_vec", "mode_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["mapping_vec", "mode_vec", "hour_sin", "hour_cos", "recent_fail_rate",
                                   "previous_failed", "failure_streak", "hours_since_success"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    # A fitted model holds on to its session, which cannot be sent to tasks; one that is read back does not.
    path = f"{checkpoint_folder(events.sparkSession)}/failure-model-{uuid.uuid4()}"
    pipeline.fit(train).write().save(path)
    model = PipelineModel.load(path)
    scored = model.transform(test)
    p = vector_to_array("probability")[1]
    return scored.select(
        "replication_id", "mapping_id", "created_at",
        F.col("label").cast("boolean").alias("failed_or_stalled"),
        p.alias("failure_probability"),
        (p >= F.lit(threshold)).alias("predicted_failure"),
    )
