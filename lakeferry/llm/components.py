"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let queries made inside free their shuffle files when they end, not when the driver next collects garbage.

    For jobs of many steps, each of which is stored: running the same
    DataFrame again would shuffle its data again.
    """
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node that has a link the smallest node it can reach.

    links holds pairs of ids, long or of another type with an order, in columns `a` and `b`, in any order, repeats
    and self-links allowed; rows with a null are ignored.  Returns `node` and
    `component`.  Links are rewired step by step until every node points at the
    smallest node of its component.  Each step is a few joins and is kept in
    the session's checkpoint folder, so that a lost executor costs one step.
    """
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    pairs = pairs.where(F.col("hi") > F.col("lo")).distinct().checkpoint()
    before = None
    while before != (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()):
        before = now
        both = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            pairs.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        # Larger neighbours move to the smallest neighbour ...
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))
        # ... and then smaller neighbours do.
        larger = larger.distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        pairs = smaller.union(least.select("hi", F.col("least").alias("lo"))).distinct().checkpoint()
    roots = pairs.select(F.col("lo").alias("node")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
