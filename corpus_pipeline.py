"""Prepare a document corpus for training: filter, deduplicate, clean and pack.

Each stage takes the documents that the one before kept.  All but the last
return the columns of documents; the last one holds the token ids of each piece of
a document and its place in a training sequence.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.near_copies import near_copy_classes
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.passage_quality import fit_quality, score_quality
from lakeferry.llm.passages import remove_repeated_passages
from lakeferry.llm.queries import GOOD, shared_folder, tokenizer_file
from lakeferry.llm.secrets import redact_secrets


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let the session pass rows to Python 1 MB at a time.

    Executors hold several batches for each core, outside Spark's heap, and
    the memory of large ones is not given back.  The setting stays, since a
    stage's result is computed after the stage returns.
    """

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
        return stage(spark, docs, sf_dir)

    return bounded


def _with_text(cut: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of docs with a new text and its length; null texts stay null."""
    new = F.when(F.col("row.text").isNotNull(), F.col(text))
    changed = {"text": new, "n_chars": F.coalesce(F.length(new), F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= GOOD).select("row.*")


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, once; rows without an id stay.

    Different texts under one id are different documents.
    """
    copies = near_copy_classes(docs).where("not kept").select(F.col("id").alias("doc_id"), "version")
    named = docs.where("doc_id is not null").withColumn("version", F.xxhash64("text"))
    kept = named.join(copies, ["doc_id", "version"], "left_anti").dropDuplicates(["doc_id", "version"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; lines and spaces elsewhere stay."""
    return _with_text(remove_repeated_passages(docs, spacing=True), docs, "kept")


@in_small_batches
def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return _with_text(redact_secrets(docs), docs, "redacted")


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all token ids in sequences of at most 2048; a sequence is its pieces' ids in the order of their offsets."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").read_text(), ids=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is kept in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = shared_folder(spark)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
