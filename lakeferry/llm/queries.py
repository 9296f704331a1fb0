"""Reports over a folder of corpus tables, one function per operator of this package.

Each function takes a session and the folder that holds the tables
(``<root>/documents.parquet`` and so on) and returns a DataFrame.  Tokenizer
files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.checkpoints import checkpoint_folder
from lakeferry.llm.fingerprints import compare_with_next
from lakeferry.llm.merkle_manifest import read_proofs, write_manifest
from lakeferry.llm.near_copies import near_copy_classes
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.passage_quality import fit_quality, score_quality
from lakeferry.llm.passages import remove_repeated_passages
from lakeferry.llm.personal_data import find_personal_data
from lakeferry.llm.piece_encoding import decode_pieces, encode_pieces
from lakeferry.llm.secrets import find_secrets
from lakeferry.llm.source_divergence import source_divergence as compare_sources
from lakeferry.llm.token_files import read_token_files, write_token_files
from lakeferry.llm.vector_links import link_vectors

#: Documents whose hashed id is 0 modulo this number are never trained on.
FOLDS = 5
GOOD = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    checkpoint_folder(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def shared_folder(spark: SparkSession) -> str:
    """A new path in the folder that all executors share."""
    return f"{checkpoint_folder(spark)}/lakeferry-{uuid.uuid4()}"


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, as links and connected groups."""
    found = link_vectors(_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in documents, and whether one or many sources use them."""
    found = find_secrets(_table(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans",
        "n_reuse", "n_live", "n_example", "repositories",
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is a repeat of an earlier one's passages, and a digest of what is left."""
    cut = remove_repeated_passages(_table(spark, root, "documents"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, and list what they hold for each document."""
    path = shared_folder(spark)
    vocabulary = tokenizer_file("word_bpe_49k.json").read_text()
    write_token_files(_table(spark, root, "documents"), path, vocabulary, end_id=1)
    return read_token_files(spark, path)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of them never serves for training."""
    documents = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = fit_quality(documents, _table(spark, root, "labels").where(~held_out))
    scored = score_quality(documents, model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    packed = pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json").read_text())
    return packed.withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of documents and of their edits, and how alike these and neighbours are."""
    found = compare_with_next(_table(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to; one document of each is kept."""
    found = near_copy_classes(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "kept")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode documents with a SentencePiece model and decode them again."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    decoded = decode_pieces(encode_pieces(_table(spark, root, "documents"), model), model)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_pieces"), "ids_crc32", F.sha2("text", 256).alias("decoded_sha256"))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Seal the documents in a manifest and check a copy in which every seventh or so has a wrong length."""
    path = shared_folder(spark)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    write_manifest(_table(spark, root, "documents"), path, copy={"n_chars": F.col("n_chars") + changed.cast("int")})
    siblings = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return read_proofs(spark, path).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified")
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which terms each one overuses."""
    return compare_sources(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Addresses and numbers in documents that may point to a person."""
    found = find_personal_data(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), *(c for c in found.columns if c.startswith("n_")), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
