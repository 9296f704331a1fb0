"""A manifest that proves what each document of a corpus held when it was sealed.

The digests of a group's documents are the leaves of a Merkle tree.  The tops of
all groups' trees are in turn the leaves of one more tree, whose top stands for
the whole corpus.  A parent hashes two neighbours; at the end of a level it may
hash one.

Only every few levels are stored, as blocks of neighbouring nodes.  A document's
proof also needs nodes from the levels between.  They are hashed again from the
stored nodes below them, one block at a time, and dropped once the proofs of the
block are made.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.sources.files import path_exists

#: Stored levels are this far apart, so a stored block has at most 2 ** _STEP nodes.
_STEP = 5
_WIDTH = 1 << _STEP
#: Blocks whose proofs are made at once.
_AT_ONCE = 100


def digest(*parts: str) -> str:
    """The hexadecimal SHA-256 of texts written one after the other."""
    return sha256("".join(parts).encode()).hexdigest()


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The top of the tree that a leaf and its proof lead to.

    A step of a proof is the neighbour to hash with, after "<" if it stands on
    the left and ">" if it stands on the right; ">" alone means no neighbour.
    """
    for step in proof:
        leaf = digest(step[1:], leaf) if step[0] == "<" else digest(leaf, step[1:])
    return leaf


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: for each column its size in bytes, a colon and its text, or "-" for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """A block's nodes and all levels above them, up to the next stored level or the top of the tree."""
    levels = [nodes]
    while len(levels[-1]) > 1 if size <= _WIDTH else len(levels) <= _STEP:
        below = levels[-1]
        levels.append([digest(*below[k : k + 2]) for k in range(0, len(below), 2)])
    return levels


def _above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node of the next stored level that stands for each block."""
    for batch in batches:
        size = batch.column("size").to_pylist()
        tops = [_levels(nodes, n)[-1][0] for nodes, n in zip(batch.column("digests").to_pylist(), size, strict=True)]
        columns = [batch.column("tree"), batch.column("block"), pa.array([-(-n // _WIDTH) for n in size], pa.int64()), pa.array(tops, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["tree", "position", "size", "digest"])


def _siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a block with its proof: neighbours inside the block, then the proof of the block's top."""
    kept = ["tree", "subroot", "root"]
    for batch in (b.slice(k, _AT_ONCE) for b in batches for k in range(0, b.num_rows, _AT_ONCE)):
        rows, position, proofs, folded = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in ("block", "size", "digests", "copies", "proof"))
        for row, (block, size, nodes, copies, rest) in enumerate(zip(*columns, strict=True)):
            levels = _levels(nodes, size)[:-1]
            for k, (node, copy) in enumerate(zip(nodes, copies, strict=True)):
                proof = []
                for height, level in enumerate(levels):
                    at = k >> height
                    other = level[at ^ 1] if at ^ 1 < len(level) else ""
                    proof.append(("<" if at & 1 else ">") + other)
                proof += rest
                rows.append(row)
                position.append(block * _WIDTH + k)
                proofs.append(proof)
                folded.append(fold(copy or node, proof))
        take = pa.array(rows, pa.int64())
        arrays = [batch.column(c).take(take) for c in kept]
        arrays += [pa.array(position, pa.int64()), batch.column("ids").flatten(), batch.column("digests").flatten(), pa.array(proofs, pa.list_(pa.string())), pa.array(folded, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=[*kept, "position", "id", "leaf", "proof", "folded"])


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's position in its tree and the size of the tree; leaves are ordered by id and then by digest."""
    order = ["tree", "id", "digest"]
    cut = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    cut = cut.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    tree = Window.partitionBy("tree")
    runs = cut.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return cut.join(runs, ["tree", "part"]).select(*leaves.columns, (F.col("at") + F.col("shift")).alias("position"), "size")


def _grow(leaves: DataFrame, path: str) -> DataFrame:
    """Write the stored levels of all trees below `path`; returns `tree` and `digest`, the top of each."""
    spark, none = leaves.sparkSession, F.lit(None)
    nodes = _placed(leaves)
    id_type, size = leaves.schema["id"].dataType, nodes.agg(F.max("size")).first()[0] or 1
    tops, layer = [], 0
    while True:
        blocks = nodes.groupBy("tree", F.shiftright("position", _STEP).alias("block"), "size").agg(F.array_sort(F.collect_list(F.struct("position", "digest", "id", "copy"))).alias("nodes"))
        stored = blocks.select("tree", "block", "size", F.col("nodes.digest").alias("digests"), F.col("nodes.id").alias("ids"), F.col("nodes.copy").alias("copies"))
        stored.write.parquet(f"{path}/{layer}")
        stored = spark.read.schema(stored.schema).parquet(f"{path}/{layer}")
        whole = F.col("size") <= _WIDTH
        node = "tree string, position long, size long, digest string"
        tops.append(stored.where(whole).mapInArrow(_above, node).select("tree", "digest"))
        if size <= _WIDTH:
            break
        nodes = stored.where(~whole).mapInArrow(_above, node).select("*", none.cast(id_type).alias("id"), none.cast("string").alias("copy"))
        size, layer = -(-size // _WIDTH), layer + 1
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return found


def _descend(spark: SparkSession, path: str, above: DataFrame, id_type: str) -> DataFrame:
    """The proof of every leaf below `path`, given in `above` the proof of each tree's top."""
    layers = 0
    while path_exists(spark, f"{path}/{layers}"):
        layers += 1
    schema = f"tree string, subroot string, root string, position long, id {id_type}, leaf string, proof array<string>, folded string"
    found = None
    for layer in reversed(range(layers)):
        blocks = spark.read.parquet(f"{path}/{layer}")
        whole = F.col("size") <= _WIDTH
        joined = blocks.where(whole).join(above, "tree")
        if found is not None:
            parents = found.select("tree", F.col("position").alias("block"), "proof", "subroot", "root")
            joined = joined.unionByName(blocks.where(~whole).join(parents, ["tree", "block"]))
        found = joined.mapInArrow(_siblings, schema)
    return found


def write_manifest(docs: DataFrame, path: str, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id", group_col: str = "lang", copy: Mapping[str, Column] | None = None) -> None:
    """Seal documents in a new manifest at `path`.

    A document's digest covers `columns`, in that order.  Each value of
    `group_col`, null included, has a tree of its own; its leaves are ordered by
    id, null first, and rows that share an id by their digests.  Every row is a
    leaf, repeated ones too.  `copy` gives expressions for columns as a copy of
    the documents holds them, for that copy to be checked against the manifest.
    A table without rows gives a manifest without proofs.
    """
    own = [F.col(c) for c in columns]
    copied = leaf_digest([copy[c] if c in copy else F.col(c) for c in columns]) if copy else F.lit(None).cast("string")
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(name.alias("tree"), F.col(id_col).alias("id"), leaf_digest(own).alias("digest"), copied.alias("copy"))
    tops = _grow(leaves, f"{path}/documents")
    _grow(tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.lit(None).cast("string").alias("copy")), f"{path}/groups")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """The proof of every document in a manifest.

    Returns id; leaf, the document's digest; subroot and root, the tops of its
    group's tree and of the whole; proof, the steps from the leaf to the root
    as `fold` takes them; and folded, where they lead from the digest of the
    copy that was given with the documents, or else from the leaf.  A copy is
    unchanged if folded equals root.
    """
    start = spark.range(1).select(F.lit("").alias("tree"), F.expr("cast(array() as array<string>)").alias("proof"), *(F.lit(None).cast("string").alias(c) for c in ("subroot", "root")))
    groups = _descend(spark, f"{path}/groups", start, "string")
    above = groups.select(F.col("id").alias("tree"), "proof", F.col("leaf").alias("subroot"), F.col("folded").alias("root"))
    ids = spark.read.parquet(f"{path}/documents/0").schema["ids"].dataType.elementType.simpleString()
    return _descend(spark, f"{path}/documents", above, ids).select("id", "leaf", "subroot", "root", "proof", "folded")
