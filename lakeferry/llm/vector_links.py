"""Near-duplicate embeddings: link vectors of one group by their cosine similarity.

Vectors that point almost the same way share signs along most random
directions, so tables of sign patterns bring them together.  Inside a bucket,
one-bit codes of the randomly rotated vectors, with a stored correction factor
each, give unbiased estimates of inner products and bounds on their error.
Only pairs whose bound reaches the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.components import connected_components

#: A linked pair shares no bucket with at most this probability.
MISS = 1e-7
#: Buckets above this size are compared in blocks, by several tasks.
BLOCK = 1000
#: Error bounds are so many standard deviations wide.
_WIDTH = 4.5
_LEVELS = 15
_PAIRS = 1 << 16


def sign_tables(n_vectors: int, cosine: float) -> tuple[int, int]:
    """How many signs a bucket's pattern has, and how many tables of buckets keep the chance of a miss below MISS.

    Patterns grow with the logarithm of the number of vectors, so that buckets
    of unlike vectors stay small.
    """
    bits = min(30, max(8, ceil(log2(max(n_vectors, 1))) - 4))
    same = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(MISS) / log(1 - same))


@lru_cache(maxsize=8)
def _rotations(size: int, n: int) -> np.ndarray:
    """n random rotations side by side, the same in every process."""
    rng = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(n)], axis=1)


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors.

    Returns words of 64 bits: the signs of the rotated vector, then four planes
    of its coordinates in 16 steps; and numbers: the correction factor (the
    inner product of the vector with its own signs), the lowest step, the step
    width and the sum of the stepped coordinates.
    """
    n, size = x.shape
    turned = x @ _rotations(size, 1)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-12) / _LEVELS
    # Rounding up or down at random, with fixed draws, keeps the estimate unbiased.
    draws = np.random.default_rng(size + 1).random(size)
    steps = np.minimum(np.floor((turned - low) / step + draws), _LEVELS).astype(np.uint8)
    planes = np.stack([turned > 0, *(steps >> k & 1 for k in range(4))], axis=1).astype(np.uint8)
    padded = np.zeros((n, 5, -(-size // 64) * 64), dtype=np.uint8)
    padded[:, :, :size] = planes
    words = np.packbits(padded, axis=2).view(np.uint64)
    factor = np.abs(turned).sum(axis=1) / size**0.5
    total = low[:, 0] * size + step[:, 0] * steps.sum(axis=1)
    return words, np.stack([factor, low[:, 0], step[:, 0], total], axis=1)


def estimate(words: np.ndarray, numbers: np.ndarray, i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of vectors i and j from their codes: the estimates, and bounds on their errors."""
    signs = words[j, 0]
    both = sum((np.bitwise_count(signs & words[i, k + 1]).sum(axis=1).astype(float) * 2**k for k in range(4)), np.zeros(len(i)))
    ones = np.bitwise_count(signs).sum(axis=1)
    factor, (_, low, step, total) = numbers[j, 0], numbers[i].T
    found = (2 * (low * ones + step * both) - total) / size**0.5 / factor
    spread = np.sqrt(np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor + step / 2 / factor
    return found, _WIDTH * spread


def _patterns(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Columns vector and others -> the others and `patterns`, the vector's bucket in each table."""
    for batch in batches:
        vectors = batch.column(0)
        sizes = np.asarray(vectors.value_lengths())
        flat, starts = np.asarray(vectors.flatten(), dtype=float), np.cumsum(sizes) - sizes
        out = np.zeros((len(sizes), tables), dtype=np.int32)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            x = flat[starts[own][:, None] + np.arange(size)]
            turned = x @ _rotations(int(size), -(-bits * tables // int(size)))[:, : bits * tables]
            out[own] = (turned > 0).reshape(len(own), tables, bits) @ (1 << np.arange(bits))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * tables), pa.array(out.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "patterns"])


def _whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that never cut a group of equal keys, with the offsets of the groups."""

    def edges(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        new[:1] = True
        for k in range(n_keys):
            x = np.asarray(table.column(k))
            new[1:] |= x[1:] != x[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (table if held is None else pa.concat_tables([held, table])).combine_chunks()
        cuts = edges(table)
        held = table.slice(cuts[-2]) if len(cuts) > 1 else table
        if len(cuts) > 2:
            yield table.slice(0, cuts[-2]), cuts[:-1]
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def _pairs(groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows inside groups, a bounded number at once."""
    end = np.repeat(groups[1:], np.diff(groups))
    rows, shift = np.arange(groups[-1]), 1
    while len(rows := rows[rows + shift < end[rows]]):
        many = max(1, min(64, _PAIRS // len(rows)))
        i = np.repeat(rows, many)
        j = i + np.tile(np.arange(shift, shift + many), len(rows))
        inside = j < end[i]
        for at in range(0, len(i), _PAIRS):
            part = slice(at, at + _PAIRS)
            yield i[part][inside[part]], j[part][inside[part]]
        shift += many


def _trees(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each of n rows reaches over the pairs."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], least)
        np.minimum.at(new, label[j], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Count the links of each vector inside its buckets, and name one vector it is tied to."""
    for table, groups in _whole_groups(batches, 6):
        sizes = np.asarray(table.column("size"))[groups[:-1]]
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            some = groups[own[0] : own[-1] + 2]
            yield _linked(table.slice(some[0], some[-1] - some[0]), some - some[0], int(size), cosine)


def _linked(table: pa.Table, groups: np.ndarray, size: int, cosine: float) -> pa.RecordBatch:
    ids, weight, at = (np.asarray(table.column(c)) for c in ("id", "weight", "table"))
    chunk, x, y = (np.asarray(table.column(c)) for c in ("chunk", "x", "y"))
    vectors = np.asarray(table.column("vector").combine_chunks().flatten(), dtype=float).reshape(len(ids), size)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    patterns = np.asarray(table.column("patterns").combine_chunks().flatten()).reshape(len(ids), -1)
    words, numbers = encode(vectors)
    links, kept = np.zeros(len(ids), dtype=np.int64), [(np.zeros(0, np.int64),) * 2]
    for i, j in _pairs(groups):
        ok = (x[i] == y[i]) | (chunk[i] != chunk[j])
        i, j = i[ok], j[ok]
        found, bound = estimate(words, numbers, i, j, size)
        i, j = (v[found + bound >= cosine] for v in (i, j))
        exact = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine
        i, j = i[exact], j[exact]
        # A pair that shares several buckets counts in the first of them.
        first = (patterns[i] == patterns[j]).argmax(axis=1) == at[i]
        i, j = i[first], j[first]
        np.add.at(links, i, weight[j])
        np.add.at(links, j, weight[i])
        kept.append((i, j))
    tied = _trees(len(ids), *(np.concatenate([k[s] for k in kept]) for s in (0, 1)))
    some = links > 0
    return pa.RecordBatch.from_arrays([pa.array(v[some]) for v in (ids, ids[tied], links)], names=["id", "tied", "links"])


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal group with a cosine of at least `cosine`, and find what the links connect.

    Returns a row for each row of vectors: id, n_links (other vectors linked to
    it) and component_id, the smallest id that links reach from it.  A vector
    without a group, or one that is null, empty, all zeros, or holds a null or
    non-finite number, links with nothing.  Vectors of unlike lengths are not
    compared.  Equal vectors are compared once, for all of them; rows that share
    an id are vectors of their own.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.expr(
        "group is not null and vector is not null and exists(vector, v -> v != 0)"
        " and forall(vector, v -> v is not null and abs(v) < double('infinity') and not isnan(v))"
    )
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = rows.where("usable").groupBy("group", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    classes = classes.where("id is not null").checkpoint()
    bits, tables = sign_tables(classes.count(), cosine)

    keyed = classes.select("vector", "id", "weight", F.xxhash64("group", F.size("vector")).alias("group"), F.size("vector").alias("size"))
    schema = "vector array<double>, id long, weight long, group long, size int, patterns array<int>"
    bucketed = keyed.mapInArrow(lambda b: _patterns(b, bits, tables), schema)
    entries = bucketed.select("*", F.posexplode("patterns").alias("table", "pattern"))
    bucket = ["size", "group", "table", "pattern"]
    shared = entries.groupBy(*bucket).count().where("count > 1").withColumn("chunks", F.ceil(F.col("count") / BLOCK).cast("int"))
    placed = entries.join(shared, bucket).withColumn("chunk", F.expr("cast(pmod(xxhash64(id), chunks) as int)"))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    spread = spread.withColumn("x", F.least("chunk", "other")).withColumn("y", F.greatest("chunk", "other"))
    block = [*bucket, "x", "y"]
    blocks = spread.select(*block, "chunk", "id", "weight", "vector", "patterns").repartition(*block).sortWithinPartitions(*block)
    found = blocks.mapInArrow(lambda b: _compare(b, cosine), "id long, tied long, links long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(found, "id", "tied").withColumnRenamed("node", "id")
    classes = classes.join(links, "id", "left").join(reached, "id", "left")
    known = classes.select("group", "vector", F.lit(True).alias("usable"), "id", "weight", "links", "component").withColumnRenamed("id", "first")
    joined = rows.join(known, ["group", "vector", "usable"], "left")
    return joined.select(
        "id",
        F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "first", "id").alias("component_id"),
    )
