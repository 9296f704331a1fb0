"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is a bag of shingles: runs of five words, each weighted by how often
it occurs.  BagMinHash gives a bag a short signature in which the share of equal
entries is an unbiased estimate of the weighted Jaccard similarity.  Bands of
the signature find documents that may be similar; these are then compared by
the true overlap of their bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.components import connected_components, freed_shuffles
from lakeferry.llm.words import mix, phrase_hashes, row_runs, row_slices, split_words

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at similarity 0.8 shares no band with probability (1 - 0.8**7)**48, about one in 80,000.
BANDS, BAND_ROWS = 48, 7
#: Most documents that one task compares with each other are twice as many.
BLOCK = 500

_STEP = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENT = "struct<id:long, version:long>"


def shingle_bags(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: hash, row and count, by row.

    A text with fewer words than a shingle has one shingle, all its words.
    """
    words = split_words(texts)
    hashes, first = phrase_hashes(words, size)
    rows = np.searchsorted(words.offsets, first, side="right") - 1
    lengths = np.diff(words.offsets)
    for short in range(1, size):
        if (own := np.flatnonzero(lengths == short)).size:
            spans, start = phrase_hashes(words, short)
            hashes = np.append(hashes, spans[np.searchsorted(start, words.offsets[own])])
            rows = np.append(rows, own)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return hashes[at], rows[at], np.diff(np.append(at, len(rows)))


def bag_minhash(hashes: np.ndarray, rows: np.ndarray, counts: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures, one line of `size` entries for each bag; the lines of empty bags are infinite.

    The weights of a shingle are cut into levels [0, 1), [1, 2), [2, 4), [4, 8)
    and so on.  Each level has its own Poisson process of points in time, the
    faster the wider the level, and every point has a random signature entry
    and a random weight inside the level.  A bag takes the points below the
    shingle's count in it, and an entry is the time of its earliest point.  So
    the expected work hardly grows with the counts, and a process stops once
    its time is past every entry of its bag.
    """
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed, row, count = mix(hashes[which] + mix(level.astype(np.uint64))), rows[which], counts[which].astype(np.float64)
    time, drawn, many = np.zeros(len(which)), 0, 1
    entries = np.full(n_rows * size, np.inf)
    while len(seed):
        step = np.arange(drawn + 1, drawn + many + 1, dtype=np.uint64) * _STEP
        bits = mix(seed[:, None] + step)
        gaps = -np.log1p(-((bits >> np.uint64(11)) * 2.0**-53)) / (size * width[:, None])
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        marks = mix(bits)
        entry = ((marks >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        weight = low[:, None] + width[:, None] * ((marks & np.uint64(0xFFFFFFFF)) * 2.0**-32)
        taken = weight < count[:, None]
        np.minimum.at(entries, (row[:, None] * size + entry.astype(np.int64))[taken], times[taken])
        latest = entries.reshape(n_rows, size).max(axis=1)
        going = times[:, -1] < latest[row]
        seed, row, count, low, width, time = (x[going] for x in (seed, row, count, low, width, times[:, -1]))
        drawn, many = drawn + many, min(2 * many, 256)
    return entries.reshape(n_rows, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns text, id -> id, a hash of the whole bag in two parts, and the hashes of the signature's bands."""
    for batch in batches:
        for part in row_slices(batch, 0, rows=2000):
            hashes, rows, counts = shingle_bags(part.column(0))
            n = part.num_rows
            whole = []
            for seed in (1, 2):
                sums = np.zeros(n, dtype=np.uint64)
                np.add.at(sums, rows, mix(hashes + np.uint64(seed)) * mix(counts.astype(np.uint64) + np.uint64(seed)))
                whole.append(sums.view(np.int64))
            signs = bag_minhash(hashes, rows, counts, n, BANDS * BAND_ROWS).view(np.uint64).reshape(n, BANDS, BAND_ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
            for k in range(BAND_ROWS):
                keys = mix(keys * _STEP + signs[:, :, k])
            filled = np.bincount(rows, minlength=n) > 0
            offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([part.column(1), *map(pa.array, whole), bands], names=["id", "bag1", "bag2", "bands"])


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns text, id -> id, the text's size in bytes, and the text compressed: texts are most of what is shuffled."""
    for batch in batches:
        texts = [t.as_buffer() or b"" for t in batch.column(0).cast(pa.binary())]
        packed = [pa.compress(t, codec="zstd", asbytes=True) for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(map(len, texts), pa.int64()), pa.array(packed, pa.binary())], ["id", "size", "packed"])


def _packed_bags(packed: pa.ChunkedArray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What shingle_bags gives for compressed texts of these sizes, a few of them unpacked at a time."""
    bags = []
    for at, to in row_runs(np.append(0, np.cumsum(sizes))):
        own = zip(packed.slice(at, to - at), sizes[at:to].tolist(), strict=True)
        texts = pa.array([pa.decompress(t.as_buffer(), size, codec="zstd", asbytes=True) for t, size in own], pa.large_binary())
        hashes, rows, counts = shingle_bags(texts.cast(pa.large_string()))
        bags.append((hashes, rows + at, counts))
    hashes, rows, counts = (np.concatenate(x) for x in zip(*bags, strict=True))
    return hashes, rows, counts


def _similar(block: pa.Table) -> pa.Table:
    """Link the documents of a block that are similar or tied by similar ones: all of a group to one of them, not all its pairs."""
    ids = np.arange(block.num_rows)
    hashes, rows, counts = _packed_bags(block.column("packed"), block.column("size").to_numpy())
    _, shingle = np.unique(hashes, return_inverse=True)
    total = np.bincount(rows, weights=counts, minlength=len(ids))
    own = np.searchsorted(rows, np.arange(len(ids) + 1))
    weight = np.zeros(shingle.max(initial=0) + 1)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    root = 0
    # Walk from document to similar document; the ones not reached yet are `left`, with their shingles.
    left = np.arange(len(ids))
    s_left, r_left, c_left = shingle, rows, counts
    queue: list[int] = []
    while len(left):
        if not queue:
            root = int(left[0])
            queue, left = [root], left[1:]
            live = np.zeros(len(ids), dtype=bool)
            live[left] = True
            keep = live[r_left]
            s_left, r_left, c_left = s_left[keep], r_left[keep], c_left[keep]
        at = queue.pop()
        mine = slice(own[at], own[at + 1])
        weight[shingle[mine]] = counts[mine]
        shared = np.bincount(r_left, weights=np.minimum(weight[s_left], c_left), minlength=len(ids))[left]
        weight[shingle[mine]] = 0
        near = shared >= SIMILARITY * (total[left] + total[at] - shared) - 1e-9
        near &= shared > 0
        if near.any():
            found = left[near]
            links.append((np.full(len(found), root), found))
            queue += found.tolist()
            left = left[~near]
            live = np.zeros(len(ids), dtype=bool)
            live[left] = True
            keep = live[r_left]
            s_left, r_left, c_left = s_left[keep], r_left[keep], c_left[keep]
    a, b = (np.concatenate([x[k] for x in links]) if links else np.zeros(0, np.int64) for k in (0, 1))
    nodes = block.column("id").cast(pa.struct([("id", pa.int64()), ("version", pa.int64())]))
    return pa.table({"a": nodes.take(pa.array(a)), "b": nodes.take(pa.array(b))})


def _chunked(nodes: DataFrame, chunk: str, chunks: str) -> DataFrame:
    """Deal the documents of each group out to chunks of about BLOCK documents; adds a document's chunk and their number."""
    number = nodes.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(chunks))
    return nodes.join(number, "component").withColumn(chunk, F.expr(f"pmod(xxhash64(node), {chunks})").cast("int"))


def _all(chunks: str) -> Column:
    """One row for each chunk."""
    return F.explode(F.sequence(F.lit(0), F.col(chunks) - 1))


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give each document the smallest id among the documents that chains of near copies tie it to.

    Two documents are near copies if the weighted Jaccard similarity of their
    bags of five-word shingles is at least 0.8.  Returns `id`, `version` (a hash
    of the text), `class_id` and `kept`, true for one document of each class.
    Rows with one id and different texts are different documents, and there is
    one row for each document; one like no other is its own class.  A null or
    empty text is like no other; one of one to four words is like the texts
    with exactly these words.  Repeated rows count once, and rows without an id
    are left out.

    Equal bags are represented by one document from the start.  Groups that
    bands tie together are compared in blocks of bounded size, so a large group
    spreads over many tasks, and a task returns links that connect its similar
    documents, never all their pairs.  Documents that are linked already are not
    compared again, so the texts moved grow with a group of near copies and
    not with its square.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version")).alias("id")
    )
    with freed_shuffles(docs.sparkSession):
        signed = texts.mapInArrow(_sign, f"id {_DOCUMENT}, bag1 long, bag2 long, bands array<long>").checkpoint()
        full = signed.where("size(bands) > 0")
        bags = full.groupBy("bag1", "bag2").agg(F.min("id").alias("first"))

        # Each document has many bands, so these rows hold one number for it; documents whose numbers collide only share a group.
        number = F.xxhash64("first").alias("number")
        banded = full.join(bags, ["bag1", "bag2"]).where("id = first").select(number, F.explode("bands").alias("band"))
        firsts = banded.groupBy("band").agg(F.min("number").alias("least"), F.max("number").alias("most")).where("most > least").select("band", "least")
        tied = connected_components(banded.join(firsts, "band"), "number", "least").withColumnRenamed("node", "number")
        groups = bags.select(F.col("first").alias("node"), number).join(tied, "number").checkpoint()

        unique = texts.mapInArrow(_shrink, f"id {_DOCUMENT}, size long, packed binary").dropDuplicates(["id"])

        def compare(blocks: DataFrame) -> DataFrame:
            return unique.join(blocks, "id").groupBy("component", "x", "y").applyInArrow(_similar, f"a {_DOCUMENT}, b {_DOCUMENT}")

        # First each chunk of a group on its own, together with the group's first document: that mostly links them all.
        placed = _chunked(groups, "chunk", "chunks")
        own = placed.select(F.col("node").alias("id"), "component", F.col("chunk").alias("x"), F.lit(0).alias("y"))
        lead = placed.where("number = component").select(F.col("node").alias("id"), "component", _all("chunks").alias("x"), F.lit(0).alias("y"))
        linked = connected_components(compare(own.union(lead))).withColumnRenamed("component", "part").checkpoint()

        # Then the documents outside a group's largest part with all of the group.
        parts = placed.where("chunks > 1").join(linked, "node", "left").withColumn("part", F.coalesce("part", "node"))
        sizes = parts.groupBy("component", "part").agg(F.count("*").alias("n"))
        largest = sizes.groupBy("component").agg(F.max(F.struct("n", "part"))["part"].alias("largest"))
        rest = _chunked(parts.join(largest, "component").where("part <> largest"), "r_chunk", "r_chunks")
        others = parts.join(rest.select("component", "r_chunks").distinct(), "component")
        blocks = rest.select(F.col("node").alias("id"), "component", F.col("r_chunk").alias("x"), _all("chunks").alias("y"))
        blocks = blocks.union(others.select(F.col("node").alias("id"), "component", _all("r_chunks").alias("x"), F.col("chunk").alias("y")))
        linked = connected_components(compare(blocks).union(linked.select("node", "part")))

    classes = bags.join(linked, F.col("first") == F.col("node"), "left").select(
        "bag1", "bag2", F.coalesce("component", "first").alias("class_id")
    )
    found = signed.join(classes, ["bag1", "bag2"], "left").groupBy("id").agg(F.min(F.coalesce("class_id", "id")).alias("class_id"))
    return found.select("id.id", "id.version", F.col("class_id.id").alias("class_id"), (F.col("id") == F.col("class_id")).alias("kept"))
