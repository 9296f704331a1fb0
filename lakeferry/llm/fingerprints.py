"""Fingerprints of documents that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two.  So the order of paragraphs
does not matter, and a paragraph is added or taken away without the others.

The first numbers of a paragraph's vector hash it whole and tell texts apart.
The others count its runs of three words, each in one place and with a random
sign; the distance between two such sums estimates how many runs two texts
do not share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.words import byte_hashes, mix, phrase_hashes, row_slices, split_words

_WHOLE, _RUNS, _RUN = 4, 128, 3


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text as a line of bytes; a null text counts as empty."""
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    paragraphs = lines.flatten()
    row = np.repeat(np.arange(len(texts)), np.asarray(lines.value_lengths()))
    whole = np.zeros((len(texts), _WHOLE), dtype="<u8")
    hashes = byte_hashes(paragraphs)
    for k in range(_WHOLE):
        np.add.at(whole[:, k], row, mix(hashes + np.uint64(k + 1)))

    words = split_words(paragraphs)
    runs = np.zeros(len(texts) * _RUNS)
    for size in range(1, _RUN + 1):
        found, first = phrase_hashes(words, size)
        at = np.searchsorted(words.offsets, first, side="right") - 1
        if size < _RUN:  # a paragraph with fewer words than a run is one run
            short = np.diff(words.offsets)[at] == size
            found, at = found[short], at[short]
        place = row[at] * _RUNS + (found % np.uint64(_RUNS)).astype(np.int64)
        runs += np.bincount(place, weights=1.0 - 2.0 * (found >> np.uint64(63)), minlength=len(runs))
    counts = runs.astype(np.int64).astype("<u4").reshape(len(texts), _RUNS)
    return np.concatenate([whole.view(np.uint8), counts.view(np.uint8)], axis=1)


def _parts(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prints = np.ascontiguousarray(prints)
    return np.ascontiguousarray(prints[:, : 8 * _WHOLE]).view("<u8"), np.ascontiguousarray(prints[:, 8 * _WHOLE :]).view("<u4")


def combine(a: np.ndarray, b: np.ndarray, remove: bool = False) -> np.ndarray:
    """Fingerprints of documents after adding the paragraphs of others, or taking them away."""
    parts = [x - y if remove else x + y for x, y in zip(_parts(a), _parts(b), strict=True)]
    return np.concatenate([x.view(np.uint8) for x in parts], axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimate for each pair of fingerprints the share of word runs in common: 1 for equal ones, 0 for unlike ones."""
    (whole_a, runs_a), (whole_b, runs_b) = _parts(a), _parts(b)
    apart = ((runs_a - runs_b).view("<i4").astype(float) ** 2).sum(axis=1)
    size = sum((x.view("<i4").astype(float) ** 2).sum(axis=1) for x in (runs_a, runs_b))
    near = np.clip(1 - apart / np.maximum(size, 1), 0, 1) * (size > 0)
    return np.where((whole_a == whole_b).all(axis=1), 1.0, near)


def in_order_with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lay documents out so that each is followed by its successor, without one global sort.

    The ids are cut into ranges.  Returns `part`, `guest`, `id` and `text`,
    sorted within partitions: all documents of a range, and then, as a guest,
    the first one of the next range that has any, or after the last range the
    very first document.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    cuts = np.unique(texts.approxQuantile("id", [k / n for k in range(1, n)], 0.25 / n) or [0.0])

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right"))

    placed = texts.withColumn("part", part("id"))
    firsts = sorted(tuple(r) for r in placed.select("part", "id").groupBy("part").agg(F.min("id")).collect())
    hosts = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    hosts = F.broadcast(docs.sparkSession.createDataFrame(hosts, "id long, part int"))
    guests = texts.join(hosts, "id").groupBy("part", "id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    own = placed.select("part", F.lit(0).alias("guest"), "id", "text")
    both = own.union(guests.select("part", F.lit(1), "id", "text"))
    return both.repartition("part").sortWithinPartitions("part", "guest", "id", F.coalesce("text", F.lit("")))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for rows in row_slices(batch, 3, rows=5000):
            table = pa.Table.from_batches([rows] if held is None else [held, rows]).combine_chunks()
            held = table.slice(table.num_rows - 1).to_batches()[0]
            texts = [x or "" for x in table.column("text").to_pylist()]
            prints = fingerprints(pa.array(texts, pa.string()))
            own = np.flatnonzero(np.asarray(table.column("guest"))[:-1] == 0)
            if not len(own):
                continue
            edited = pa.array([texts[k][: len(texts[k]) - len(texts[k]) // 4] + texts[k + 1][: len(texts[k]) // 4] for k in own], pa.string())
            changed = fingerprints(edited)
            columns = {
                "id": table.column("id").combine_chunks().take(pa.array(own)),
                "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
                "edited": edited,
                "fingerprint": pa.array([x.tobytes().hex() for x in prints[own]]),
                "edited_fingerprint": pa.array([x.tobytes().hex() for x in changed]),
                "near_edited": pa.array(likeness(prints[own], changed)),
                "near_next": pa.array(likeness(prints[own], prints[own + 1])),
            }
            yield pa.RecordBatch.from_pydict(columns)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and its edit with the next one's beginning, and measure how alike they are.

    The edit replaces the last quarter of the characters by as many from the
    start of the next document, in order of ids; the first follows the last.
    Returns id, n_chars, edited (the edited text), fingerprint,
    edited_fingerprint, near_edited and near_next.  A null text counts as
    empty.  Rows that share an id are ordered by their text; rows without an id
    have no place in the order and are left out.
    """
    schema = "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order_with_next(docs, id_col, text_col).mapInArrow(_compare, schema)
