"""Remove passages that an earlier document already holds.

A window of consecutive words is repeated if the same words start anywhere in
a document with a smaller id.  Counting every window of a corpus exactly would
shuffle far more data than the corpus itself, so a count-min sketch comes
first.  Every window is stood for by the phrase inside it with the smallest
hash: equal windows have equal phrases, and neighbouring windows mostly share
theirs, so there are several times fewer phrases than windows.  Tasks sketch
their phrases, the sketches are merged, and only windows whose phrase may
occur twice are grouped exactly.  The sketch can only overestimate, so no
repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.llm.words import Words, mix, phrase_hashes, row_slices, split_words, text_buffers

_SLICE_BITS = 16
_ROWS = 2


def _window_phrases(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the smallest hash of its phrases, and the index of the window's first word."""
    hashes, first = phrase_hashes(words, phrase)
    least = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, dtype=np.uint64)
    least[first] = hashes
    need, have = window - phrase + 1, 1
    while have < need:
        step = min(have, need - have)
        least[:-step] = np.minimum(least[:-step], least[step:])
        have += step
    _, starts = phrase_hashes(words, window)
    return least[starts], starts


def _cells(phrases: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each phrase in every row of the sketch."""
    return [(mix(phrases + np.uint64(row)) & np.uint64(cells - 1)).astype(np.int64) + row * cells for row in range(_ROWS)]


def _sketch(batches: Iterator[pa.RecordBatch], window: int, phrase: int, cells: int) -> Iterator[pa.RecordBatch]:
    """Emit the cells that a task's phrases fall into: once each, or twice if several phrases did."""

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        kept = np.repeat(found, np.minimum(counts, 2))
        part = (kept >> _SLICE_BITS).astype(np.int32)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        inner = (kept & ((1 << _SLICE_BITS) - 1)).astype(np.uint16)
        blobs = [x.tobytes() for x in np.split(inner, cuts[1:])] if len(kept) else []
        return pa.RecordBatch.from_arrays([pa.array(part[cuts], pa.int32()), pa.array(blobs, pa.binary())], ["slice", "cells"])

    narrow = np.min_scalar_type(_ROWS * cells - 1)
    held, n = [], 0
    for batch in batches:
        for rows in row_slices(batch, 0):
            phrases, starts = _window_phrases(split_words(rows.column(0)), window, phrase)
            new = np.ones(len(phrases), dtype=bool)
            new[1:] = (phrases[1:] != phrases[:-1]) | (np.diff(starts) > 1)
            held += [x.astype(narrow) for x in _cells(phrases[new], cells)]
            n += _ROWS * int(new.sum())
            if n > 2_000_000:
                yield flush(held)
                held, n = [], 0
    if held:
        yield flush(held)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches slice by slice (rows come sorted by slice) and keep one bit: counted twice or more."""

    def emit(at: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["slice", "bits"])

    at, counts = None, np.zeros(1 << _SLICE_BITS, dtype=np.uint8)
    for batch in batches:
        for part, blob in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if part != at and at is not None:
                yield emit(at, counts)
                counts[:] = 0
            at = part
            found, n = np.unique(np.frombuffer(blob.as_buffer(), dtype=np.uint16), return_counts=True)
            counts[found] = np.minimum(counts[found] + n, 2)
    if at is not None:
        yield emit(at, counts)


def _repeated_cells(texts: DataFrame, window: int, phrase: int, cells: int) -> np.ndarray:
    """One bit for each cell of the merged sketch: whether two phrases or more fell into it."""
    sketches = texts.select("text").mapInArrow(lambda b: _sketch(b, window, phrase, cells), "slice int, cells binary")
    merged = sketches.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice int, bits binary")
    bits = np.zeros(_ROWS * cells // 8, dtype=np.uint8)
    size = (1 << _SLICE_BITS) // 8
    for row in merged.toLocalIterator():
        bits[row.slice * size : (row.slice + 1) * size] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits


def repeated_windows(texts: DataFrame, window: int = 13, phrase: int = 5, cells: int = 1 << 27) -> DataFrame:
    """Find windows whose words also start in a document with a smaller id.

    texts has `id` (long), `version` (long, a hash of the text below 2**31) and
    `text`.  Windows are told apart by hashes of 64 bits.
    Returns `id`, `version` and `at`, the indexes of the first words of the
    repeated windows, a row for each document that has any.  `cells` is the
    greatest width of each of the sketch's two rows, a power of two of at least
    2**16; cells / 4 bytes are broadcast, and fewer for a small corpus.  One with
    many more phrases than cells gets the same result, but groups more windows exactly.
    """
    # Two to four bytes of text for each cell: several times more cells than phrases.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(cells, 1 << max(_SLICE_BITS, size.bit_length() - 2))
    seen = texts.sparkSession.sparkContext.broadcast(_repeated_cells(texts, window, phrase, cells))

    def maybe_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen.value
        for batch in batches:
            for rows in row_slices(batch, 0):
                words = split_words(rows.column(0))
                phrases, starts = _window_phrases(words, window, phrase)
                keep = np.ones(len(phrases), dtype=bool)
                for cell in _cells(phrases, cells):
                    keep &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                starts = starts[keep]
                if not len(starts):
                    continue
                row = np.searchsorted(words.offsets, starts, side="right") - 1
                ids, versions = (np.asarray(rows.column(k))[row] for k in (1, 2))
                hashes = phrase_hashes(words, window)[0][keep].view(np.int64)
                places = versions << 32 | starts - words.offsets[row]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes, ids, places)], names=["words", "id", "place"])

    # Few and narrow columns: these rows are most of what is shuffled besides the texts.
    found = texts.select("text", "id", "version").mapInArrow(maybe_repeated, "words long, id long, place long")
    first = found.groupBy("words").agg(F.min("id").alias("first"))
    later = found.join(first, "words").where("id > first")
    places = later.groupBy("id", F.expr("shiftright(place, 32)").alias("version")).agg(F.collect_set(F.expr("cast(place & 4294967295 as int)")).alias("at"))
    places = places.checkpoint()
    seen.destroy()  # Large, and not needed once the places are stored.
    return places


def _cut(batches: Iterator[pa.RecordBatch], window: int, spacing: bool) -> Iterator[pa.RecordBatch]:
    """Remove the words that repeated windows cover.  Columns: text, at, then the ones to pass on."""
    for batch in batches:
        for rows in row_slices(batch, 0):
            words = split_words(rows.column(0), hashes=False)
            _, offsets = text_buffers(rows.column(0))
            at = rows.column(1)
            change = np.zeros(len(words.starts) + window + 1, dtype=np.int64)
            row = np.repeat(np.arange(rows.num_rows), np.asarray(at.value_lengths().fill_null(0)))
            starts = np.asarray(at.flatten()).astype(np.int64) + words.offsets[row]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            gone = np.cumsum(change)[: len(words.starts)] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
            kept = []
            for k, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
                if spacing and not removed[k]:
                    kept.append(words.data[offsets[k] : offsets[k + 1]].tobytes())
                    continue
                left = a + np.flatnonzero(~gone[a:b])
                if not len(left):
                    kept.append(b"")
                elif spacing:
                    # A kept word brings the space up to the next word, so that lines stay lines.
                    nexts = np.append(words.starts[a + 1 : b], offsets[k + 1])
                    runs = np.flatnonzero(np.diff(left, prepend=-2) > 1)
                    ends = np.append(left[runs[1:] - 1], left[-1])
                    kept.append(b"".join(words.data[words.starts[s] : nexts[e - a]].tobytes() for s, e in zip(left[runs], ends, strict=True)))
                else:
                    kept.append(b" ".join(words.data[words.starts[w] : words.ends[w]].tobytes() for w in left))
            text = pa.array(kept, pa.binary()).cast(pa.string())
            counts = [pa.array(np.diff(words.offsets).astype(np.int64)), pa.array(removed.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*(rows.column(k) for k in range(2, rows.num_columns)), *counts, text], names=[*rows.schema.names[2:], "n_words", "n_removed", "kept"])


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, spacing: bool = False, cells: int = 1 << 27
) -> DataFrame:
    """Remove each word covered by a window of words that also starts in a document with a smaller id.

    Returns a row for each row of docs: `row` (a struct of its columns),
    `n_words`, `n_removed` and `kept`, the words left, joined by one space;
    with spacing=True the text keeps its own spaces and lines.  Windows are
    judged on the input, not on what is left.  A null text has no words and
    gives an empty one.  Repeated rows share an id, so they do not remove each
    other's words.  A row without an id is kept whole and removes nothing.
    Texts shorter than a window are kept whole.
    """
    named = docs.select(
        F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.pmod(F.xxhash64(text_col), F.lit(2**31 - 1)).alias("version"), F.col(text_col).alias("text")
    )
    found = repeated_windows(named.where("id is not null").select("id", "version", "text"), window, cells=cells)
    # The text moves once, inside its row.
    joined = named.drop("text").join(found, ["id", "version"], "left").withColumn("text", F.col("row").getField(text_col))
    schema = T.StructType([named.schema["row"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return joined.select("text", "at", "row").mapInArrow(lambda b: _cut(b, window, spacing), schema)
