"""Pack token sequences into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing, so the plan is
made from these counts: a table with at most as many rows as the sequence has
tokens, however large the corpus.  Lengths, and sums of two and three lengths,
are looked up by the exact gap that they fill.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.encoding import column_encoder, with_end
from lakeferry.llm.words import row_slices

#: Pieces of one length are numbered in so many parts at once.
_PARTS = 64


def _fill(gap: int, counts: np.ndarray) -> list[int]:
    """One, two or three available lengths that sum to the gap, fewest and largest first; or else nothing."""

    def pair(total: int, free: np.ndarray) -> tuple[int, int] | None:
        large = np.arange(total - 1, (total - 1) // 2, -1)
        small = total - large
        ok = (free[large] > 0) & (free[small] > (large == small))
        return (int(large[k]), int(small[k])) if ok.any() and (k := int(ok.argmax())) >= 0 else None

    if counts[gap]:
        return [gap]
    if two := pair(gap, counts):
        return list(two)
    for large in np.flatnonzero(counts[: gap - 1])[::-1]:
        rest = counts.copy()
        rest[large] -= 1
        if two := pair(gap - int(large), rest):
            return [int(large), *two]
        if 3 * large < gap:
            break
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Plan which lengths share a sequence: pairs of (number of such sequences, their lengths).

    From the longest length down, the gap that it leaves is filled exactly by
    one, two or three lengths, for as many sequences as their counts allow.
    Where no combination fits exactly, the longest piece that fits goes in and
    the smaller gap is tried again.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while (top := int(np.flatnonzero(left)[-1]) if left.any() else 0) > 0:
        lengths, free = [top], left.copy()
        free[top] -= 1
        gap = capacity - top
        while gap and free[1 : gap + 1].any():
            more = _fill(gap, free) or [int(np.flatnonzero(free[: gap + 1])[-1])]
            lengths += more
            gap -= sum(more)
            np.subtract.at(free, more, 1)
        used, each = np.unique(lengths, return_counts=True)
        times = int((left[used] // each).min())
        left[used] -= times * each
        plan.append((times, lengths))
    return plan


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, end_id: int, capacity: int, ids: bool = False) -> DataFrame:
    """Encode documents, end each with `end_id`, and cut those longer than `capacity`.

    Returns id, piece, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers) and, if asked for, the ids themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(vocabulary)
        for batch in batches:
            for rows in row_slices(batch, 0, most=4 << 20):
                tokens, offsets = with_end(*encoder.encode(rows.column(0)), end_id)
                pieces = -(-np.diff(offsets) // capacity)
                row = np.repeat(np.arange(rows.num_rows), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, np.diff(offsets)[row] - start)
                at = offsets[row] + start
                parts = [tokens[a : a + n].astype("<u4") for a, n in zip(at, length, strict=True)]
                columns = [rows.column(1).take(pa.array(row)), piece.astype(np.int32), start, length, np.array([crc32(x.tobytes()) for x in parts], dtype=np.int64)]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(tokens.astype(np.int32))))
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=["id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    return docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id")).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to capacity tokens.

    Pieces of equal length are interchangeable: each gets a number among its
    equals, and the plan says which numbers go to which sequences.  `pieces`
    is read several times and must give the same rows each time.
    """
    parted = pieces.withColumn("part", F.expr(f"pmod(xxhash64(id, piece), {_PARTS})").cast("int"))
    sizes = parted.groupBy("length", "part").count().collect()
    totals: dict[int, int] = {}
    firsts = []
    for row in sorted(sizes, key=lambda r: (r["length"], r["part"])):
        firsts.append((row["length"], row["part"], totals.get(row["length"], 0)))
        totals[row["length"]] = totals.get(row["length"], 0) + row["count"]

    slots, sequence, taken = [], 0, dict.fromkeys(totals, 0)
    for times, lengths in plan_sequences(totals, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times

    spark = pieces.sparkSession
    first = spark.createDataFrame(firsts, "length long, part int, first long")
    slot = spark.createDataFrame(slots, "length long, low long, high long, shift long, offset long")
    # For each length, the numbers at which a slot begins, in order, beside where its pieces go.
    slot = slot.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "high", "shift", "offset"))).alias("slots"))
    number = F.expr("row_number() over (partition by length, part order by id, piece) - 1")
    placed = parted.withColumn("number", number).join(F.broadcast(first), ["length", "part"]).join(F.broadcast(slot), "length")
    placed = placed.withColumn("number", F.col("number") + F.col("first"))
    placed = placed.withColumn("slot", F.expr("filter(slots, s -> s.low <= number and number < s.high)[0]"))
    return placed.select(*pieces.columns, (F.col("number") + F.col("slot.shift")).alias("sequence_id"), F.col("slot.offset").alias("offset"))


def pack_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, capacity: int = 2048, ids: bool = False
) -> DataFrame:
    """Pack the token ids of whole documents into sequences of at most `capacity` tokens.

    vocabulary is the text of a tokenizers vocabulary file.  Only documents
    longer than a sequence are cut.  Returns a row for each piece: id, piece,
    start, length, ids_crc32, sequence_id and offset, and with ids=True the
    ids.  A null or empty text is one piece with the end id.  Repeated rows are
    packed each time they occur; so are rows without an id.
    """
    pieces = token_pieces(docs, vocabulary, id_col, text_col, end_id, capacity, ids).checkpoint()
    return pack(pieces, capacity)
