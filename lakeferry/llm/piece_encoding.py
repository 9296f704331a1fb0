"""SentencePiece ids of texts of any length, by a parallel scan over chunks.

A long text is cut into chunks that are encoded apart, although pieces may cross
their borders.  The state at a border is the piece that covers it.  For each
chunk, a matrix says how well each state at its left border leads to each one
at its right border; in max-plus algebra the product of two matrices does so
for two chunks together.  The best way through all borders then fixes both
states of each chunk, which finds its own ids without the others.

The same scan serves both kinds of models: a unigram model adds up the scores
of pieces; for a merge model a way is either the result of its merges, 0, or
impossible, minus infinity.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 14
#: Words are remembered until they have so many letters in all.
_KNOWN = 4 << 20
#: A word of normalised text, with the spaces before it.
_SPACED = re.compile("▁*[^▁]+|▁+")


class State(NamedTuple):
    """A piece text[start:end] over a border; empty at a border that no piece can cross."""

    start: int
    end: int


class KnownWords(dict):
    """The ids of words as 32-bit integers; a word is encoded when first asked for."""

    def __init__(self, processor):
        super().__init__()
        self.encode, self.letters = processor.EncodeAsIds, 0

    def __missing__(self, word: str) -> bytes:
        if self.letters > _KNOWN:
            self.clear()
            self.letters = 0
        self.letters += len(word)
        self[word] = ids = array("i", self.encode(word)).tobytes()
        return ids


class PieceModel:
    """A SentencePiece model, and encoding of parts of normalised text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.processor = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.unigram = proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        usable = [p for p in proto.pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
        self.pieces = {p.piece for p in usable}
        self.by_word = "▁" in self.pieces and not any("▁" in p.lstrip("▁") for p in self.pieces)
        self.words = KnownWords(self.plain)
        self.longest = max(map(len, self.pieces))
        self.joined = {a + b for p in self.pieces for a, b in pairwise(p)}
        self.scores = np.array([p.score for p in proto.pieces])
        self.scores[[k for k, p in enumerate(proto.pieces) if p.type in (p.UNKNOWN, p.BYTE)]] = min(p.score for p in usable) - 10

    def encode(self, text: str) -> array:
        """The ids of normalised text; each word is encoded once, unless the model has pieces of several words."""
        words = _SPACED.findall(text) if self.by_word else [text]
        return array("i", b"".join(map(self.words.__getitem__, words)))

    def is_free(self, text: str, at: int) -> bool:
        """Whether no piece can cross the border before text[at]."""
        return at <= 0 or at >= len(text) or text[at - 1 : at + 1] not in self.joined

    def states(self, text: str, at: int) -> list[State]:
        """The pieces that may cover the border before text[at], the last character before it included."""
        if self.is_free(text, at):
            return [State(at, at)]
        found = [State(at - 1, at)]
        for start in range(max(0, at - self.longest), at):
            for end in range(at, min(len(text), start + self.longest) + 1):
                piece = text[start:end]
                if end - start > 1 and piece in self.pieces and (self.unigram or len(self.plain.encode(piece)) == 1):
                    found.append(State(start, end))
        return found

    def between(self, text: str, left: State, right: State) -> tuple[float, array] | None:
        """Encode the text after the left state up to the end of the right one: its score and ids, if there is a way."""
        if left == right and left.end > left.start:
            return 0.0, array("i")  # one piece covers both borders
        if right.start < left.end:
            return None
        last = self.encode(text[right.start : right.end])
        if self.unigram:
            ids = self.encode(text[left.end : right.start]) + last
            return float(self.scores[ids].sum()), ids
        first = self.encode(text[left.start : left.end])
        ids = self.encode(text[left.start : right.end])
        if ids[: len(first)] == first and ids[len(ids) - len(last) :] == last and len(ids) >= len(first) + len(last):
            return 0.0, ids[len(first) :]
        return None

    def transfer(self, text: str, left: int, right: int) -> np.ndarray:
        """The matrix of a chunk text[left:right] from the states at its left to those at its right border.

        Between the first and the last free border inside the chunk all ways
        agree, so that only the texts beside them are encoded.
        """
        starts, ends = self.states(text, left), self.states(text, right)
        first = next((k for k in range(max(s.end for s in starts), right) if self.is_free(text, k)), None)
        last = next((k for k in range(min(s.start for s in ends), left, -1) if self.is_free(text, k)), None)

        def score(a: State, b: State) -> float:
            found = self.between(text, a, b)
            return -np.inf if found is None else found[0]

        if first is None or last is None or first > last:
            return np.array([[score(a, b) for b in ends] for a in starts])
        into = np.array([score(a, State(first, first)) for a in starts])
        out = np.array([score(State(last, last), b) for b in ends])
        return into[:, None] + out


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two transfer matrices: the best sum over the states at the border between."""
    return (a[:, :, None] + b[None]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each border on the best way through all chunks.

    Products of neighbouring matrices are formed pair by pair, in as many steps
    as the number of chunks has binary digits; the states between are then
    filled in from the widest products down.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        m = levels[-1]
        levels.append([max_plus(*m[k : k + 2]) if k + 1 < len(m) else m[k] for k in range(0, len(m), 2)])
    states = list(np.unravel_index(levels[-1][0].argmax(), levels[-1][0].shape))
    for m in levels[-2::-1]:
        wider, states = states, []
        for k, (left, right) in enumerate(pairwise(wider)):
            states.append(left)
            if 2 * k + 1 < len(m):
                states.append((m[2 * k][left] + m[2 * k + 1][:, right]).argmax())
        states.append(wider[-1])
    return [int(s) for s in states]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """A model from the content of its file, made once for each Python process."""
    return PieceModel(model)


def _id_lists(ids: list[array]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Encode whole texts with a SentencePiece model, given as the content of its file.

    Returns a row for each row of docs: id and ids, the same as the library's
    own encoding of the text (or, with a unigram model, one of equal score).  Texts of more than `chunk` characters are cut
    into chunks that are encoded by different tasks.  A null or empty text has
    no ids.  Rows that share an id, or have none, are encoded each.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).cast("long").alias("id"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [own.encode(own.processor.normalize(x)) for x in rows.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(1), _id_lists(ids)], names=["id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks with as much text on both sides as pieces over their borders can reach."""
        own = piece_model(model)
        margin = 2 * own.longest
        for batch in batches:
            for text, *keys in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = own.processor.normalize(text)
                borders = [*range(0, max(len(text) - chunk // 2, 1), chunk), len(text)]
                rows = [(*keys, k, a - max(0, a - margin), b - max(0, a - margin), text[max(0, a - margin) : b + margin]) for k, (a, b) in enumerate(pairwise(borders))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["id", "row", "chunk", "left", "right", "text"])

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = piece_model(model)
        for rows in batches:
            found = [own.transfer(*r) for r in zip(rows.text, rows.left, rows.right, strict=True)]
            yield rows[["row", "chunk"]].assign(height=[len(m) for m in found], matrix=[m.ravel() for m in found])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, chunks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                states = best_states([np.reshape(c["matrix"], (c["height"], -1)) for c in chunks])
                found += [(row, c["chunk"], *s) for c, s in zip(chunks, pairwise(states), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["row", "chunk", "enter", "leave"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for batch in batches:
            columns = {n: batch.column(n).to_pylist() for n in ("text", "left", "right", "enter", "leave")}
            ids = []
            for text, left, right, enter, leave in zip(*columns.values(), strict=True):
                found = own.between(text, own.states(text, left)[enter], own.states(text, right)[leave])
                ids.append(found[1])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "row", "chunk")), _id_lists(ids)], names=["id", "row", "chunk", "ids"])

    long = texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    chunks = long.mapInArrow(cut, "id long, row long, chunk long, left long, right long, text string")
    chunks = chunks.repartition("row", "chunk").checkpoint()
    matrices = chunks.mapInPandas(transfers, "row long, chunk long, height long, matrix array<double>")
    by_text = matrices.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "height", "matrix"))))
    states = by_text.mapInArrow(choose, "row long, chunk long, enter long, leave long")
    traced = chunks.join(states, ["row", "chunk"]).mapInArrow(trace, "id long, row long, chunk long, ids array<int>")
    joined = traced.groupBy("row").agg(F.first("id").alias("id"), F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    joined = joined.select("id", F.flatten("parts.ids").alias("ids"))
    return texts.where(F.length("text") <= chunk).mapInArrow(whole, "id long, ids array<int>").union(joined)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Turn ids back into text.  Takes id and ids; adds text, and ids_crc32 of the ids as little-endian 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [x.values.to_numpy() for x in rows.column(1)]
                texts = own.processor.decode([x.tolist() for x in ids])
                sums = [crc32(x.astype("<u4")) for x in ids]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string()), pa.array(sums, pa.int64())], names=["id", "ids", "text", "ids_crc32"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, ids array<int>, text string, ids_crc32 long")
