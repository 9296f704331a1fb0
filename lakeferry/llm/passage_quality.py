"""Document quality by attention over passages (multiple-instance learning).

Labels say whether a document is good, not which part of it decides that.  The
classifier encodes every passage, learns from the document labels how much
attention each passage deserves, and scores the attention-weighted mean of
the passages.  So one bad stretch of a long text counts as much as training
shows it should.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.llm.words import mix, row_slices, split_words

PASSAGE_WORDS = 64
_WORD_BUCKETS = 32

#: Bytes are counted by group: every punctuation mark is its own, other bytes share one each.
_GROUP = np.zeros(256, dtype=np.int64)
for _k, _chars in enumerate([range(97, 123), range(65, 91), range(48, 58), range(128, 192), range(192, 256), [10], [32, 9, 13]]):
    _GROUP[list(_chars)] = _k + 1
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_GROUP[_MARKS] = np.arange(len(_MARKS)) + 8
_GROUPS = int(_GROUP.max()) + 1
N_FEATURES = _GROUPS + _WORD_BUCKETS + 5


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of 64 words, and the offset of each text's first passage (one at least)."""
    words = split_words(texts)
    sizes = np.diff(words.offsets)
    n = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    offsets = np.concatenate([[0], np.cumsum(n)])
    out = np.zeros((offsets[-1], N_FEATURES), dtype=np.float32)
    if not len(words.starts):
        return out, offsets
    row = np.repeat(np.arange(len(sizes)), sizes)
    passage = offsets[row] + (np.arange(len(row)) - words.offsets[row]) // PASSAGE_WORDS
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    own, count = passage[first], np.diff(np.append(first, len(passage)))

    # Bytes up to the next passage's first word belong to a passage; those before a text's first word to the one before.
    of_byte = np.repeat(own, np.diff(np.append(words.starts[first], len(words.data))))
    groups = np.bincount(of_byte * _GROUPS + _GROUP[words.data[words.starts[0] :]], minlength=len(out) * _GROUPS).reshape(len(out), _GROUPS)
    n_bytes = np.maximum(groups.sum(axis=1, keepdims=True), 1)
    out[:, :_GROUPS] = np.sqrt(groups / n_bytes)

    buckets = np.bincount(passage * _WORD_BUCKETS + (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64), minlength=len(out) * _WORD_BUCKETS)
    per_word = np.zeros((len(out), 1))
    per_word[own, 0] = 1 / count
    out[:, _GROUPS : _GROUPS + _WORD_BUCKETS] = buckets.reshape(len(out), _WORD_BUCKETS) * per_word

    lengths = (words.ends - words.starts).astype(float)
    repeats = np.append(False, words.hashes[1:] == words.hashes[:-1])
    distinct = np.unique(mix(words.hashes) + passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    more = [np.bincount(passage, weights=w, minlength=len(out)) for w in (lengths, lengths**2, repeats)] + [np.bincount(passage[distinct], minlength=len(out))]
    mean, square, again, unlike = (m * per_word[:, 0] for m in more)
    out[:, -5:] = np.stack([mean / 10, np.sqrt(np.maximum(square - mean**2, 0)) / 10, again, unlike, 8 * per_word[:, 0]], axis=1)
    return out, offsets


@dataclass
class PassageAttention:
    """Gated attention over passages: hidden = tanh(x W), attention ~ exp(a . (tanh(hidden V) * sigmoid(hidden U)))."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, offsets: np.ndarray, labels: np.ndarray, hidden: int = 24, gate: int = 12, epochs: int = 40, seed: int = 5) -> PassageAttention:
        """Learn from documents x[offsets[k]:offsets[k + 1]] with a label of 0 or 1 each."""
        rng = np.random.default_rng(seed)
        shapes = {"W": (x.shape[1], hidden), "b": (hidden,), "V": (hidden, gate), "U": (hidden, gate), "a": (gate,), "o": (hidden,), "c": (1,)}
        weights = {k: rng.normal(0, s[0] ** -0.5, s) if k not in "bc" else np.zeros(s) for k, s in shapes.items()}
        model = cls(x.mean(axis=0), x.std(axis=0) + 0.02, weights)
        x = (x - model.mean) / model.scale
        first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(labels))
            for some in np.array_split(order, max(1, len(order) // 128)):
                sizes = np.diff(offsets)[some]
                starts = np.concatenate([[0], np.cumsum(sizes)])
                rows = np.arange(starts[-1]) + np.repeat(offsets[some] - starts[:-1], sizes)
                slopes = model._slopes(x[rows], starts, labels[some])
                step += 1
                rate = 0.01 * (1 - epoch / epochs)
                for k, g in slopes.items():
                    g = g + 1e-4 * weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g**2
                    weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return model

    def _forward(self, x: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        w, sizes = self.weights, np.diff(offsets)
        h = np.tanh(x @ w["W"] + w["b"])
        t, s = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-(h @ w["U"])))
        e = (t * s) @ w["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, offsets[:-1]), sizes))
        attention = e / np.repeat(np.add.reduceat(e, offsets[:-1]), sizes)
        z = np.add.reduceat(attention[:, None] * h, offsets[:-1], axis=0)
        return h, t, s, attention, z, 1 / (1 + np.exp(-np.clip(z @ w["o"] + w["c"], -30, 30)))

    def _slopes(self, x: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss."""
        w, sizes = self.weights, np.diff(offsets)
        h, t, s, attention, z, p = self._forward(x, offsets)
        d = (p - labels) / len(labels)
        dz = np.repeat(d[:, None] * w["o"], sizes, axis=0)
        da = (dz * h).sum(axis=1)
        de = attention * (da - np.repeat(np.add.reduceat(attention * da, offsets[:-1]), sizes))
        dt, ds = de[:, None] * w["a"] * s * (1 - t**2), de[:, None] * w["a"] * t * s * (1 - s)
        dh = (attention[:, None] * dz + dt @ w["V"].T + ds @ w["U"].T) * (1 - h**2)
        return {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ ds, "a": (t * s).T @ de, "o": z.T @ d, "c": d.sum(keepdims=True)}

    def score(self, x: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of label 1 for each document, and the attention to each passage."""
        *_, attention, _, p = self._forward((x - self.mean) / self.scale, offsets)
        return p, attention


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, 0):
            x, offsets = passage_features(rows.column(0))
            blobs = [x[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(blobs, pa.binary())], names=[*rows.schema.names[1:], "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 8000) -> PassageAttention:
    """Fit the classifier on at most `sample` labelled documents, drawn by a hash of their ids.

    labels holds `id_col` and `label_col` (0 or 1); rows with a null in either
    are left out.  Only the passages' features reach the driver.  Raises
    ValueError if the labels are all alike.
    """
    labelled = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    drawn = labelled.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    rows = texts.join(F.broadcast(drawn), "id").select("text", "id", "label").mapInArrow(_features, "id long, label int, passages binary").collect()
    rows = sorted(rows)
    if len({r.label for r in rows}) < 2:
        raise ValueError("the labelled documents do not hold both labels")
    bags = [np.frombuffer(r.passages, dtype=np.float32).reshape(-1, N_FEATURES) for r in rows]
    return PassageAttention.fit(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(b) for b in bags])]), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: PassageAttention, text_col: str = "text") -> DataFrame:
    """Score whole documents.

    Returns `row` (a struct of the columns of docs), `score` (0 to 1, higher for
    likelier label 1) and `attention` (the weight of each passage of 64 words).
    A null or empty text is scored as one passage without words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, 0):
                x, offsets = passage_features(rows.column(0))
                scores, attention = model.score(x, offsets)
                weights = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(attention))
                yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(scores), weights], names=["row", "score", "attention"])

    named = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    return named.mapInArrow(score, named.select("row").schema.add("score", "double").add("attention", T.ArrayType(T.DoubleType())))
