"""Token ids, files, packing and SentencePiece encoding against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm.elias_fano import EliasFano
from lakeferry.llm.encoding import ColumnEncoder
from lakeferry.llm.packing import pack_documents, plan_sequences
from lakeferry.llm.piece_encoding import PieceModel, best_states, decode_pieces, encode_pieces
from lakeferry.llm.queries import tokenizer_file
from lakeferry.llm.token_files import read_token_files, write_block, write_token_files

TEXTS = ["Hello, WORLD's x²½ İ, ΑΣ. <|endoftext|>foo é, ", None, "", "한글 하 \x1c a\x85b 12ab,, ...!! ﬁ ʼn ŉ", "word " * 9000, "b" * 5000, "Hello, world"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 5 - 3, t, "x") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows[::-1], rows[0]], "doc_id long, text string, start string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_column_encoder(name):
    encoder = ColumnEncoder(tokenizer_file(name).read_text())
    rng = random.Random(3)
    marks = "abcAB éÉİΣσßﬁŉ 12²½ '.,;!?_-\t\n\x0b\x0c ́̇\x1cǅ가각日本<|>"
    texts = TEXTS + ["".join(rng.choice(marks) for _ in range(50)) for _ in range(500)]
    for some in (texts, [t and t.replace("<|", "") for t in texts]):
        ids, offsets = encoder.encode(pa.array(some))
        for text, a, b in zip(some, offsets[:-1], offsets[1:], strict=True):
            assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(("n", "top"), [(0, 0), (1, 10**12), (1000, 3), (5000, 10**9)])
def test_elias_fano(n, top):
    values = np.sort(np.random.default_rng(1).integers(0, top + 1, n))
    coded = EliasFano.encode(values)
    read, size = EliasFano.frombytes(memoryview(coded.tobytes() + b"more"))
    assert size == len(coded.tobytes())
    assert read.decode().tolist() == values.tolist() == [read[k] for k in range(n)]


def test_token_files(spark, docs, vocabulary, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    write_token_files(docs, path, vocabulary, end_id=1)
    tokenizer, start, expected = ColumnEncoder(vocabulary).tokenizer, 0, []
    for doc_id, text, _ in sorted(docs.collect(), key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path, with_ids=True).collect())) == expected


def test_files_are_ordered_by_their_documents(spark, scratch_dir):
    """A task's thousandth file has a name that sorts before its hundredth."""
    for k, name in enumerate(["part-0-c100.txt", "part-0-c101.txt", "part-0-c1000.txt", "part-0-c1001.txt"]):
        block = write_block(np.array([10 * k, 10 * k + 1]), np.array([0, k + 1, 2 * k + 3]), np.arange(2 * k + 3, dtype=np.uint32))
        Path(scratch_dir, name).write_bytes(block + b"\n")
    found = sorted((r.doc_id, r.start, r.n_tokens) for r in read_token_files(spark, scratch_dir).collect())
    assert found == [(0, 0, 1), (1, 1, 2), (10, 3, 2), (11, 5, 3), (20, 8, 3), (21, 11, 4), (30, 15, 4), (31, 19, 5)]


def test_packing(docs, vocabulary):
    pieces = pack_documents(docs, vocabulary, ids=True).collect()
    encoder = ColumnEncoder(vocabulary)
    assert sum(p.length for p in pieces) == sum(len(encoder.tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert len(p.ids) == p.length and crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
    for parts in by_sequence.values():
        parts = [*sorted(parts), (sum(n for _, n in parts), 0)]
        assert all(a + n == b for (a, n), (b, _) in pairwise(parts)) and parts[0][0] == 0 and parts[-1][0] <= 2048


def test_plan_is_close_to_the_least_number_of_sequences():
    lengths, n = np.unique(np.random.default_rng(1).lognormal(6, 1, 50000).astype(int).clip(1, 2048), return_counts=True)
    plan = plan_sequences(dict(zip(lengths.tolist(), n.tolist(), strict=True)), 2048)
    used = sum(times * sum(own) for times, own in plan)
    assert used == (lengths * n).sum()
    assert sum(times for times, _ in plan) <= -(-used // 2048) + 2


def test_piece_encoding(docs):
    content = tokenizer_file("piece_bpe_32k.model").read_bytes()
    model = PieceModel(content)
    found = decode_pieces(encode_pieces(docs, content, chunk=200), content).collect()
    expected = [(r.doc_id, model.processor.encode(r.text or "")) for r in docs.collect()]
    assert sorted((r.id, r.ids) for r in found) == sorted(expected)
    assert {r.id: r.text for r in found} == {r.doc_id: r.text or "" for r in docs.collect()}


def test_scan_over_texts_without_free_borders():
    from sentencepiece import sentencepiece_model_pb2

    content = tokenizer_file("piece_bpe_32k.model").read_bytes()
    proto = sentencepiece_model_pb2.ModelProto.FromString(content)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for p in proto.pieces:
        p.score = -2.0 + max(p.score, -40000.0) / 1000
    for model in (PieceModel(content), PieceModel(proto.SerializeToString())):
        for text in ("international" * 40, "a" * 500, " " * 300 + "x" * 99, "representation=" * 30):
            text = model.processor.normalize(text)
            borders = [*range(0, len(text) - 40, 64), len(text)]
            states = best_states([model.transfer(text, a, b) for a, b in pairwise(borders)])
            ids = []
            for (a, b), (i, j) in zip(pairwise(borders), pairwise(states), strict=True):
                ids += model.between(text, model.states(text, a)[i], model.states(text, b)[j])[1]
            whole = model.plain.encode(text)
            assert model.plain.decode(ids) == model.plain.decode(whole)
            assert np.isclose(model.scores[ids].sum(), model.scores[whole].sum()) if model.unigram else ids == whole
