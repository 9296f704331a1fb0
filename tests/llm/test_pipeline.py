"""The corpus pipeline from end to end on a small corpus."""

from __future__ import annotations

import random
import tracemalloc
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from lakeferry.llm import near_copies, passage_quality, passages, secrets
from lakeferry.llm.queries import tokenizer_file

MB = 1 << 20


def test_stages_pass_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    docs = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) as text")
    stage = corpus_pipeline.in_small_batches(lambda spark, docs, sf_dir: docs.mapInArrow(sizes, "size long"))
    found = [r.size for r in stage(spark, docs, "").collect()]
    assert sum(found) > 3000 * 10000 and max(found) < 2 * MB


@pytest.mark.parametrize(("work", "most"), [("quality", 16), ("near copies", 40), ("repeated passages", 22), ("secrets", 40)])
def test_memory_for_a_large_batch_of_texts(work, most):
    """Texts made up for the test."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = pa.array([" ".join(rng.choices(words, k=300)) for _ in range(4000)])
    ids = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays([texts, ids, ids], names=["text", "id", "version"])
    run = {
        "quality": passage_quality._features,
        "near copies": near_copies._sign,
        "repeated passages": lambda b: passages._sketch(b, 13, 5, 1 << 27),
        "secrets": lambda b: secrets._repeats(b, np.zeros(secrets._FILTER_BITS // 64, np.uint64)),
    }[work]
    tracemalloc.start()
    try:
        for _ in run(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < most * MB
    finally:
        tracemalloc.stop()


def test_compressed_texts_have_the_shingles_of_the_texts():
    """Texts made up for the test; they are unpacked in several runs, and one is longer than a run."""
    texts = pa.array([" ".join(f"w{k * j % 997}" for j in range(n)) for k, n in enumerate([20_000, 0, 3, 90_000, 40_000, 4, 30_000])] + [None])
    ids = pa.array(range(len(texts)))
    packed = pa.Table.from_batches(near_copies._shrink(iter([pa.RecordBatch.from_arrays([texts, ids], names=["text", "id"])])))
    found = near_copies._packed_bags(packed["packed"], packed["size"].to_numpy())
    assert all(map(np.array_equal, found, near_copies.shingle_bags(texts)))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_keeps_good_documents_once_and_returns_their_tokens(spark, scratch_dir):
    """All texts, the credential among them, are made up for the test."""
    from tokenizers import Tokenizer

    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]
    good = [" ".join(rng.choices(words, k=rng.randint(80, 400))) + "." for _ in range(120)]
    junk = ["$$ 77 !! " * rng.randint(20, 90) + str(k) for k in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    good[3], good[4] = good[3] + " " + passage, passage + " " + good[4]
    good[5] += ' password = "Zx81kQpw02LmN7" '
    texts = [*good, *junk, good[0], good[1] + " more", None, "", " ".join(rng.choices(words, k=6000))]
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, int(k < 120)) for k in range(180) if k % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")

    pieces = sorted(corpus_pipeline.run(spark, scratch_dir).collect(), key=lambda r: (r.doc_id, r.piece))
    ids = {k: [i for r in own for i in r.ids] for k, own in groupby(pieces, lambda r: r.doc_id)}
    assert set(range(120)) <= set(ids) and 184 in ids
    assert not set(ids) & {*range(120, 180), 180, 181}
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").read_text())
    whole = [k for k in range(120) if k not in (4, 5)]
    assert all(ids[k] == [*tokenizer.encode(good[k], add_special_tokens=False).ids, 0] for k in whole)
    assert len(ids[4]) < len(tokenizer.encode(good[4]).ids) - 40
    assert "zx81kqpw02lmn7" not in tokenizer.decode(ids[5]).lower().replace(" ", "")

    for _, own in groupby(sorted(pieces, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end and r.length == len(r.ids)
            end += r.length
        assert end <= 2048
