"""Deduplication of texts and vectors against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_near_copies
from lakeferry.llm import near_copies, passages
from lakeferry.llm.near_copies import bag_minhash, near_copy_classes, shingle_bags
from lakeferry.llm.passages import remove_repeated_passages
from lakeferry.llm.vector_links import encode, estimate, link_vectors

SCHEMA = "doc_id long, text string, id string, row int"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, shared passages, and odd ones; other columns have clashing names."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    for k in range(20):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "new"
        texts += [texts[k], " ".join(words), texts[k + 1][:200] + "\n" + texts[k + 2]]
    texts += [None, "", " \t\n", "one", "one", "x " * 30000, "é\x1cü " * 20, " ".join(texts[:9])]
    rng.shuffle(texts)
    data = [(3 * k, t, "other", 1) for k, t in enumerate(texts)]
    return [*data, data[5], data[5]]


def test_repeated_passages(spark, rows):
    first, expected = {}, {}
    for key, text, *_ in sorted(set(rows), key=lambda r: r[0]):
        words = _words(text)
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), key) < key:
                gone[at : at + 13] = [True] * 13
        expected[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), cells=1 << 16).collect()
    assert sorted((r.row.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == sorted((r[0], *expected[r[0]]) for r in rows)
    assert sum(r.n_removed for r in found) > 0


def test_a_small_corpus_has_a_small_sketch(spark, rows, monkeypatch):
    sizes = []

    def noted(*args, _sketch=passages._repeated_cells):
        sizes.append((bits := _sketch(*args)).nbytes)
        return bits

    monkeypatch.setattr(passages, "_repeated_cells", noted)
    assert remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).where("n_removed > 0").count()
    assert len(sizes) == 1 and sizes[0] < 1 << 20


def test_rows_without_an_id_keep_their_passages(spark):
    text = " ".join(map(str, range(20)))
    found = remove_repeated_passages(spark.createDataFrame([(None, text), (None, text), (1, text)], "doc_id long, text string"))
    assert {r.n_removed for r in found.collect()} == {0}


def _similarity(a, b):
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


def _bag(text):
    words = _words(text)
    return Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1))))


def test_near_copies(spark, rows):
    bags = {r[0]: _bag(r[1]) for r in rows}
    label = {k: k for k in bags}
    links = [(a, b) for a in bags for b in bags if a < b and _similarity(bags[a], bags[b]) >= 0.8]
    for _ in bags:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = near_copy_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: r.class_id for r in found} == label
    assert len(found) == len(label) > len(set(label.values()))


def test_groups_of_many_blocks_lose_no_link(spark, monkeypatch):
    """Each text of a chain is like its neighbours only, and blocks are too small to hold them all."""
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    words, rows = [f"w{k}" for k in range(100)], []
    for k in range(40):
        words[(k * 37) % 100] = f"new{k}"
        rows.append((k, " ".join(words)))
    rows += [(100 + k, " ".join([*(f"v{j}" for j in range(200)), f"end{k}"])) for k in range(30)]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.class_id for r in found} == {k: 100 * (k >= 100) for k, _ in rows}


def test_documents_that_share_an_id(spark):
    one, two = (" ".join(f"{w}{k}" for k in range(40)) for w in "xy")
    docs = spark.createDataFrame([(1, one), (5, one), (5, two), (5, two), (7, two), (8, "z"), (8, None)], "doc_id long, text string")
    kept = keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, one), (5, two), (8, ""), (8, "z")]


def test_signatures_estimate_weighted_similarity():
    texts = ["a b c d e f g " * 9 + " ".join(map(str, range(50))), "a b c d e f g " * 5 + " ".join(map(str, range(60))), ""]
    signs = bag_minhash(*shingle_bags(texts_array(texts)), 3, 4096)
    assert abs((signs[0] == signs[1]).mean() - _similarity(*map(_bag, texts[:2]))) < 0.04
    assert np.isinf(signs[2]).all()


def texts_array(texts):
    import pyarrow as pa

    return pa.array(texts, pa.string())


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 24))
    x = np.concatenate([base, base[:30] + rng.normal(size=(30, 24)) * 0.1, base[:10], np.repeat(base[:1], 20, 0) + rng.normal(size=(20, 24)) * 0.05])
    data = [(int(k * 7 % 997), v.tolist(), k % 2) for k, v in enumerate(x)]
    odd = [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [float("nan")] * 24, 1), (2003, [None] * 24, 1), (2004, x[0].tolist(), None), (2005, [1.0], 1), (2006, [], 0)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    ids = np.array([d[0] for d in data])
    label = ids.copy()
    for _ in ids:
        label = np.array([label[n].min() for n in near])
    expected = {int(k): (int(n.sum()) - 1, int(c)) for k, n, c in zip(ids, near, label, strict=True)} | {o[0]: (0, o[0]) for o in odd}
    found = link_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.id: (r.n_links, r.component_id) for r in found} == expected


def test_codes_estimate_inner_products():
    x = np.random.default_rng(1).normal(size=(500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    i, j = np.divmod(np.arange(20000), 500)
    found, bound = estimate(*encode(x), i, j, 64)
    error = found - (x[i] * x[j]).sum(axis=1)
    assert abs(error.mean()) < 0.01
    assert (np.abs(error) <= bound).mean() > 0.9999


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == near_copy_classes(none).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
