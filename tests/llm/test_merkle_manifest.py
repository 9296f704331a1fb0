"""Proofs of a manifest against trees that are built whole in memory."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakeferry.llm.merkle_manifest import fold, read_proofs, write_manifest
from lakeferry.llm.queries import manifest_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, size long"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _row_digest(row) -> str:
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1])]
    return _hash(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and the neighbours of each leaf on the way to it."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place // 2 * 2
            proofs[k] += [x for x in nodes[first : first + 2] if x is not nodes[place]]
            at[k] = place // 2
        nodes = [_hash(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def _expected(rows) -> dict:
    groups: dict[str | None, list] = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _row_digest(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: _climb([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = _climb([tops[g][0] for g in names])
    out = {}
    for g, upper in zip(names, above, strict=True):
        for (_, key, leaf), proof in zip(sorted(groups[g]), tops[g][1], strict=True):
            out.setdefault((g, key), []).append((leaf, tops[g][0], root, "".join(proof + upper)))
    return {k: sorted(v) for k, v in out.items()}


def _rows(sizes: dict) -> list[tuple]:
    return [(7 * k % 100_003, f"é{k}" * (k % 4) if k % 5 else None, lang, None if k % 3 else f"s{k}", k if k % 4 else None, "x", k) for lang, n in sizes.items() for k in range(n)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 33, "": 32, None: 3, "é": 1, "de": 1100, "fr": 65}])
def test_proofs_equal_whole_trees(spark, scratch_dir, sizes):
    rows = _rows(sizes)
    write_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), f"{scratch_dir}/m")
    proofs = read_proofs(spark, f"{scratch_dir}/m").collect()
    found: dict = {}
    by_leaf = {_row_digest(r): r[2] for r in rows}
    for p in proofs:
        assert fold(p.leaf, p.proof) == p.root == p.folded
        found.setdefault((by_leaf[p.leaf], p.id), []).append((p.leaf, p.subroot, p.root, "".join(s[1:] for s in p.proof)))
    assert {k: sorted(v) for k, v in found.items()} == _expected(rows)


def test_odd_rows(spark, scratch_dir):
    rows = [(None, "a", "en", "s", 1, "", 0), (5, "b", "en", "s", 1, "", 0), (5, "b", "en", "s", 1, "", 0), (5, "c", "en", "s", 1, "", 0), (6, "x" * 3_000_000, None, None, None, None, None)]
    write_manifest(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/odd", copy={"text": F.when(F.col("text") == "c", "d").otherwise(F.col("text"))})
    proofs = read_proofs(spark, f"{scratch_dir}/odd").collect()
    assert sorted((p.id or 0, p.folded == p.root) for p in proofs) == [(0, True), (5, False), (5, True), (5, True), (6, True)]
    write_manifest(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/empty")
    assert read_proofs(spark, f"{scratch_dir}/empty").count() == 0


def test_report_finds_changed_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    expected = _expected([(d.doc_id, d.text, d.lang, d.source, d.n_chars) for d in docs.values()])
    found = manifest_proofs(spark, root).collect()
    assert len(found) == len(docs)
    from zlib import crc32

    for r in found:
        ((leaf, subroot, top, proof),) = expected[docs[r.doc_id].lang, r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, top, _hash(proof))
        assert r.verified == (r.folded_root == r.root) == (crc32(str(r.doc_id).encode()) % 7 != 0 or docs[r.doc_id].n_chars is None)
