"""Differences between sources against a plain count of every term."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from lakeferry.llm import source_divergence as module
from lakeferry.llm.queries import source_divergence as report
from lakeferry.llm.source_divergence import source_divergence

SCHEMA = "text string, lang string, source string, term string, value long"
_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def _expected(rows, least: int, most: int) -> list[tuple]:
    texts: dict = defaultdict(lambda: defaultdict(list))
    for text, lang, source in rows:
        texts[lang or ""][source or ""].append(_TERM.findall((text or "").translate(_LOWER)))
    out = []
    for lang, sources in texts.items():
        docs = Counter(t for own in sources.values() for words in own for t in set(words))
        kept = sorted(t for t, n in docs.items() if n >= least)
        counts = {s: Counter(t for words in own for t in words if docs[t] >= least) for s, own in sources.items()}
        counts[None] = sum(counts.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (c.total() + 5 * len(kept)) for t in kept} for s, c in counts.items()}
        for s in sources:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            more = [(share[None][t] - share[s][t], t.encode(), t) for t in kept if counts[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:most])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def test_counts_in_parts_add_up(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en", "de"], "source": ["a", "b", "a"], "text": ["x y X", "y", "x"]})
    monkeypatch.setattr(module, "_MOST_HELD", 3)
    parts = [r for b in module._count_terms(iter([batch] * 3)) for r in b.to_pylist()]
    counted = Counter()
    for r in parts:
        counted[r["lang"], r["source"], r["term"]] += r["n"] + 100 * r["docs"]
    assert len(parts) > 4 and counted == {("en", "a", "x"): 306, ("en", "a", "y"): 303, ("en", "b", "y"): 303, ("de", "a", "x"): 303}


def test_equals_plain_count(spark):
    dice = random.Random(3)
    words = ["the", "The", "né", "Né", "né1né", "日本", "x_y", "İ", "of", "and"]
    rows = [(" ".join(dice.choices(words, k=dice.choice([0, 1, 5, 60]))), dice.choice(["en", "de", None, ""]), dice.choice(["a", "b", "c", "é", None])) for _ in range(300)]
    rows += [(None, "en", "only null"), ("", "xx", "a"), ("once", "xx", "b"), ("the " * 50_000, "en", "a")] + [("the of", "en", "hot")] * 400
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    found = sorted(map(tuple, source_divergence(docs, least_docs=4, most_terms=3).collect()))
    assert found == _expected(rows, 4, 3)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_report_equals_plain_count(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, report(spark, root).collect())) == _expected(rows, 30, 50)
