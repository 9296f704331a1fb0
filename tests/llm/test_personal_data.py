"""Personal data by anchors, against patterns searched for in the whole text.  All data are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re

from lakeferry.llm.personal_data import KINDS, find_personal_data, mask_personal_data, spans_in
from lakeferry.llm.queries import personal_data

_PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _counts(kind: int, found: str) -> bool:
    numbers = [int(c) for c in found if c in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in found.split("."))
    if kind == 2:
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(numbers))]
        return 14 <= len(numbers) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 10 <= len(numbers) <= 15


def _plain(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, p in enumerate(_PATTERNS) for m in re.finditer(p, text) if _counts(k, m[0]))


def _base(text: str) -> list[tuple[int, int, int]]:
    return [s for s in spans_in(text.lower()) if s[1] < 4]


def test_equals_patterns_on_random_texts():
    dice = random.Random(11)
    parts = ["a", "b.c", "@", "@", ".", "..", "-", "+", " ", "(", ")", "1", "25", "255", "256", "1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 010-9999", "é", "x@y.z", "%", "0004", "日本"]
    found = 0
    for _ in range(30_000):
        text = "".join(dice.choices(parts, k=dice.randint(1, 12)))
        assert _base(text) == _plain(text), text
        found += len(_plain(text))
    assert found > 10_000


def test_long_texts_take_linear_time():
    # A search for the patterns would take hours on some of these.
    texts = {"a" * 300_000 + "@": 0, "1." * 300_000: 75_000, "1 " * 300_000: 0, "+1" * 200_000: 0, "+1" + " " * 300_000: 0, "a@" * 200_000: 0, "a@b" * 100_000 + ".c": 1}
    for text, n in texts.items():
        assert len(_base(text)) == n


def test_announced_numbers():
    cases = {
        "IBAN: DE89 3704 0044 0532 0130 00.": ["account"],
        "IBAN: DE88 3704 0044 0532 0130 00.": [],
        "my account number is 12345678, ok": ["account"],
        "accounting 12345678 and discount 12345678": [],
        "tel:555-010-9999 or Phone (555) 010 9999": ["line", "line"],
        "phone +1 (555) 010-9999": ["phone"],
        "account 4111 1111 1111 1111": ["card"],
        "on account of 3 people": [],
    }
    for text, kinds in cases.items():
        assert [KINDS[k] for _, k, _ in spans_in(text.lower())] == kinds, text


def test_rows_and_masks(spark):
    rows = [(1, "é me@example.com, 10.0.0.1", "x"), (1, "é me@example.com, 10.0.0.1", "x"), (None, "", "y"), (2, None, None), (3, "İ" * 5 + "a@b.c" + "z" * 2_000_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.id or 0, r.n_email, r.n_ip, r.spans) for r in find_personal_data(docs).collect())
    assert found[:4] == [(0, 0, 0, ""), (1, 1, 1, "email:2:16,ip:18:26"), (1, 1, 1, "email:2:16,ip:18:26"), (2, 0, 0, "")]
    assert found[4][3] == f"email:5:{10 + 2_000_000}"
    masked = {r.row.doc_id: r.masked for r in mask_personal_data(docs).collect()}
    assert masked == {1: "é [email], [ip]", None: "", 2: None, 3: "İ" * 5 + "[email]"}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_report_equals_patterns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = personal_data(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = _plain(texts[r.doc_id])
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
    assert sum(r.n_email for r in rows) > 0
