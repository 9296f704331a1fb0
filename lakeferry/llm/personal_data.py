"""Find personal data in documents: from anchors outwards.

One Aho-Corasick automaton reads each text once and stops at anchors: at-signs,
digits that may belong to an address or a number, schemes such as "tel:", and words
that announce an identifier, such as "IBAN".  A small parser for the kind of
anchor then finds where the address or number begins and ends, and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product
from string import ascii_letters, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.words import row_slices

#: In the order in which spans with one start are listed.  Spans of the last two need a word in front that announces them.
KINDS = ["email", "ip", "card", "phone", "line", "account"]
_ANNOUNCED = KINDS.index("line")

_LOCAL = frozenset(ascii_letters + digits + "._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words and schemes that announce a telephone number or an account, in the languages of the corpus.
_LINE_CUES = ["tel:", "sms:", "phone", "telephone", "telefon", "téléphone", "teléfono", "mobile", "handy", "fax"]
_ACCOUNT_CUES = ["account", "acct", "iban", "konto", "kontonummer", "compte", "cuenta", "passport", "reisepass", "passeport", "pasaporte", "ssn"]
#: What may stand between such a word and its number.
_BETWEEN = re.compile(r"(\x20?(number|no|nr|num|id|is|ist|est|es|[.:#=])){0,4}\x20?")
_LINE = re.compile(r"\(?[0-9][\x20().0-9/-]*[0-9]")
_ACCOUNT = re.compile(r"([a-z]{2}[0-9]{2}(\x20?[a-z0-9]{4}){2,7}(\x20?[a-z0-9]{1,3})?|[a-z]{0,2}[0-9]([\x20-]?[0-9])+)(?![a-z0-9])")

#: A parser takes a text with A to Z in lower case, the anchor's start and end, and the
#: end of what its kind has used up.  It returns start, end and whether the span counts.
_Parser = Callable[[str, int, int, int], tuple[int, int, bool] | None]


def _digits(text: str) -> int:
    return sum(c in digits for c in text)


def _luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    own = [int(c) for c in reversed(number) if c in digits]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def _iban(text: str) -> bool:
    """Whether the check digits of an international account number are right."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _email(text: str, start: int, end: int, used: int) -> tuple[int, int, bool] | None:
    while start > used and text[start - 1] in _LOCAL:
        start -= 1
    m = _EMAIL.match(text, start)
    return m and (start, m.end(), True)


def _ip(text: str, start: int, end: int, used: int) -> tuple[int, int, bool] | None:
    while start > used and text[start - 1] in digits:
        start -= 1
    m = _IP.match(text, start)
    return m and (start, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))


def _card(text: str, start: int, end: int, used: int) -> tuple[int, int, bool] | None:
    m = _CARD.match(text, start)
    return m and (start, m.end(), 14 <= _digits(m[0]) <= 19 and _luhn(m[0]))


def _phone(text: str, start: int, end: int, used: int) -> tuple[int, int, bool] | None:
    m = _PHONE.match(text, start)
    return m and (start, m.end(), 10 <= _digits(m[0]) <= 15)


def _announced(text: str, start: int, end: int, number: re.Pattern) -> re.Match | None:
    """The number after a word that announces it, unless the word is part of another."""
    if start and text[start - 1].isalnum() or text[end - 1 : end + 1].isalpha() and end < len(text) and text[end].isalpha():
        return None
    return number.match(text, _BETWEEN.match(text, end).end())


def _line(text: str, start: int, end: int, used: int) -> tuple[int, int, bool] | None:
    m = _announced(text, start, end, _LINE)
    return m and (m.start(), m.end(), 7 <= _digits(m[0]) <= 15)


def _account(text: str, start: int, end: int, used: int) -> tuple[int, int, bool] | None:
    m = _announced(text, start, end, _ACCOUNT)
    return m and (m.start(), m.end(), _iban(m[0]) if m[2] else 6 <= _digits(m[0]) <= 20)


_PARSERS: list[_Parser] = [_email, _ip, _card, _phone, _line, _account]


@lru_cache(maxsize=1)
def _anchors():
    """The automaton: for each anchor, the kinds it may start and its length."""
    import ahocorasick

    words = {"@": 0} | {f"{d}.": 1 for d in digits} | {f"{a}{gap}{b}": 2 for a, gap, b in product(digits, ("", " ", "-"), digits)}
    words |= {f"+{d}": 3 for d in digits} | dict.fromkeys(_LINE_CUES, 4) | dict.fromkeys(_ACCOUNT_CUES, 5)
    automaton = ahocorasick.Automaton()
    for word, kind in words.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def spans_in(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all personal data in a text whose letters A to Z are in lower case."""
    used = [0] * len(KINDS)
    found = []
    for last, (kind, size) in _anchors().iter(text):
        start = last + 1 - size
        if start >= used[kind] and (span := _PARSERS[kind](text, start, last + 1, used[kind])):
            used[kind] = span[1]
            if span[2]:
                found.append((span[0], kind, span[1]))
    found.sort()
    if used[_ANNOUNCED] or used[_ANNOUNCED + 1]:  # an announced number counts once, and only where nothing else was found
        plain = [s for s in found if s[1] < _ANNOUNCED]
        for own in (s for s in found if s[1] >= _ANNOUNCED):
            if all(own[2] <= s[0] or s[2] <= own[0] for s in plain):
                plain.append(own)
        found = sorted(plain)
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    names = ["id", *(f"n_{k}" for k in KINDS), "base_spans", "spans", "found"]
    for batch in (part for b in batches for part in row_slices(b, 0)):
        found = [spans_in(t.as_py()) for t in pc.ascii_lower(pc.fill_null(batch.column(0), ""))]
        counts = [pa.array([sum(s[1] == k for s in own) for own in found], pa.int64()) for k in range(len(KINDS))]
        base = pa.array([_listed([s for s in own if s[1] < _ANNOUNCED]) for own in found], pa.string())
        spans = pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in own] for own in found], kind_type)
        yield pa.RecordBatch.from_arrays([batch.column(1), *counts, base, pa.array(map(_listed, found), pa.string()), spans], names=names)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the personal data in each document.

    Returns a row for each row of docs: id; the number of email addresses,
    network addresses (ip), payment cards, international phone numbers, other
    phone numbers (line) and accounts; base_spans and spans, as text without and
    with the last two kinds; and found, the spans as an array of structs.  Positions
    are in characters, and ends are exclusive.  A null or empty text has none.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, {counts}, base_spans string, spans string, found array<struct<start:long, kind:string, end:long>>"
    return docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id")).mapInArrow(_scan, schema)


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for b in batches for part in row_slices(b, 0)):
        out = []
        for text, low in zip(batch.column(0).to_pylist(), pc.ascii_lower(batch.column(0)).to_pylist(), strict=True):
            kept, at = [], 0
            for start, kind, end in spans_in(low) if low else []:
                if start >= at:
                    kept += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            out.append("".join(kept) + text[at:] if kept else text)
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(out, pa.string())], names=["row", "masked"])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put the name of its kind in place of all personal data.

    Returns `row`, a struct of the columns of docs, and `masked`.  Of overlapping
    spans all characters go.  A null text stays null.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    return rows.mapInArrow(_mask, rows.select("row").schema.add("masked", "string"))
