"""Find credentials in documents, and tell live ones from examples by who uses them.

A value that many owners have in their files was copied from a manual or a
template.  A value that only one owner has looks live, and is also marked where
that owner's other documents repeat it without a telling name in front.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.words import byte_hashes, row_slices, span_hashes, split_words, text_buffers

#: In the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "reuse"]
_PATTERNS = [
    re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    re.compile(r"AKIA[A-Z0-9]{16,}"),
    re.compile(r"[0-9a-f]{24,}"),
]
#: What a text must hold for a pattern to match it: quickly tested for a whole column.
_NEEDED = [r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", r"AKIA[A-Z0-9]{16}", r"[0-9a-f]{24}"]
_SHORTEST_VALUE = 6
#: Values are compared without these at their end, which may belong to the sentence.
_MARKS = "+/_.=-"
_PLAIN = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_OUTSIDE = ~_PLAIN & ~np.isin(np.arange(256), list(_MARKS.encode()))
_OUTSIDE_OR_EQUALS = _OUTSIDE | (np.arange(256) == ord("="))
#: Bits, a power of two, of the filter that finds possible repeats of live values.
_FILTER_BITS = 1 << 27


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `found`: the credentials of each text, as kind, span in characters, and a hash of the value."""
    kind = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])
    for batch in batches:
        texts = pc.fill_null(batch.column(0), "")
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        values = []
        for k, (pattern, needed) in enumerate(zip(_PATTERNS, _NEEDED, strict=True)):
            for row in pc.indices_nonzero(pc.match_substring_regex(texts, needed)).to_pylist():
                for m in pattern.finditer(texts[row].as_py()):
                    value = m[2] if k == 0 else m[0]
                    if len(value) >= _SHORTEST_VALUE:
                        spans[row].append((m.start(), k, m.end(), len(values)))
                        values.append(value.rstrip(_MARKS) or value)
        hashes = byte_hashes(pa.array(values, pa.string())).view("int64").tolist()
        found = [[(start, k, end, hashes[v]) for start, k, end, v in own] for own in spans]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(kind))], names=[*batch.schema.names[1:], "found"])


def _live_filter(live: DataFrame) -> np.ndarray:
    """A bit for each remainder of a value's hash: whether a live value has it."""
    cell = F.col("value").bitwiseAND(F.lit(_FILTER_BITS - 1))
    words = live.select(F.shiftright(cell, 6).alias("word"), F.expr("shiftleft(1L, cast(value & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(_FILTER_BITS // 64, dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _repeats(batches: Iterator[pa.RecordBatch], live: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans that may repeat a live value: runs of a value's characters, and what follows or lies between their "="."""
    for batch in batches:
        for part in row_slices(batch, 0):
            texts = part.column(0)
            data, rows = text_buffers(texts)
            # Up to each byte, the end of the last letter or digit, and the number of characters.
            plain = np.maximum.accumulate(np.where(_PLAIN[data], np.arange(1, len(data) + 1), 0))
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            whole, pieces = (split_words(texts, False, outside) for outside in (_OUTSIDE, _OUTSIDE_OR_EQUALS))
            equals = np.append(np.flatnonzero(data == ord("=")), len(data))
            after = equals[np.searchsorted(equals, whole.starts)] + 1
            found = []
            for starts, ends in ((whole.starts, whole.ends), (after, whole.ends), (pieces.starts, pieces.ends)):
                ends = plain[ends - 1]
                long = ends - starts >= _SHORTEST_VALUE
                starts, ends = starts[long], ends[long]
                values = span_hashes(data, starts, ends)
                cells = values & np.uint64(_FILTER_BITS - 1)
                hit = (live[cells >> np.uint64(6)] >> (cells & np.uint64(63))) & np.uint64(1) > 0
                found.append((starts[hit], ends[hit], values[hit].view(np.int64)))
            starts, ends, values = map(np.concatenate, zip(*found, strict=True))
            row = np.searchsorted(rows, starts, side="right") - 1
            first = chars[rows[row]]
            yield pa.RecordBatch.from_arrays(
                [part.column(1).take(pa.array(row)), part.column(2).take(pa.array(row)), *map(pa.array, (chars[starts] - first, chars[ends] - first, values))],
                names=["id", "version", "start", "end", "value"],
            )


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then by kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id", most_owners: int = 2) -> DataFrame:
    """List the credentials of each document and how widely their values are used.

    Returns a row for each row of docs: id; n_assign, n_access and n_hex, the
    number of credentials named by an assignment, of access keys and of hex
    keys; n_reuse, bare repeats of a live value; n_live and n_example, how many
    credentials have a value that at most or more than `most_owners` owners
    use, across all their repositories; repositories, the largest number of
    repositories that one of them is in; base_spans and spans, as text without
    and with the repeats; found, the same spans as an array of structs; and version, a hash of the text.
    Values that differ only in punctuation at their end are the same.
    A null or empty text has no credentials.  Rows without an owner or a
    repository count as those of one unnamed owner or repository.
    """
    scanned = docs.select(
        F.col(text_col).alias("text"),
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_col).alias("version"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
    ).mapInArrow(
        _find, "row long, id long, version long, owner string, repository string, found array<struct<start:long, kind:int, end:long, value:long>>"
    ).checkpoint()

    uses = scanned.select("row", "owner", "repository", F.explode("found").alias("use")).select("row", "owner", "repository", "use.*")
    by_owner = uses.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = spread.where(F.col("owners") <= most_owners)

    # Most words are no live value, so a filter comes before the exact comparison.
    bits = docs.sparkSession.sparkContext.broadcast(_live_filter(live))
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"))
    repeats = texts.mapInArrow(lambda b: _repeats(b, bits.value), "id long, version long, start long, end long, value long").distinct()
    repeats = repeats.join(live, "value").withColumnRenamed("id", "r_id").checkpoint()
    bits.destroy()  # Not needed once the repeats are stored.
    repeats = scanned.select("row", "id", "version", "owner").join(repeats, "version").where(F.col("id").eqNullSafe(F.col("r_id")))
    repeats = repeats.join(by_owner.select("value", "owner"), ["value", "owner"], "left_semi").withColumn("kind", F.lit(3))
    # Of repeats inside each other, the longest counts.
    before = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    repeats = repeats.withColumn("covered", F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False))).where("not covered")

    columns = ["row", "start", "kind", "end", "owners", "repositories"]
    known = uses.drop("repository").join(spread, "value").select(columns).union(repeats.select(columns))
    per_row = known.groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("all"),
        F.count(F.when((F.col("kind") < 3) & (F.col("owners") <= most_owners), 1)).alias("n_live"),
        F.count(F.when((F.col("kind") < 3) & (F.col("owners") > most_owners), 1)).alias("n_example"),
        F.max("repositories").alias("repositories"),
    )
    joined = scanned.select("row", "id", "version").join(per_row, "row", "left").withColumn("all", F.expr("coalesce(all, array())"))
    # A repeat is bare only where no named credential covers it.
    base = F.filter("all", lambda s: s["kind"] < 3)
    bare = F.filter("all", lambda s: (s["kind"] == 3) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    joined = joined.withColumn("base", base).withColumn("bare", bare).withColumn("found", F.array_sort(F.concat("base", "bare")))
    number = {f"n_{name}": F.expr(f"cast(size(filter(found, s -> s.kind = {k})) as long)") for k, name in enumerate(KINDS)}
    return joined.select(
        "id", *(c.alias(name) for name, c in number.items()),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example", "repositories")),
        _listed(F.col("base")).alias("base_spans"), _listed(F.col("found")).alias("spans"), "found", "version",
    )


def _blank(batches: Iterator[pa.RecordBatch], mark: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for k, spans in enumerate(batch.column(1).to_pylist()):
            kept, at = [], 0
            for span in spans or []:
                if span["end"] > at:
                    kept += [texts[k][at : max(at, span["start"])], mark] if span["start"] >= at else []
                    at = span["end"]
            texts[k] = "".join(kept) + texts[k][at:] if kept else texts[k]
        yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(texts, pa.string())], names=["row", "redacted"])


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]", **columns: str) -> DataFrame:
    """Replace every credential that find_secrets lists by a mark.

    Returns `row`, a struct of the columns of docs, and `redacted`; a null text
    stays null.  `columns` go to find_secrets.
    """
    found = find_secrets(docs, id_col, text_col, **columns).where("size(found) > 0").dropDuplicates(["id", "version"])
    found = found.select(F.col("id").alias("f_id"), F.col("version").alias("f_version"), "found")
    named = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"))
    joined = named.join(found, F.col("id").eqNullSafe(F.col("f_id")) & (F.col("version") == F.col("f_version")), "left")
    return joined.select(F.col("row").getField(text_col).alias("text"), "found", "row").mapInArrow(lambda b: _blank(b, mark), named.select("row").schema.add("redacted", "string"))
