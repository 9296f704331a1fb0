"""How far the sources of a corpus differ in their words, exactly, for every pair of sources.

Each source of a language gives every common term a smoothed share of its text.
Two sources differ by the sum, over all terms, of the difference between their shares.
Most sources lack most terms, so the sum is first taken as if at most one source
of a pair had any term, and then corrected for terms that both have.

The corrections come from a frequent-pattern tree.  Each term is a path: the sources
that have it, in order, with their counts.  Terms whose paths begin alike share
nodes, and a pair of nodes on one branch is corrected once for all terms below.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.words import row_slices, text_buffers

#: A share of 1 is this number; every count is raised by _SMOOTHING first.
_WHOLE, _SMOOTHING = 1_000_000_000, 5
#: Rows of counts that a task adds up before it passes them on.
_MOST_HELD = 1 << 20

#: Letters in lower case for A to Z; all other ASCII characters end a term.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else ord(" ") for b in range(128)]


def _terms(part: pa.RecordBatch) -> pa.Table:
    """Count the terms of some documents, and the documents that have them, by language and source."""
    data, offsets = text_buffers(part.column("text"))
    folded = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data]))
    words = pc.ascii_split_whitespace(folded)
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary
    row = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(words.offsets)))
    once, times = np.unique(row * len(names) + np.asarray(coded.indices), return_counts=True)
    row, term = np.divmod(once, max(len(names), 1))

    langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    group = np.asarray(langs.indices, np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
    keys, which = np.unique(group[row] * len(names) + term, return_inverse=True)
    group, term = np.divmod(keys, max(len(names), 1))
    lang, source = np.divmod(group, max(len(sources.dictionary), 1))
    columns = {
        "lang": langs.dictionary.take(pa.array(lang)),
        "source": sources.dictionary.take(pa.array(source)),
        "term": names.take(pa.array(term)).cast(pa.string()),
        "n": np.bincount(which, times, len(keys)).astype(np.int64),
        "docs": np.bincount(which, minlength=len(keys)),
    }
    table = pa.table(columns)
    return table.filter(pc.not_equal(table["term"], ""))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a whole partition, added up as far as memory allows."""
    keys = ["lang", "source", "term"]

    def added(tables: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")])
        return found.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])

    held: list[pa.Table] = []
    for batch in batches:
        for part in row_slices(batch, 2, most=4 << 20):
            held.append(_terms(part))
            if sum(t.num_rows for t in held) > _MOST_HELD:
                held = [added(held)]
                if held[0].num_rows > _MOST_HELD // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from added(held).to_batches()


def _both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for pairs of sources that share terms.

    Paths arrive in order, so of the tree only the branch of the current path is
    held.  When a node is left, all terms below it are known: it is paired with
    each of its ancestors once, and its terms count for its parent too.
    """
    branch: list[list] = []
    sums: Counter = Counter()

    def leave(depth: int) -> None:
        while len(branch) > depth:
            source, _, share, base, terms = branch.pop()
            for other, _, o_share, o_base, _ in branch:
                sums[lang, other, source] += terms * (abs(o_share - share) - abs(o_share - base) - abs(o_base - share) + abs(o_base - base))
            if branch:
                branch[-1][4] += terms

    def taken() -> pa.RecordBatch:
        lang_, one, two = zip(*sums, strict=True)
        out = pa.RecordBatch.from_arrays([pa.array(x) for x in (lang_, one, two, list(sums.values()))], names=["lang", "one", "two", "value"])
        sums.clear()
        return out

    lang = None
    for batch in batches:
        for new_lang, path, terms in zip(*(batch.column(c).to_pylist() for c in ("lang", "path", "terms")), strict=True):
            if new_lang != lang:
                leave(0)
                lang = new_lang
            nodes = [[p["source"], p["n"], p["share"], p["base"], 0] for p in path]
            same = 0
            while same < min(len(nodes), len(branch)) and nodes[same][:2] == branch[same][:2]:
                same += 1
            leave(same)
            branch += nodes[same:]
            branch[-1][4] += terms
        if len(sums) > _MOST_HELD:
            yield taken()
    leave(0)
    if sums:
        yield taken()


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term; null where a language has no terms.  Decimals keep large counts exact."""
    return F.expr(f"1 + (cast({_WHOLE} as decimal(10, 0)) * ({count} + {_SMOOTHING})) div nullif({total} + {_SMOOTHING} * vocabulary, 0)")


def _pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, one, two, value: how far each two sources of a language differ, for one < two."""
    other = groups.select("lang", F.col("source").alias("other"), F.col("base").alias("o_base"))
    gap = F.coalesce(F.abs(F.col("base") - F.col("o_base")), F.lit(0))
    absent = groups.join(other, "lang").where("source < other").select("lang", F.col("source").alias("one"), F.col("other").alias("two"), (F.col("vocabulary") * gap).alias("value"))
    counted = used.groupBy("lang", "source", "share", "base").agg(F.count("*").alias("terms"))
    single = counted.join(other, "lang").where("source <> other").select(
        "lang", F.least("source", "other").alias("one"), F.greatest("source", "other").alias("two"), (F.col("terms") * (F.abs(F.col("share") - F.col("o_base")) - gap)).alias("value")
    )
    path = F.array_sort(F.collect_list(F.struct("source", "n", "share", "base")))
    paths = used.groupBy("lang", "term").agg(path.alias("path")).groupBy("lang", "path").agg(F.count("*").alias("terms"))
    ordered = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    both = ordered.mapInArrow(_both, "lang string, one string, two string, value long")
    return absent.union(single).union(both).groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by their words.

    A term is a run of letters and non-ASCII characters, with A to Z in lower
    case.  Terms in at least `least_docs` documents of a language count there.

    Returns lang, source, part, item, value and rank.  In part "pair", item is
    each other source of the language and value the sum of all differences
    between the two sources' shares, in billionths.  In part "term", item is one
    of the `most_terms` terms that the source uses more than its language does, and
    value by how much.  The largest value ranks first, and equal ones by item.

    Null texts, languages and sources count as empty.  Sources without any text
    are compared too.  A language without common terms has differences of 0 only.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]
    counts = docs.select(*named, F.col(text_col).alias("text")).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # One exchange serves both steps: by source, then by term.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    common = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("l_n"), F.collect_list(F.struct("source", "n")).alias("uses"))
    common = common.where(F.col("docs") >= least_docs).drop("docs").checkpoint()

    used = common.select("lang", "term", "l_n", F.inline("uses"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = common.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("l_n").alias("l_total"))
    groups = docs.select(*named).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0).withColumn("base", _share("0", "total")).checkpoint()
    used = used.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))

    pairs = _pairs(used, groups)
    both_ways = pairs.select("lang", F.col("one").alias("source"), F.col("two").alias("item"), "value").union(pairs.select("lang", "two", "one", "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = both_ways.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    above = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - _share("l_n", "l_total")).alias("value"))
    return ranked.union(above.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms))
