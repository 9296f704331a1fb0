"""Secrets, fingerprints, quality and quoted threads.  All credentials and messages are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from lakeferry.llm.fingerprints import combine, compare_with_next, fingerprints, likeness
from lakeferry.llm.passage_quality import fit_quality, score_quality
from lakeferry.llm.quoted_threads import reply_threads
from lakeferry.llm.secrets import find_secrets, redact_secrets


def test_secrets_by_owner(spark):
    live, shown = "Zx81kQ9-live-value7", "example-key-000001"
    rows = [
        (1, f"é password = '{live}' and token: abc", "a"),
        (2, f"see {live} again", "a"),
        (3, f"api_key={shown}", "a"), (4, f"API_KEY: {shown}", "b"), (5, f"apikey={shown}", "c"),
        (6, "AKIA" + "A1" * 8 + " " + "0af3" * 6, None), (7, None, "b"), (8, "", "b"), (None, f"secret={live}", "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.id: r for r in find_secrets(docs).collect()}
    assert found[1].spans == f"assign:2:{2 + len('password = ') + 1 + len(live)}" and found[1].n_live == 1
    assert found[2].base_spans == "" and found[2].spans == f"reuse:4:{4 + len(live)}"
    assert [found[k].n_example for k in (3, 4, 5)] == [1, 1, 1]
    assert found[6].spans == "access:0:20,hex:21:45"
    assert found[7].spans == found[8].spans == ""
    texts = {r.row.doc_id: r.redacted for r in redact_secrets(docs).collect()}
    assert texts[2] == "see [secret] again" and texts[None] == "[secret]" and texts[7] is None


def test_ordinary_repeats_of_live_values(spark):
    live, short = "Zx81kQ9-live-value7", "hunter"
    rows = [
        (1, f"password = {live}. token: {short}", "a"), (2, f"é We use {live}.", "a"), (3, f"/get?k={live}&x=1 or a=b={short}", "a"), (4, f"{short}, hunters", "a"),
        (5, f"We use {live}.", "b"), (6, "secret=shared1.", "a"), (7, "secret=shared1", "b"), (8, "secret=shared1", "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.row.doc_id: r.redacted for r in redact_secrets(docs).collect()}
    assert [texts[k] for k in (2, 3, 4, 5)] == ["é We use [secret].", "/get?k=[secret]&x=1 or a=b=[secret]", "[secret], hunters", rows[4][1]]
    assert [r.n_example for r in find_secrets(docs.where("doc_id > 5")).collect()] == [1, 1, 1]


def test_repeats_by_each_of_several_owners(spark):
    value = "Zx81kQ9-live-value7"
    rows = [(k, f"token={value}", owner) for k, owner in enumerate("abc")] + [(k + 3, f"see {value}", owner) for k, owner in enumerate("abcd")]
    found = {r.id: r.n_reuse for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_owners=3).collect()}
    assert [found[k] for k in range(3, 7)] == [1, 1, 1, 0]


def test_fingerprints_add_up():
    a, b, both, turned, other = fingerprints(pa.array(["one two three", "four\nfive six", "one two three\nfour\nfive six", "five six\none two three\nfour", "one two four"]))[:, None]
    assert (both == turned).all() and (combine(a, b) == both).all() and (combine(both, b, remove=True) == a).all()
    assert likeness(a, a)[0] == 1 and (a != other).any()


def test_next_document_wraps_around(spark):
    rows = [(9, "αβγδ" * 5), (2, None), (4, "x" * 7), (7, ""), (11, "last one")]
    found = {r.id: r for r in compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = [t or "" for _, t in sorted(rows)]
    for k, (key, text) in enumerate(zip(sorted(r[0] for r in rows), texts, strict=True)):
        cut = len(text) // 4
        assert found[key].edited == text[: len(text) - cut] + texts[(k + 1) % 5][:cut]


def test_quality_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 4 <> 0"))
    rows = score_quality(docs, model).selectExpr("row.doc_id", "score").join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.95
    odd = score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert all(0 <= r.score <= 1 and np.isclose(sum(r.attention), 1) for r in odd)


def test_quoted_threads(spark):
    rows = [
        (1, "Shall we meet?\nOn Monday.", 1, "m"), (2, "> Shall we  meet?\nYes.", 2, "m"), (3, ">> shall we meet?\n> Yes.\n\nGood.", 3, "m"),
        (4, "> On Monday.\nNo.", 4, "m"), (5, "> unknown\nHm.", 5, "m"), (6, None, None, None), (3, ">> shall we meet?\n> Yes.\n\nGood.", 3, "m"),
        (7, "> Shall we meet?\nOther box.", 9, "n"),
    ]
    found = {r.id: tuple(r)[1:] for r in reply_threads(spark.createDataFrame(rows, "message_id long, text string, sent long, mailbox string")).collect()}
    assert found == {
        1: (None, 1, 0, "Shall we meet?\nOn Monday."), 2: (1, 1, 1, "Yes."), 3: (2, 1, 2, "Good."), 4: (1, 1, 1, "No."),
        5: (None, 5, 0, "Hm."), 6: (None, 6, 0, ""), 7: (None, 7, 0, "Other box."),
    }


def test_deeper_quotations_find_the_thread(spark):
    rows = [
        (1, "Shall we meet?", 1, "m"), (2, "See the\nagenda.", 2, "m"), (3, ">> Shall we meet?\n> \nYes.", 3, "m"),
        (4, ">> Shall we meet?\n> a lost answer\nWhen?", 4, "m"), (5, ">> See the\n>> agenda.\n> When?\nAt nine.", 5, "m"),
    ]
    found = {r.id: r.parent_id for r in reply_threads(spark.createDataFrame(rows, "message_id long, text string, sent long, mailbox string")).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 1, 5: 4}


def test_quotations_point_to_the_latest_writer(spark):
    rows = [
        (1, "Thanks.", 1, "m"), (2, "Shall we meet?\nThanks.", 2, "m"), (3, "Thanks.", 3, "m"), (4, "> Thanks.\nWelcome.", 4, "m"), (5, "Thanks.", 5, "m"),
        (6, "> Shall we meet?\n> Thanks.\nYes.", 6, "m"),
    ]
    # One frequent passage, in more ranges than one.
    rows += [(k, "> Same here.\nSame here.", k // 2, "n") for k in range(100, 400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.id: r.parent_id for r in reply_threads(spark.createDataFrame(rows, "message_id long, text string, sent long, mailbox string")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [found[k] for k in range(1, 7)] == [None, None, None, 3, None, 2]
    assert all(found[k] == (k // 2 * 2 - 1 if k > 101 else None) for k in range(100, 400))
