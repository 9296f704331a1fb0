"""Rebuild conversations from messages that quote what they answer.

A quoted line starts with one ">" for each level of quotation.  Level one is
what the message answers, and deeper levels are what came before that.  Quoted
lines are looked up among the lines that earlier messages wrote themselves.
All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quoted_lines(messages: DataFrame) -> DataFrame:
    """Add `lines`: each line's level of quotation and its text without the marks."""
    level = "length(replace(regexp_extract(line, '^[> ]*', 0), ' ', ''))"
    # Spaces before an unquoted line are its own.
    own = "if(line rlike '^ *>', regexp_replace(line, '^ *(> ?)+', ''), line)"
    return messages.withColumn("lines", F.expr(f"transform(split(coalesce(text, ''), '\\n'), line -> struct({level} as level, {own} as line))"))


def _passages(messages: DataFrame) -> DataFrame:
    """Add `passages`: a hash of each line that has words and, for each level, one of all its lines together."""
    worded = messages.withColumn("worded", F.expr(r"""
        filter(transform(lines, l -> struct(l.level as level, trim(regexp_replace(lower(l.line), '\\s+', ' ')) as words)), l -> l.words <> '')
    """))
    return worded.withColumn("passages", F.expr(r"""concat(
        transform(worded, l -> struct(l.level as level, false as whole, xxhash64(scope, false, l.words) as passage)),
        transform(array_distinct(worded.level), k -> struct(
            k as level, true as whole, xxhash64(scope, true, array_join(transform(filter(worded, l -> l.level = k), l -> l.words), '\n')) as passage
        ))
    )"""))


def _latest_before(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """Add `source` to each row of quoted: the latest message of written that has its passage and was sent before.

    Passages and times are sorted into ranges together, so a frequent passage is
    split by time.  What a range lacks is taken from the ranges before it.
    """
    # At equal times quotations come first, so that only earlier messages are before them.
    order = ["sent", "writes", "id"]
    rows = quoted.withColumn("writes", F.lit(False)).unionByName(written.withColumn("writes", F.lit(True)), allowMissingColumns=True)
    placed = rows.repartitionByRange("passage", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    writer = F.when(F.col("writes"), F.struct("sent", "id"))

    outer = placed.groupBy("part").agg(F.array(F.min("passage"), F.max("passage")).alias("ends")).select(F.explode("ends").alias("passage")).distinct()
    ends = placed.join(F.broadcast(outer), "passage").groupBy("passage", "part").agg(F.max(writer).alias("latest"))
    ranges = Window.partitionBy("passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("passage", "part", F.max("latest").over(ranges).alias("carried"))

    inside = Window.partitionBy("part", "passage").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("near", F.max(writer).over(inside)).where("not writes").join(F.broadcast(carried), ["passage", "part"], "left")
    return found.select(*quoted.columns, F.coalesce("near", "carried").alias("source"))


def reply_threads(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", order_col: str = "sent", scope_col: str = "mailbox") -> DataFrame:
    """Link each message to the one it quotes, and order conversations by reply.

    A quoted line points to the latest message of the same mailbox that wrote it
    and was sent before; case and spaces do not count.  So do all lines of one
    level of quotation together, to the latest message that wrote just these.
    The lowest level that points to any message counts: a message answers the
    one that wrote all of it or else the one that most of its lines point to,
    the latest of several.  Returns a row for
    each id: id, parent_id (null for the first message of a conversation),
    thread_id (that first message), depth (replies since then) and reply, the
    text without quotations.  Sorting a thread by depth and id puts every
    message after the one it answers.

    Ids may be of any type that can be sorted.  A null text is an empty message.
    Of rows that share an id, the first by order and text counts; rows without
    an id are left out.  Messages without an order, and messages that quote
    nothing known, start conversations.  Messages without a mailbox share one.
    """
    named = messages.select(
        F.col(id_col).alias("id"), F.col(order_col).alias("sent"), F.col(text_col).alias("text"), F.col(scope_col).cast("string").alias("scope")
    ).where("id is not null")
    named = named.groupBy("id").agg(F.min(F.struct("sent", "text", "scope")).alias("m")).select("id", "m.*")
    parsed = _passages(quoted_lines(named.withColumn("scope", F.coalesce("scope", F.lit(""))))).select(
        "id", "sent", "passages", F.expr("trim('\\n', array_join(transform(filter(lines, l -> l.level = 0), l -> l.line), '\\n'))").alias("reply")
    ).checkpoint()

    passages = parsed.where("sent is not null").select("id", "sent", F.inline("passages"))
    written = passages.where("level = 0").select("passage", "sent", "id")
    quoted = passages.where("level > 0").select("passage", "sent", "id", (-F.col("level")).alias("nearness"), "whole")
    # Most passages were last written before they are quoted; only the others need the order of their writers.
    span = written.groupBy("passage").agg(F.min("sent").alias("first"), F.max(F.struct("sent", "id")).alias("source"))
    known = quoted.join(span, "passage").where("first < sent")
    between = known.where("source.sent >= sent").select(quoted.columns)
    rewritten = written.join(between.select("passage").distinct(), "passage", "left_semi")
    pointed = known.where("source.sent < sent").select(*quoted.columns, "source").unionByName(_latest_before(between, rewritten))
    votes = pointed.groupBy("id", "nearness", "whole", "source").agg(F.count("*").alias("n"))
    best = F.max(F.struct("nearness", "whole", "n", "source")).alias("best")
    parents = votes.groupBy("id").agg(best).select("id", F.col("best.source.id").alias("parent_id"))

    # Every message points at its parent, then at its parent's parent, then four up, and so on to the first message.
    # Only those that are not there yet are looked up again.
    known = F.col("parent_id").isNull()
    steps = parsed.select("id").join(parents, "id", "left").select(
        "id", "parent_id", F.coalesce("parent_id", "id").alias("up"), (~known).cast("long").alias("depth"), known.alias("done")
    ).checkpoint()
    while not (going := steps.where("not done")).isEmpty():
        above = steps.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"), F.col("done").alias("there"))
        moved = going.drop("done").join(above, "up").select(
            "id", "parent_id", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("there").alias("done")
        )
        steps = steps.where("done").union(moved).checkpoint()
    return steps.join(parsed.select("id", "reply"), "id").select("id", "parent_id", F.col("up").alias("thread_id"), "depth", "reply")
