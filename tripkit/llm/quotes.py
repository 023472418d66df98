"""Conversations from messages that quote each other, as in mail and forums.

Quoted lines start with one ``>`` per level. Runs of lines on one level form
passages. A quoted passage is linked with the first message that wrote it
itself, by a hash of its normalised text. The links say who answers whom, so
threads can be rebuilt, and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.session import materialize

MARKS = r"^[ \t]*(?:>[ \t]?)+"


def passages(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """The text's passages: ``(id, passage, level, text, digest)``, numbered from the top.

    A passage is a run of non-blank lines of one quote level; level 0 is the
    author's own text. The digest ignores case, line breaks and spacing.
    """
    lines = messages.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, r"\r?\n")).alias("at", "line"))
    marks = F.regexp_extract("line", MARKS, 0)
    parsed = lines.select("id", "at", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace("line", MARKS, "").alias("line"))
    blank = F.trim(F.regexp_replace("line", r"\s+", " ")) == ""
    order = Window.partitionBy("id").orderBy("at")
    state = F.when(blank, -1).otherwise(F.col("level"))
    changed = parsed.withColumn("state", state).withColumn("new", (~F.col("state").eqNullSafe(F.lag("state").over(order))).cast("int"))
    numbered = changed.withColumn("passage", F.sum("new").over(order)).where("state >= 0")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x["line"]), "\n")
    found = numbered.groupBy("id", "passage", "level").agg(joined.alias("text"))
    return found.withColumn("digest", F.md5(F.lower(F.trim(F.regexp_replace("text", r"\s+", " "))).cast("binary")))


def _threads(parents: DataFrame) -> DataFrame:
    """``(id, root, depth)`` of every message from ``(id, parent)``.

    Each step doubles the distance that a message looks up, so even a very
    long thread needs few steps. Parents are always older, so there is no circle.
    """
    current = materialize(parents.select("id", F.coalesce("parent", "id").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth")), "threads")
    while True:
        above = current.where("depth > 0").select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        step = materialize(current.join(above, "root", "left"), "threads")
        if step.where("next is not null").isEmpty():
            return current
        current = step.select("id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))


def _distinct_messages(messages: DataFrame, id_column: str, order_column: str, text_column: str, topic: Column) -> DataFrame:
    kept = messages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.struct(F.col(order_column).alias("sent"), F.col(id_column).alias("id"), topic.alias("topic"), F.col(text_column).alias("text")).alias("m")
    )
    return kept.groupBy("id").agg(F.min("m").alias("m")).select("id", "m.sent", "m.topic", "m.text")


def link_quotes(
    messages: DataFrame,
    id_column: str = "message_id",
    order_column: str = "sent",
    text_column: str = "text",
    topic_column: str | None = None,
) -> DataFrame:
    """Messages as reply-ordered conversations without quotes.

    One row per message: the id; ``conversation_id``, the id of the message
    that opened the thread; ``reply_to``; ``depth`` in the thread; the order
    column; ``n_quoted`` passages and ``n_linked``, those whose message was
    found; and the author's own ``text``. Rows are sorted by conversation and
    order, so every message follows the one it answers.

    A message answers the latest message among those whose own passages it
    quotes on the outermost level found. Only older messages count. Of several
    that wrote the same passage, the first of those that quoted the same text
    below it is meant, else the first of all. With
    ``topic_column``, both must have the same topic; null is a topic. Rows
    with a null id are left out, and of rows that repeat an id the one sent
    first counts. Null and empty texts, and texts of quotes alone, have an
    empty text.
    """
    topic = F.col(topic_column).cast("string") if topic_column else F.lit("")
    distinct = materialize(_distinct_messages(messages, id_column, order_column, text_column, F.coalesce(topic, F.lit("\x00"))), "messages")
    heads = distinct.select("id", "topic", F.struct(F.coalesce("sent", F.lit(None)).alias("sent"), "id").alias("when"))
    # What a message quotes tells it apart from others with the same text.
    below = F.min(F.struct("passage", "digest")).over(Window.partitionBy("id").orderBy("level").rangeBetween(1, 1))
    parts = materialize(passages(distinct, "id").withColumn("below", F.coalesce(below["digest"], F.lit(""))).join(heads, "id"), "passages")
    # One row per text, so that a passage posted by thousands is joined once. Stored,
    # so that Spark can split the joins where thousands quote one passage.
    alike = materialize(parts.where("level = 0").groupBy("topic", "digest", "below").agg(F.min("when").alias("near")), "written")
    written = materialize(alike.groupBy("topic", "digest").agg(F.min("near").alias("first")), "written")
    quoted = parts.where("level > 0").select("id", "level", "when", "topic", "digest", "below")
    placed = quoted.join(alike, ["topic", "digest", "below"], "left").join(written, ["topic", "digest"], "left")
    older = lambda name: F.when(F.col(name) < F.col("when"), F.col(name))
    linked = placed.withColumn("origin", F.coalesce(older("near"), older("first")))
    best = F.max(F.when(F.col("origin").isNotNull(), F.struct((-F.col("level")).alias("outer"), "origin")))
    replies = materialize(
        linked.groupBy("id").agg(F.count("*").alias("n_quoted"), F.count("origin").alias("n_linked"), best["origin"]["id"].alias("parent")), "replies"
    )
    own = parts.where("level = 0").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("passage", "text"))).alias("own"))
    threads = _threads(distinct.select("id").join(replies.select("id", "parent"), "id", "left"))
    result = distinct.select("id", "sent").join(threads, "id").join(replies, "id", "left").join(own, "id", "left")
    return result.select(
        F.col("id").alias(id_column),
        F.col("root").alias("conversation_id"),
        F.col("parent").alias("reply_to"),
        "depth",
        F.col("sent").alias(order_column),
        F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        F.coalesce(F.array_join(F.transform("own", lambda p: p["text"]), "\n\n"), F.lit("")).alias(text_column),
    ).orderBy("conversation_id", order_column, id_column)
