"""Conversations rebuilt from messages that quote one another.

Quoted lines start with ``>``, once per level. Every quoted passage, and every
line of a longer one, was written one level higher in the message that it
answers: its hash finds the nearest earlier message with the same words at that
level. The message that most passages lead to is the one answered. Following
the answers back to the first message orders the conversation, and the quotes
are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.llm.scratch import Scratch

_MARKS = r"^(?:[ \t]*+>)++"
#: Rows of hashes that are searched together for earlier messages.
RANGE_ROWS = 1_000_000


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _passages(level: int) -> Column:
    """Hashes of the passages at ``level``, which blank lines and other levels part, and of their single lines.

    Before hashing, words are lower-cased and joined by single spaces.
    """
    lines = F.transform("lines", lambda p: F.when(p.level == level, F.trim(F.regexp_replace(
        F.lower(F.regexp_replace(p.line, _MARKS, "")), r"\s+", " "))).otherwise(""))
    passages = F.transform(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda p: F.trim(F.replace(p, F.lit("\n"), F.lit(" "))))
    return F.transform(F.array_distinct(F.filter(F.concat(passages, lines), lambda p: p != "")), lambda p: F.unhex(F.substring(F.sha2(p.cast("binary"), 256), 1, 32)))


def _nearest(marks: DataFrame) -> DataFrame:
    """For each asking row of ``marks`` (``depth, digest, message_id, offered``) the latest earlier message that offers the same.

    Common hashes are split into ranges of messages, so that none has to be searched in one piece.
    """
    ranges = marks.count() // RANGE_ROWS + 1
    cuts = marks.approxQuantile("message_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: F.col("message_id") >= c)) if cuts else F.lit(0)
    placed = marks.withColumn("range", place)
    offer = F.when(F.col("offered"), F.col("message_id"))
    inside = Window.partitionBy("depth", "digest", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("original", F.max(offer).over(inside)).where("not offered")
    if cuts:
        latest = placed.groupBy("depth", "digest", "range").agg(F.max(offer).alias("latest"))
        earlier = Window.partitionBy("depth", "digest").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        found = found.join(latest.withColumn("latest", F.max("latest").over(earlier)), ["depth", "digest", "range"], "left").withColumn(
            "original", F.coalesce("original", "latest"))
    return found.where("original is not null").select("message_id", "depth", "original")


def link_quotations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Order messages into conversations by what they quote.

    ``key`` rises with time. Returns one row per message: ``message_id``,
    ``parent_id`` (the message it quotes, null if it quotes none that is
    known), ``conversation_id`` (the first message of its chain), ``depth``
    (answers between the two) and ``text`` without quoted lines.

    Each quoted passage or line counts for the nearest earlier message that has
    it among its own words. The parent is the message with the highest count;
    on a tie, quotes within quotes that the message also has decide, and then
    the later message. Null and empty texts quote nothing and are quoted by
    nothing. Rows that repeat a key each get a row, with the parent of all their
    quotes together. Rows without a key have no conversation.
    """
    scratch = Scratch(messages.sparkSession, "quotations")
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(_level(line).alias("level"), line.alias("line")))
    own = F.array_join(F.transform(F.filter("lines", lambda p: p.level == 0), lambda p: p.line), "\n")
    # Depth 0: words of the quoted message itself; depth 1: what that message quotes.
    sides = [F.struct(F.lit(depth).alias("depth"), F.lit(offered).alias("offered"), F.col(f"level_{depth + (not offered)}").alias("digests"))
             for depth in (0, 1) for offered in (True, False)]
    parsed = scratch.keep(messages.select(F.col(key).cast("long").alias("message_id"), lines.alias("lines")).select(
        "message_id", own.alias("text"), *(_passages(level).alias(f"level_{level}") for level in range(3))), "messages")
    marks = scratch.keep(parsed.where("message_id is not null").select("message_id", F.explode(F.array(*sides)).alias("s")).select(
        "message_id", "s.depth", "s.offered", F.explode("s.digests").alias("digest")), "marks")
    votes = _nearest(marks).groupBy("message_id", "original").agg(
        F.struct(F.count_if(F.col("depth") == 0).alias("own"), F.count_if(F.col("depth") == 1).alias("nested"), "original").alias("votes"))
    parents = votes.groupBy("message_id").agg(F.max("votes").alias("votes")).select("message_id", F.col("votes.original").alias("parent_id"))

    # Every step doubles the way that a row has gone up its chain; rows that have reached the top are set aside.
    rising = scratch.keep(parents.select("message_id", "parent_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth")), "chain-0")
    chain, turn = None, 0
    while chain is None or not rising.isEmpty():
        known = rising if chain is None else chain.union(rising)
        above = known.select(F.col("message_id").alias("root"), F.col("root").alias("next_root"), F.col("depth").alias("more"))
        turn += 1
        moved = scratch.keep(rising.join(above, "root", "left").select(
            "message_id", "parent_id", F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next_root").isNotNull().alias("moved")), f"chain-{turn}")
        arrived, rising = moved.where("not moved").drop("moved"), moved.where("moved").drop("moved")
        chain = arrived if chain is None else chain.union(arrived)
    return parsed.select("message_id", "text").join(chain, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("root", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "text")
