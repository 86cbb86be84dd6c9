"""Conversations in reply order, rebuilt from the passages that messages quote.

A quoted line starts with one ``>`` per level. Consecutive lines of one level form a passage; blank
lines end it. A quoted passage belongs to the first message that holds it as its own text, or else, as
replies often trim what they quote, to the latest of those that first held its lines. A message replies to the one it quotes at the shallowest level. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordered import number_within_groups
from tablewright.sources.versions import materialize, materialize_counted

_QUOTE = r"^(\s*>)+"
_PASSAGE, _LEVEL, _LINE = "\u0001", "\u0002", "\u0003"


def _lines(text: Column) -> Column:
    """Every line's quote level and its words with single spaces between."""
    clean = F.translate(F.coalesce(text, F.lit("")), _PASSAGE + _LEVEL + _LINE + "\r", "")
    return F.transform(F.split(clean, "\n"), lambda line: F.struct(
        F.regexp_count(F.regexp_substr(line, F.lit(_QUOTE)), F.lit(">")).alias("level"),
        F.trim(F.regexp_replace(F.regexp_replace(line, _QUOTE, ""), r"\s+", " ")).alias("words")))


def own_text(text: Column) -> Column:
    """A message without its quoted lines and without blank lines around the rest."""
    kept = F.filter(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: ~line.rlike(_QUOTE))
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+$", "")


def passages(lines: Column) -> Column:
    """The passages of a message: quote level and hashes of the lower-cased words, whole and by line."""
    level = lambda line: F.coalesce(line["level"], F.lit(0))

    def mark(line: Column, at: Column) -> Column:
        before = F.get(lines, at - 1)
        goes_on = (at > 0) & (before["words"] != "") & (level(before) == level(line))
        return F.when(line["words"] == "", "").when(goes_on, F.concat(F.lit(_LINE), line["words"])).otherwise(
            F.concat(F.lit(_PASSAGE), level(line).cast("string"), F.lit(_LEVEL), line["words"]))

    runs = F.filter(F.split(F.array_join(F.transform(lines, mark), ""), _PASSAGE), lambda run: run != "")
    hashed = lambda words: F.md5(F.lower(words).cast("binary"))
    return F.transform(runs, lambda run: F.struct(
        F.substring_index(run, _LEVEL, 1).cast("int").alias("level"),
        hashed(F.translate(F.substring_index(run, _LEVEL, -1), _LINE, " ")).alias("passage"),
        F.transform(F.split(F.substring_index(run, _LEVEL, -1), _LINE), hashed).alias("lines")))


def _thread_starts(replies: DataFrame) -> DataFrame:
    """Follow replies up to the first message: ``thread`` and ``depth`` of every replying message.

    Each round doubles the length of the steps, so a chain of n replies takes log2(n) rounds.
    """
    current = replies.select("conv_id", "turn", F.col("reply_to").alias("up"), F.lit(1).cast("bigint").alias("steps"))
    while True:
        stored = materialize(current, "reply-chains")
        above = stored.select(F.col("conv_id").alias("c"), F.col("turn").alias("t"), F.col("up").alias("next"),
                              F.col("steps").alias("more"))
        _, open_ends = materialize_counted(
            stored.join(above, (F.col("conv_id") == F.col("c")) & (F.col("up") == F.col("t")), "left_semi"), "open-chains")
        if not open_ends:
            return stored.select("conv_id", "turn", F.col("up").alias("thread"), F.col("steps").alias("depth"))
        current = stored.join(above, (F.col("conv_id") == F.col("c")) & (F.col("up") == F.col("t")), "left").select(
            "conv_id", "turn", F.coalesce("next", "up").alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))


def link_quotations(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                    text: str = "text") -> DataFrame:
    """Every message without its quotes, placed in the thread that the quotes reveal.

    Returns one row per row of ``messages``: ``conv_id``, ``turn``, ``reply_to`` (the turn of the
    message it answers), ``thread`` (the turn of the thread's first message), ``depth`` (replies from
    there), ``position`` (from 1 within the thread; a reply comes after what it answers), ``n_quotes``,
    ``n_linked`` (quoted passages whose origin was found) and ``text`` (its own words).

    An origin is the earliest turn of the same conversation that holds the passage, or a line of it, as
    its own text and precedes the quotation. Of several, the shallowest quote decides, then the latest turn. Messages
    that quote nothing known start a thread. Messages sharing a turn are linked alike; a NULL
    conversation or turn links with nothing, and a NULL turn has no position. An empty table gives an empty one.
    """
    given = messages.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                            F.col(text).alias("text"))
    parsed = given.select("conv_id", "turn", _lines(F.col("text")).alias("lines")).select(
        "conv_id", "turn", F.posexplode(passages(F.col("lines"))).alias("place", "found")).select(
        "conv_id", "turn", "place", "found.level", F.posexplode(
            F.array_union(F.array("found.passage"), "found.lines")).alias("piece", "passage"))
    found = materialize(parsed, "passages")
    origins = found.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("origin"))
    pieces = found.where("level > 0").join(origins, ["conv_id", "passage"], "left").withColumn(
        "origin", F.when(F.col("origin") < F.col("turn"), F.col("origin")))
    quotes = pieces.groupBy("conv_id", "turn", "place", "level").agg(F.coalesce(
        F.max(F.when(F.col("piece") == 0, F.col("origin"))), F.max("origin")).alias("origin"))
    answers = F.min(F.when(F.col("origin").isNotNull(), F.struct("level", (-F.col("origin")).alias("back"))))
    replies = materialize(quotes.groupBy("conv_id", "turn").agg(
        (-answers["back"]).alias("reply_to"), F.count("*").alias("n_quotes"), F.count("origin").alias("n_linked")), "replies")
    threads = _thread_starts(replies.where("reply_to is not null"))
    placed = (given.select("conv_id", "turn", own_text(F.col("text")).alias("text"))
              .join(replies, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
              .select("conv_id", "turn", "reply_to", F.coalesce("thread", "turn").alias("thread"),
                      F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"),
                      F.coalesce("n_linked", F.lit(0)).alias("n_linked"), "text"))
    threaded = materialize(placed, "threaded-messages")
    numbered = number_within_groups(threaded.where("turn is not null"), ["conv_id", "thread"], "turn", "position")
    return numbered.unionByName(threaded.where("turn is null").withColumn("position", F.lit(None).cast("int")))
