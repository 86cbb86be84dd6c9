"""A reproducible shuffle into shards by a pseudo-random permutation of row numbers.

A Feistel network permutes the numbers of a square just large enough to hold all rows: a number is a
pair of digits to the base of the square's side, and every round replaces one digit by its sum with
a hash of the other. Numbers that land outside the table walk on through the permutation until they
land inside (cycle walking), which leaves a permutation of exactly the table's row numbers. Shard and
slot of a row follow from its number and the table's size alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.numbering import number_rows
from tablewright.sources.versions import materialize

ROUNDS = 4


def _permute_once(number: Column, side: int, seed: int) -> Column:
    """One pass through the Feistel network over the numbers below ``side * side``."""
    digits = F.struct(F.floor(number / side).cast("bigint").alias("left"),
                      F.pmod(number, F.lit(side)).cast("bigint").alias("right"))
    keys = F.array(*[F.lit(seed * ROUNDS + r).cast("bigint") for r in range(ROUNDS)])

    def mix(pair: Column, key: Column) -> Column:
        turned = F.pmod(F.xxhash64(pair["right"], key), F.lit(side))
        return F.struct(pair["right"].alias("left"),
                        F.pmod(pair["left"] + turned, F.lit(side)).cast("bigint").alias("right"))

    return F.aggregate(keys, digits, mix, lambda pair: pair["left"] * side + pair["right"])


def longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """Steps after which every walk that leaves the table's row numbers has come back to them.

    Walks start at the outside numbers that no outside number leads to; outside numbers that only lead
    to each other are never met.
    """
    if not rows:
        return 0
    side, steps = math.isqrt(rows - 1) + 1, 0
    outside = spark.range(rows, side * side)  # at most twice the side
    step = _permute_once(F.col("id"), side, seed).alias("id")
    walking = outside.join(outside.select(step), "id", "left_anti")
    while walking.limit(1).count():
        walking = walking.select(step).where(F.col("id") >= rows)
        steps += 1
    return steps


def permuted(number: Column, rows: int, walk: int, seed: int = 0) -> Column:
    """The new place of a row number among ``rows`` rows; ``walk`` comes from ``longest_walk``."""
    side = math.isqrt(max(rows - 1, 0)) + 1
    place = _permute_once(number, side, seed)
    if not walk:
        return place
    return F.aggregate(F.sequence(F.lit(1), F.lit(walk)), place, lambda at, _: F.when(
        at >= rows, _permute_once(at, side, seed)).otherwise(at))


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  seed: int = 0) -> DataFrame:
    """Deal all documents over ``shards`` shards whose row counts differ by one at most.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text plus one; a
    NULL text has none), ``text_crc32`` (unsigned; zero for NULL), ``shard`` and ``slot``, which
    counts from 0 without gaps within a shard. The same rows and seed give the same places however
    the table is stored; rows equal in all three columns are interchangeable. An empty table gives an
    empty one.
    """
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("bigint").alias("text_crc32")), "shard-rows")
    count = rows.count()
    walk = longest_walk(docs.sparkSession, count, seed)
    numbered = number_rows(rows, ["doc_id", "size", "text_crc32"])
    return numbered.withColumn("place", permuted(F.col("number"), max(count, 1), walk, seed)).select(
        "doc_id", "size", "text_crc32", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("bigint").alias("slot"))
