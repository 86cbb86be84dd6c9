"""Cleaning operators: filling gaps from sibling rows, profiling values and handling duplicates.

Groups compare with NULL equal to NULL, as ``GROUP BY`` does. Work that picks one row per group is
an aggregate, so Spark combines it inside each partition before the shuffle and a group holding a
large share of the table costs no more than its partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordered import number_within_groups


def group_donors(df: DataFrame, key: str, order: str, col: str) -> DataFrame:
    """Per key, the non-NULL ``col`` of the row with the lowest ``order`` (columns key, donor).

    NULL values are filtered first because ``min_by`` would return them.
    """
    present = df.where(F.col(col).isNotNull() & F.col(key).isNotNull())
    return present.groupBy(key).agg(F.min_by(col, F.col(order)).alias("__donor"))


def fill_from_group(df: DataFrame, key: str, order: str, col: str) -> DataFrame:
    """A NULL ``col`` takes the non-NULL value of the lowest-``order`` row with the same key.

    Rows that have a value, a NULL key, or no donor keep what they have, so the row count is kept
    and filling twice changes nothing more. Only the rows with a gap and a key meet the donors in a
    join; the other rows never leave their partition.
    """
    donors = group_donors(df, key, order, col)
    gaps = df.where(F.col(col).isNull() & F.col(key).isNotNull()).join(donors, key, "left")
    filled = gaps.withColumn(col, F.col("__donor")).select(*df.columns)
    keyless = df.where(F.col(col).isNull() & F.col(key).isNull())
    return df.where(F.col(col).isNotNull()).unionByName(filled).unionByName(keyless)


def fill_preview(df: DataFrame, key: str, order: str, col: str) -> DataFrame:
    """One row per row with a gap: how many other rows share its key, how many of them could
    donate, and which value ``fill_from_group`` would take.

    Candidate counts are aggregates per key, so the preview is as long as the number of gaps
    however many rows share a key.
    """
    stats = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count(col).alias("__donors"),
        F.min_by(F.struct(F.col(order).alias("o"), F.col(col).alias("v")),
                 F.when(F.col(col).isNotNull(), F.col(order))).alias("__best"),
    )
    gaps = df.where(F.col(col).isNull()).select(order, key, col)
    out = gaps.join(stats, key, "left")
    return out.select(
        order, key, col,
        F.coalesce(F.col("__rows") - 1, F.lit(0)).cast("bigint").alias("candidate_count"),
        F.coalesce(F.col("__donors"), F.lit(0)).cast("bigint").alias("donor_count"),
        F.col("__best.o").alias(f"donor_{order}"),
        F.col("__best.v").alias("donor_address"),
        F.coalesce(F.col(col), F.col("__best.v")).alias("filled_address"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value with ``count(col)``: the NULL group counts 0. Smallest count first."""
    counts = df.groupBy(col).agg(F.count(col).alias("value_count"))
    return counts.orderBy("value_count", F.col(col).asc_nulls_first())


def number_duplicates(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Position of each row within its group of equal ``keys`` by ascending ``order``, from 1."""
    return number_within_groups(df, keys, order, "row_num")


def find_duplicates(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every row after the first of its group."""
    return number_duplicates(df, keys, order).where(F.col("row_num") > 1)


def remove_duplicates(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The lowest-``order`` row of each group, all columns unchanged.

    A minimum over a struct led by ``order`` is an aggregate, so copies are combined before they
    are shuffled; ``dropDuplicates`` would keep an arbitrary row instead.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    kept = df.groupBy(*keys).agg(F.min(F.struct(order, *rest)).alias("__kept"))
    return kept.select(*[F.col(f"__kept.{c}").alias(c) if c not in keys else F.col(c)
                         for c in df.columns])
