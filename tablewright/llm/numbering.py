"""Gapless row numbers that need no global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNKS = 4096


def number_rows(df: DataFrame, order: Sequence[str], groups: Sequence[str] = (),
                name: str = "number", chunks: int = CHUNKS) -> DataFrame:
    """Add the BIGINT column ``name``: numbers from 0 without gaps within each group.

    Rows are dealt over ``chunks`` by a hash of their ``order`` columns, numbered within a chunk, and
    shifted by the sizes of the earlier chunks, so a group of any size is spread over many tasks. The
    numbers depend on the rows alone: the same rows get the same numbers in any partitioning. Rows
    equal in all ``order`` columns are interchangeable. ``df`` is read twice.
    """
    keys = [*groups, "__chunk"]
    dealt = df.withColumn("__chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("__chunk").rowsBetween(
        Window.unboundedPreceding, -1)  # at most ``chunks`` rows per group
    offsets = sizes.select(*[F.col(k).alias(f"__of_{k}") for k in keys],
                           F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__of_{k}"))
    return (dealt.withColumn("__local", local).join(offsets, same)
            .withColumn(name, F.col("__offset") + F.col("__local") - 1)
            .select(*df.columns, name))
