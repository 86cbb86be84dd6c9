"""Ordered scans within groups that stay parallel when one group holds much of the table.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a key holding a third of
the rows becomes a third of the job in one sort. The scans here split each group into buckets of its
ordering column, scan every bucket on its own, and then carry a one-row summary per bucket forward
along the group: only the small summary table is ordered per group. Results equal the plain window.

Groups are compared with NULL equal to NULL (a group key is a struct of the key columns, and struct
equality treats NULL fields as equal), as ``GROUP BY`` and ``PARTITION BY`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width for integral ordering columns: a bucket holds at most this many rows of a
# group when the ordering column is unique within it.
DEFAULT_WIDTH = 1 << 16

_G, _B = "__group", "__bucket"


def integral_bucket(order: str, width: int = DEFAULT_WIDTH) -> Column:
    """Bucket of an integral column: truncating division, which never decreases along the order."""
    return F.expr(f"`{order}` div {int(width)}")


def month_bucket(order: str) -> Column:
    """Bucket of a date or timestamp column: its month."""
    return F.date_trunc("month", F.col(order))


def _keyed(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return df.withColumn(_G, F.struct(*[F.col(k) for k in keys])).withColumn(_B, bucket)


def number_within_groups(df: DataFrame, keys: Sequence[str], order: str, name: str = "row_num",
                         bucket: Column | None = None) -> DataFrame:
    """``row_number()`` over ``PARTITION BY keys ORDER BY order``, as an INT column ``name``.

    ``order`` must be unique within a group for the numbering to be deterministic.
    """
    x = _keyed(df, keys, integral_bucket(order) if bucket is None else bucket)
    x = x.withColumn("__local", F.row_number().over(Window.partitionBy(_G, _B).orderBy(order)))
    sizes = x.groupBy(_G, _B).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(_G).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_G, _B, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    out = x.join(offsets, [_G, _B]).withColumn(name, (F.col("__local") + F.col("__offset")).cast("int"))
    return out.drop(_G, _B, "__local", "__offset")


def previous_in_sequence(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str,
                         bucket: Column | None = None) -> DataFrame:
    """``lag(value)`` over ``PARTITION BY keys ORDER BY order`` as column ``name``.

    Also adds ``<name>_exists``: whether the row has a predecessor at all, which tells a first row
    apart from a predecessor whose value is NULL. ``order`` must be unique within a group.
    """
    x = _keyed(df, keys, integral_bucket(order) if bucket is None else bucket)
    x = x.withColumn("__value", value)
    local = Window.partitionBy(_G, _B).orderBy(order)
    x = (x.withColumn("__prev", F.lag("__value").over(local))
          .withColumn("__first", F.lag(F.col(order)).over(local).isNull()))
    last = x.groupBy(_G, _B).agg(F.max_by("__value", F.col(order)).alias("__last"))
    along = Window.partitionBy(_G).orderBy(_B)
    carry = last.select(_G, _B, F.lag("__last").over(along).alias("__carry"),
                        F.lag(F.col(_B)).over(along).isNotNull().alias("__has_carry"))
    out = x.join(carry, [_G, _B]).withColumns({
        name: F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev")),
        f"{name}_exists": F.when(F.col("__first"), F.col("__has_carry")).otherwise(F.lit(True)),
    })
    return out.drop(_G, _B, "__value", "__prev", "__first", "__carry", "__has_carry")


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str,
                bucket: Column | None = None) -> DataFrame:
    """Running ``max(value)`` over ``PARTITION BY keys ORDER BY order`` with the default RANGE frame.

    Rows sharing an ``order`` value share the result; NULL values are skipped, and the result is
    NULL before the group's first value. ``bucket`` must give equal rows equal buckets.
    """
    x = _keyed(df, keys, month_bucket(order) if bucket is None else bucket)
    frame = (Window.partitionBy(_G, _B).orderBy(order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("__local", F.max(value).over(frame))
    peaks = x.groupBy(_G, _B).agg(F.max(value).alias("__peak"))
    earlier = Window.partitionBy(_G).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = peaks.select(_G, _B, F.max("__peak").over(earlier).alias("__carry"))
    out = x.join(carry, [_G, _B]).withColumn(name, F.greatest("__local", "__carry"))
    return out.drop(_G, _B, "__local", "__carry")
