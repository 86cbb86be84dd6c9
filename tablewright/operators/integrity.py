"""Integrity checks as whole-table jobs that return the violating rows.

Parquet tables declare no keys, so the constraints a database enforces on insert (primary keys,
foreign keys with cascading deletes, bounded text) are checked here after the fact. Every check is
an aggregate or an anti-join; none compares rows pairwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.partitions import gather_by


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by several rows ('duplicate key') or with a NULL part ('null key').

    Columns: the key columns, ``row_count`` (rows holding the value, copies included) and
    ``reason``. Nearly every key value is held once, so counting before the shuffle would combine nothing
    and keep all keys of a task's files in memory. Rows meet by key first, in as many tasks as they need.
    """
    counts = gather_by(df.select(*keys), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    reason = F.when(has_null, F.lit("null key")).when(F.col("row_count") > 1, F.lit("duplicate key"))
    return counts.withColumn("reason", reason).where(F.col("reason").isNotNull())


def foreign_key_violations(child: DataFrame, parent: DataFrame, keys: Sequence[str],
                           parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row exactly, with every child column."""
    parent_keys = list(parent_keys or keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    targets = parent.select(*[F.col(p).alias(f"__parent{i}") for i, p in enumerate(parent_keys)])
    cond = [child[c] == targets[f"__parent{i}"] for i, c in enumerate(keys)]
    return child.where(present).join(targets, cond, "left_anti")


def cascade_delete(parent: DataFrame, child: DataFrame, condition: Column, keys: Sequence[str],
                   parent_keys: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows where ``condition`` is true and, with them, the child rows naming them.

    Child rows that name no parent at all are kept; a NULL condition keeps its row.
    """
    parent_keys = list(parent_keys or keys)
    hit = F.coalesce(condition, F.lit(False))
    deleted = parent.where(hit).select(*[F.col(p).alias(f"__parent{i}") for i, p in enumerate(parent_keys)])
    kept_parent = parent.where(~hit)
    cond = [child[c] == deleted[f"__parent{i}"] for i, c in enumerate(keys)]
    return kept_parent, child.join(deleted, cond, "left_anti")


def column_limit_violations(df: DataFrame, table_name: str, key: str,
                            limits: Mapping[str, int]) -> DataFrame:
    """One row per (row, column) whose value has more characters than the column's limit.

    Length counts Unicode code points, spaces included; NULL never violates. Columns:
    table_name, row_key, column_name, value_length, reason. One pass over the table: the
    checked values are exploded per row and filtered.
    """
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("value_length"),
                 F.lit(n).alias("limit"))
        for c, n in limits.items()
    ])
    exploded = df.select(F.col(key).alias("row_key"), F.explode(checks).alias("__c"))
    return exploded.where(F.col("__c.value_length") > F.col("__c.limit")).select(
        F.lit(table_name).alias("table_name"), "row_key",
        F.col("__c.column_name").alias("column_name"),
        F.col("__c.value_length").cast("int").alias("value_length"),
        F.lit("too long").alias("reason"),
    )


def first_violation(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition holds, or NULL when none does."""
    out = None
    for cond, reason in rules:
        hit = F.coalesce(cond, F.lit(False))
        out = F.when(hit, F.lit(reason)) if out is None else out.when(hit, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")
