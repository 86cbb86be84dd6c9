"""Dealing rows out to as many tasks as a table needs.

A shuffle has a fixed number of partitions unless it is told one, so each task of it grows with the
table. Where a task keeps rows or keys in memory, the number of tasks is taken from the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1 << 19


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks that give each about ``rows_per_task`` rows; stored tables are counted from their file footers."""
    return df.count() // rows_per_task + 1


def gather_by(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one partition and about ``rows_per_task`` rows in each."""
    return df.repartition(tasks_for(df, rows_per_task), *keys)
