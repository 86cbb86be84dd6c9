"""Whole-table changes.

Each function takes a table and returns its next version as a new DataFrame; nothing is changed in
place. Conditions use SQL's three-valued logic: a row whose condition is NULL is neither updated
nor deleted.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Change only the rows where ``condition`` is true; NULL leaves the row as it is."""
    missing = set(assignments) - set(df.columns)
    if missing:
        raise ValueError(f"unknown columns {sorted(missing)}")
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def insert_rows(df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append by column name; columns the new rows lack are NULL, extra columns are an error."""
    extra = set(new_rows.columns) - set(df.columns)
    if extra:
        raise ValueError(f"columns {sorted(extra)} are not in the table")
    return df.unionByName(new_rows.select(*[c for c in df.columns if c in new_rows.columns]),
                          allowMissingColumns=True)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name the table does not have (``drop`` alone ignores it)."""
    missing = set(cols) - set(df.columns)
    if missing:
        raise ValueError(f"unknown columns {sorted(missing)}")
    return df.drop(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to SQL types; ``char(n)`` and ``varchar(n)`` cut text to ``n`` characters.

    Spark does not shorten text when casting to a bounded character type, so the cut is explicit.
    A value too large for a decimal type fails the job, as a strict cast does.
    """
    out = {}
    for name, sql_type in types.items():
        bounded = re.fullmatch(r"\s*(?:var)?char\((\d+)\)\s*", sql_type, re.IGNORECASE)
        col = F.col(name)
        out[name] = F.substring(col.cast("string"), 1, int(bounded.group(1))) if bounded else col.cast(sql_type)
    return df.withColumns(out)
