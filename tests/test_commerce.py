from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import  scale_dir


def test_money_formats_on_edge_values(spark):
    from tablewright.functions.money import format_indian, format_thousands, line_amount

    df = spark.createDataFrame(
        [(0,), (12,), (599000,), (12345678,), (-1234567890,), (2147483647,), (None,)], "cents int")
    got = df.select(format_indian(F.col("cents")).alias("i"), format_thousands(F.col("cents")).alias("t"),
                    line_amount(F.lit(2), F.col("cents")).alias("a")).collect()
    assert [r.i for r in got] == ["0.00", "0.12", "5,990.00", "1,23,456.78", "-1,23,45,678.90",
                                  "2,14,74,836.47", None]
    assert [r.t for r in got][:5] == ["0.00", "0.12", "5,990.00", "123,456.78", "-12,345,678.90"]
    assert str(got[5].a) == "42949672.9400"


def test_cleaning_switches(spark):
    from tablewright.operators.tables import cast_columns
    from tablewright.plans import housing as h

    sales = h._sales(spark, scale_dir("odd"))
    kept = h.clean_sales(sales, keep_city=True)
    assert "property_split_city" in kept.columns and kept.count() == sales.count()
    deduped = h.clean_sales(sales, deduplicate=True)
    assert deduped.count() < sales.count()
    df = spark.createDataFrame([("abcdef", "12.345")], "s string, d string")
    assert tuple(cast_columns(df, {"s": "char(3)", "d": "decimal(8,2)"}).first()) == ("abc", Decimal("12.35"))
