"""Yearly price index of properties from repeated sales.

Mean prices rise when dearer properties happen to sell. An index of repeated sales compares each
property with itself: every two successive sales of a parcel tell how prices changed between their
years, and the yearly levels are those that fit all these changes best (least squares on logarithms).

Spark cleans and pairs the sales and sums them per pair of years. What is left to solve has one row per
pair of calendar years, however many sales there are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordered import month_bucket, previous_in_sequence
from tablewright.plans.housing import DUPLICATE_COLUMNS, deduplicate_sales, fill_addresses
from tablewright.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDEX_SCHEMA = "sale_year int, base_year int, pair_count bigint, price_index double"


def changes_between_years(sales: DataFrame) -> DataFrame:
    """Per year of a sale and year of the parcel's sale before it: their number and summed log price ratio.

    First sales of a parcel have no year before, so every year with a sale has a row.
    """
    linked = previous_in_sequence(
        sales.withColumn("__at", F.struct("sale_date", "unique_id")), ["parcel_id"], "__at",
        F.struct("sale_price", "sale_date"), "before", bucket=month_bucket("sale_date"))
    return linked.groupBy(F.year("sale_date").alias("year"), F.year("before.sale_date").alias("year_before")).agg(
        F.count("before.sale_price").alias("pairs"),
        F.sum(F.ln("sale_price") - F.ln("before.sale_price")).alias("change"))


def fit_levels(changes: pd.DataFrame) -> pd.DataFrame:
    """The index of every year from the summed changes between years.

    Years that no chain of pairs links are compared with nothing: each linked set of years has its
    earliest one as base, at 100.
    """
    years = np.unique(changes["year"])
    pairs = changes[changes["year_before"].notna()]
    later = np.searchsorted(years, pairs["year"])
    earlier = np.searchsorted(years, pairs["year_before"])
    n, change = pairs["pairs"].to_numpy(float), pairs["change"].to_numpy(float)

    base = np.arange(len(years))
    while True:
        lowest = base.copy()
        np.minimum.at(lowest, later, base[earlier])
        np.minimum.at(lowest, earlier, base[later])
        if (lowest == base).all():
            break
        base = lowest

    # Each year's equation sets the weighted changes into and out of it to zero; a base year is fixed at 0.
    system, right = np.zeros((len(years), len(years))), np.zeros(len(years))
    for row, other, sign in ((later, earlier, 1.0), (earlier, later, -1.0)):
        np.add.at(system, (row, row), n)
        np.add.at(system, (row, other), -n)
        np.add.at(right, row, sign * change)
    fixed = base == np.arange(len(years))
    system[fixed], right[fixed] = np.eye(len(years))[fixed], 0.0
    level = np.linalg.solve(system, right)
    counts = np.bincount(later, n, len(years)).astype(np.int64)
    return pd.DataFrame({"sale_year": years, "base_year": years[base], "pair_count": counts,
                         "price_index": 100 * np.exp(level)})


def price_index(sales: DataFrame) -> DataFrame:
    """One row per year with a priced sale: its price level, where the first linked year has 100.

    Missing addresses are filled and sales recorded twice are removed first, so that a repeated record is
    no resale. Sales without a positive price are left out.
    """
    once = deduplicate_sales(fill_addresses(sales.select(*DUPLICATE_COLUMNS)))
    changes = changes_between_years(once.where("sale_price > 0"))
    return changes.groupBy().applyInPandas(fit_levels, INDEX_SCHEMA)


def repeat_sale_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price index from the parcels of ``housing_sales`` that sold more than once."""
    return price_index(read_table(spark, data_dir, "housing_sales"))
