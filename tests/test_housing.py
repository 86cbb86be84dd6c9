from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, scale_dir
from tablewright.functions.address import split_first_comma, split_owner_address
from tablewright.operators.cleaning import fill_from_group, value_counts
from tablewright.plans import housing as h

CASES = [
    (h.missing_property_addresses, h.MISSING_PROPERTY_ADDRESSES_SQL),
    (h.address_fill_preview, h.ADDRESS_FILL_PREVIEW_SQL),
    (h.fill_property_address, h.FILL_PROPERTY_ADDRESS_SQL),
    (h.standardize_sale_date, h.STANDARDIZE_SALE_DATE_SQL),
    (h.split_property_address, h.SPLIT_PROPERTY_ADDRESS_SQL),
    (h.split_owner_address, h.SPLIT_OWNER_ADDRESS_SQL),
    (h.recode_sold_as_vacant, h.RECODE_SOLD_AS_VACANT_SQL),
    (h.sold_as_vacant_counts, h.SOLD_AS_VACANT_COUNTS_SQL),
    (h.number_duplicate_sales, h.NUMBER_DUPLICATE_SALES_SQL),
    (h.find_duplicate_sales, h.FIND_DUPLICATE_SALES_SQL),
    (h.remove_duplicate_sales, h.REMOVE_DUPLICATE_SALES_SQL),
    (h.housing_clean, h.HOUSING_CLEAN_SQL),
    (h.parcel_sale_history, h.PARCEL_SALE_HISTORY_SQL),
    (h.city_sale_summary, h.CITY_SALE_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    data = scale_dir(scale)
    assert_same(job(spark, data), data, sql)


def test_address_splits_on_edge_values(spark):
    df = spark.createDataFrame([("1 A ST, TOWN, TN",), ("1 A ST",), ("1 A ST, TOWN",),
                                ("1 A ST., TOWN, TN",), ("a,b,c,d,e",), ("",), (None,)], "a string")
    street, city = split_first_comma(F.col("a"))
    o_street, o_city, o_state = split_owner_address(F.col("a"))
    got = [tuple(r) for r in df.select(street, city, o_street, o_city, o_state).collect()]
    assert got == [
        ("1 A ST", " TOWN, TN", "1 A ST", " TOWN", " TN"),
        (None, "1 A ST", None, None, "1 A ST"),
        ("1 A ST", " TOWN", None, "1 A ST", " TOWN"),
        ("1 A ST.", " TOWN, TN", None, " TOWN", " TN"),
        ("a", "b,c,d,e", None, None, None),
        (None, "", None, None, None),
        (None, None, None, None, None),
    ]


def test_fill_takes_lowest_id_donor_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, "P", None), (2, "P", None), (3, "P", "B"), (4, "P", "A"), (5, None, None), (6, "Q", None)],
        "id long, parcel string, addr string")
    once = fill_from_group(df, "parcel", "id", "addr")
    got = {r.id: r.addr for r in once.collect()}
    assert got == {1: "B", 2: "B", 3: "B", 4: "A", 5: None, 6: None}
    twice = {r.id: r.addr for r in fill_from_group(once, "parcel", "id", "addr").collect()}
    assert twice == got


def test_value_counts_null_group_counts_zero(spark):
    df = spark.createDataFrame([("Y",), ("Y",), (None,)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [(None, 0), ("Y", 2)]


def test_duplicates_partition_the_input(spark):
    data = scale_dir("odd")
    total = h._sales(spark, data).count()
    kept = h.remove_duplicate_sales(spark, data)
    found = h.find_duplicate_sales(spark, data)
    assert kept.count() + found.count() == total
    ids = kept.select("unique_id").union(found.select("unique_id"))
    assert ids.distinct().count() == total
    assert kept.groupBy(*h.DUPLICATE_KEYS).count().where("count > 1").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_owner_portfolio_matches_reference_sql(spark, scale):
    data = scale_dir(scale)
    assert_same(h.owner_portfolio(spark, data), data, h.OWNER_PORTFOLIO_SQL)
