"""The price index, address conflicts, cleaned reports and deaths by vaccination level."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pytest

from oracle import  scale_dir
from tablewright.plans import housing, price_index
from tablewright.sources.tables import read_table


def _sales(spark, rows):
    """Made-up sales of (id, parcel, year, price), or with an address at the end."""
    return spark.createDataFrame(
        [(i, parcel, address[0] if address else "1 A ST, X", dt.datetime(year, 5, 1), price, f"ref {i}")
         for i, parcel, year, price, *address in rows],
        "unique_id bigint, parcel_id string, property_address string, sale_date timestamp_ntz, sale_price double, "
        "legal_reference string")


def test_index_of_a_few_sales(spark):
    rows = [(1, "a", 2000, 100.0), (2, "a", 2001, 110.0), (3, "a", 2001, 121.0),  # 10 % up, then within the year
            (4, "b", 2005, 50.0), (5, "b", 2007, 100.0),                          # linked with each other only
            (6, "c", 2003, 70.0), (7, "a", 2002, None), (8, "a", 2002, 0.0)]
    found = {r[0]: tuple(r[1:3]) + (round(r[3], 6),) for r in price_index.price_index(_sales(spark, rows)).collect()}
    assert found == {2000: (2000, 0, 100.0), 2001: (2000, 2, 110.0), 2003: (2003, 0, 100.0),
                     2005: (2005, 0, 100.0), 2007: (2005, 1, 200.0)}
    assert price_index.price_index(_sales(spark, rows[-2:])).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_equals_least_squares_over_all_pairs(spark, scale):
    table = f"read_parquet('{scale_dir(scale)}/housing_sales.parquet')"
    pairs = duckdb.sql(f"""
        WITH f AS (SELECT *, coalesce(property_address, arg_min(property_address, unique_id)
                          FILTER (property_address IS NOT NULL) OVER (PARTITION BY parcel_id)) AS place FROM {table}),
             s AS (SELECT * FROM f QUALIFY row_number() OVER (
                     PARTITION BY parcel_id, place, sale_price, sale_date, legal_reference ORDER BY unique_id) = 1)
        SELECT year(sale_date), lag(year(sale_date)) OVER w, sale_price, lag(sale_price) OVER w FROM s
        WHERE sale_price > 0 WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, unique_id)""").fetchall()
    years = sorted({pair[0] for pair in pairs})
    pairs = [pair for pair in pairs if pair[1] is not None]
    design = np.zeros((len(pairs), len(years)))
    for row, (later, earlier, _, _) in zip(design, pairs):
        row[years.index(later)] += 1
        row[years.index(earlier)] -= 1
    level = np.linalg.lstsq(design, np.array([math.log(p / q) for _, _, p, q in pairs]))[0]
    found = price_index.repeat_sale_index(spark, scale_dir(scale)).collect()
    assert sorted(r["sale_year"] for r in found) == years
    assert sum(r["pair_count"] for r in found) == len(pairs)
    for r in found:
        change = level[years.index(r["sale_year"])] - level[years.index(r["base_year"])]
        assert r["price_index"] == pytest.approx(100 * math.exp(change))


def test_addresses_that_differ_only_in_spacing_or_case_agree(spark):
    rows = [(3, "p", 2003, 1.0, "1 Élm  St, X"), (2, "p", 2002, 1.0, " 1 éLM\tst, x\n"), (1, "p", 2001, 1.0, "2 Elm St, X"),
            (4, "p", 2000, 1.0, None), (5, "p", 2000, 1.0, " \t"), (6, "q", 2000, 1.0, "A"), (7, "q", 2000, 1.0, "a ")]
    found = sorted(tuple(r) for r in housing.address_conflicts(_sales(spark, rows)).collect())
    day = [dt.date(y, 5, 1) for y in (2001, 2002, 2003)]
    assert found == [("p", " 1 éLM\tst, x\n", 2, day[1], day[2]), ("p", "2 Elm St, X", 1, day[0], day[0])]
