"""Jobs on a few rows whose results are worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from tablewright.operators.hierarchy import expand_hierarchy
from tablewright.plans import checks, orders
from tablewright.sources.tables import declared_schema
from tablewright.sources.versions import append_run, read_latest, read_log, write_version


def _store(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, declared_schema(name)).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_restock_needs(spark):
    when = dt.datetime(2024, 1, 1)
    asked = {"M1": [6, 7], "M2": [5, -5, 9], "M3": [4, None, 99], "M4": [3]}
    requests = [(10 * i + j, "D1", item, q, when) for i, (item, qs) in enumerate(asked.items()) for j, q in enumerate(qs)]
    stock = [("M1", 10), ("M2", 9), ("M3", 2), ("M4", None), ("M5", 0)]
    found = orders.restock_needs(
        spark.createDataFrame(requests, declared_schema("line_item_insert")),
        spark.createDataFrame([(i, None, 1, q, None) for i, q in stock], declared_schema("merchandise_item")))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {
        "M1": (7, 3), "M2": (0, 0), "M3": (4, 2), "M4": (0, 0), "M5": (0, 0)}


def test_prices_beyond_their_declared_type(spark, tmp_path):
    items = [("M1", "Cup", 99_999_999, 5, None), ("M2", "Ship", 100_000_000, 5, None)]
    data = _store(spark, tmp_path, merchandise_item=items, covid_deaths=[], covid_vaccinations=[])
    assert [r["row_key"] for r in checks.number_limit_violations(spark, data).collect()] == ["M2"]
    table = spark.createDataFrame(items, declared_schema("merchandise_item"))
    assert expand_hierarchy(table.where("unit_price < 100000000")).first()["unit_price_decimal"] == Decimal("999999.99")
    with pytest.raises(Exception, match="does not fit"):
        expand_hierarchy(table).collect()


def test_written_tables_and_logs_are_found_again(spark):
    name = f"counted_{uuid.uuid4().hex}"  # the shared folder may outlive the session
    for value in (1, 2):
        write_version(spark.range(value), name)
    assert read_latest(spark, name).count() == 2
    runs = [append_run(spark.range(value), name).count() for value in (1, 2)]
    assert runs == [1, 2] and read_log(spark, name).count() == 3


@pytest.mark.parametrize("stock,entered,left", [(10, True, 5), (4, False, 4)])
def test_correcting_an_order_line(spark, tmp_path, stock, entered, left):
    data = _store(
        spark, tmp_path, customer_order=[("D1", "C1")],
        customer_order_line_item=[("D1", "M1", 3), ("D1", "M1", 3), ("D1", "M2", 1)],
        merchandise_item=[("M1", "Cup", 250, 1, None), ("M2", "Pot", 999, 7, None)])
    lines = sorted(tuple(r) for r in orders.order_line_correction(spark, data, "D1", "M1", stock, 5).collect())
    assert lines == [("D1", "M1", 5, left)] * entered + [("D1", "M2", 1, 7)]
    assert {r[0]: r[3] for r in read_latest(spark, "merchandise_item").collect()} == {"M1": left, "M2": 7}
