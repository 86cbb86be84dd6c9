"""Jobs on weekly rates, gaps, resales, approvals, name history, bundle demand and id repairs."""

from __future__ import annotations

import datetime as dt

import pytest
from tablewright.operators import hierarchy
from tablewright.plans import checks, orders


def test_demand_passes_down_all_levels(spark):
    items = spark.createDataFrame([("A", "", 2), ("B", "A", 3), ("C", "B", 0), ("D", "gone", 4)],
                                  "merchandise_item_id string, bundle_id string, n bigint")
    above = {r.merchandise_item_id: r.above for r in hierarchy.totals_above(items, "n").collect()}
    assert above == {"A": 0, "B": 2, "C": 5, "D": 0}


def test_name_history_does_not_depend_on_the_runs(spark):
    accounts = spark.createDataFrame([("c1", "Ann"), ("c2", None)], "customer_id string, customer_name string")
    at = dt.datetime(2024, 1, 1)
    renames = [(1, "c1", "Ann"), (2, "c1", "Bo"), (3, "c1", "Bo"), (4, "c2", None), (5, "c1", None), (6, "c1", "Ann"),
               (7, "nobody", "X")]
    updates = spark.createDataFrame([(*r, at) for r in renames],
                                    "update_seq bigint, customer_id string, customer_name string, updated_at timestamp_ntz")
    want = {("c1", "Ann", None, 2), ("c1", "Bo", 2, 5), ("c1", None, 5, 6), ("c1", "Ann", 6, None),
            ("c2", None, None, None)}
    for cut in (0, 2, 3, 5, 7):
        history = orders.start_name_history(accounts)
        for part in (updates.where(f"update_seq <= {cut}"), updates.where(f"update_seq > {cut}")):
            history = orders.extend_name_history(history, part)
        got = [(r.customer_id, r.customer_name, r.from_seq, r.to_seq) for r in history.collect()]
        assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("few", [0, checks.FEW_REPAIRS])
def test_only_ids_with_one_lookalike_are_repaired(spark, few):
    known = spark.createDataFrame([("M1",), ("M2",), ("m2",), (None,)], "id string")
    rows = spark.createDataFrame([("m1 ", 1), ("M2 ", 2), (" M1", 3), (None, 4), ("M1", 5), ("M1", 5)], "id string, n int")
    mended = checks.repair_references(rows, "id", known, few).collect()
    assert sorted((r.n, r.id) for r in mended) == [(1, "M1"), (2, "M2 "), (3, " M1"), (4, None), (5, "M1"), (5, "M1")]
