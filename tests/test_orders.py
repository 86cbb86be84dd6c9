from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oracle import assert_same, duck_rows, scale_dir
from tablewright.operators.admission import StockSteps, admit, with_order_key_rules
from tablewright.plans import orders as o
from tablewright.sources.versions import read_current, write_version

CASES = [
    (o.admit_order_lines, o.ADMIT_ORDER_LINES_SQL),
    (o.item_admission_summary, o.ITEM_ADMISSION_SUMMARY_SQL),
    (o.order_entry, o.ORDER_ENTRY_SQL),
    (o.order_line_correction, o.ORDER_LINE_CORRECTION_SQL),
    (o.name_change_audit, o.NAME_CHANGE_AUDIT_SQL),
    (o.name_change_audit_changed_only, o.NAME_CHANGE_AUDIT_CHANGED_ONLY_SQL),
    (o.customer_update_merge, o.CUSTOMER_UPDATE_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    data = scale_dir(scale)
    assert_same(job(spark, data), data, sql)


REQ = "insert_seq bigint, merchandise_item_id string, customer_order_id string, quantity int"
ITEMS = "merchandise_item_id string, qoh int"


def test_later_smaller_request_may_pass(spark):
    req = spark.createDataFrame([(i, "m", "d", q) for i, q in enumerate([6, 7, 4, 1])], REQ)
    items = spark.createDataFrame([("m", 10)], ITEMS)
    rows = sorted(admit(req, items).collect(), key=lambda r: r.insert_seq)
    assert [r.accepted for r in rows] == [True, False, True, False]
    assert [r.qoh_after for r in rows] == [4, 4, 0, 0]
    assert rows[1].reason == "Insufficient inventory"


def test_unknown_item_and_null_quantity_are_accepted(spark):
    req = spark.createDataFrame([(1, "x", "d", 5), (2, "m", "d", None), (3, "m", "d", 99)], REQ)
    items = spark.createDataFrame([("m", 10)], ITEMS)
    rows = {r.insert_seq: r for r in admit(req, items).collect()}
    assert rows[1].accepted and rows[1].qoh_after is None
    assert rows[2].accepted and rows[2].qoh_after is None
    assert rows[3].accepted and rows[3].qoh_after is None


def _brute_force(opening, quantities):
    stock, out = opening, []
    for q in quantities:
        if stock is not None and q is not None and stock < q:
            out.append((False, stock))
        else:
            stock = None if stock is None or q is None else stock - q
            out.append((True, stock))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 12))),
                min_size=1, max_size=40),
       st.one_of(st.none(), st.integers(-3, 30)))
def test_admission_equals_sequential_replay(spark, reqs, opening):
    req = spark.createDataFrame([(i, m, "d", q) for i, (m, q) in enumerate(reqs)], REQ)
    items = spark.createDataFrame([("a", opening), ("b", 7)], ITEMS)
    got = {r.insert_seq: (r.accepted, r.qoh_after) for r in admit(req, items).collect()}
    stock = {"a": opening, "b": 7, "c": None}
    for m in stock:
        seqs = [i for i, (mm, _) in enumerate(reqs) if mm == m]
        want = _brute_force(stock[m], [reqs[i][1] for i in seqs])
        assert [got[i] for i in seqs] == want


def test_order_entry_conserves_stock(spark):
    data = scale_dir("odd")
    decided = o.order_entry(spark, data)
    _, rows = duck_rows(data, "SELECT count(*) FROM line_item_insert")
    assert decided.count() == rows[0][0]


def test_strict_entry_fails_before_publishing(spark):
    req = spark.createDataFrame([(1, "m", "d1", 6), (2, "m", "d1", 7), (3, "m", "zz", 1)], REQ)
    items = spark.createDataFrame([("m", "M", 100, 10, None)],
                                  "merchandise_item_id string, description string, unit_price int, qoh int, bundle_id string")
    orders_t = spark.createDataFrame([("d1", "c1")], "customer_order_id string, customer_id string")
    lines = spark.createDataFrame([], "customer_order_id string, merchandise_item_id string, quantity int")
    decided = {r.insert_seq: (r.accepted, r.reason, r.qoh_after)
               for r in o.enter_orders(req, orders_t, lines, items).collect()}
    assert decided == {1: (True, None, 4), 2: (False, "Duplicate key", 4), 3: (False, "Unknown order", 4)}
    with pytest.raises(o.RejectedRequests):
        o.enter_orders(req, orders_t, lines, items, strict=True)


def _small_shop(spark):
    """Three requests for an item with a stock of 10, one of them too many; all made up for the tests."""
    requests = spark.createDataFrame([(1, "m", "d1", 6), (2, "m", "d2", 7), (3, "m", "d3", 1)], REQ)
    items = spark.createDataFrame([("m", "M", 100, 10, None)],
                                  "merchandise_item_id string, description string, unit_price int, qoh int, bundle_id string")
    orders = spark.createDataFrame([("d1", "c"), ("d2", "c"), ("d3", "c")], "customer_order_id string, customer_id string")
    lines = spark.createDataFrame([("d9", "m", 1)], "customer_order_id string, merchandise_item_id string, quantity int")
    return requests, orders, lines, items


def test_later_jobs_find_the_entered_lines_and_stock(spark):
    requests, orders, lines, items = _small_shop(spark)
    write_version(lines, "customer_order_line_item")
    write_version(items, "merchandise_item")
    o.enter_orders(requests, orders, lines, items)
    new_lines, new_items = read_current(spark, "customer_order_line_item", "merchandise_item")
    assert sorted(r.customer_order_id for r in new_lines.collect()) == ["d1", "d3", "d9"]
    assert [r.qoh for r in new_items.collect()] == [3]


def test_an_entry_that_stops_half_way_changes_no_table(spark, monkeypatch):
    requests, orders, lines, items = _small_shop(spark)
    write_version(lines, "customer_order_line_item")
    write_version(items, "merchandise_item")

    def fail(*_):
        raise OSError("stopped after the lines were written")

    monkeypatch.setattr(o, "lower_stock", fail)
    with pytest.raises(OSError):
        o.enter_orders(requests, orders, lines, items)
    old_lines, old_items = read_current(spark, "customer_order_line_item", "merchandise_item")
    assert [r.customer_order_id for r in old_lines.collect()] == ["d9"]
    assert [r.qoh for r in old_items.collect()] == [10]
    with pytest.raises(LookupError, match="no_such_table"):
        read_current(spark, "merchandise_item", "no_such_table")


@pytest.mark.parametrize("most_steps", [2, 1 << 13])
def test_an_item_split_over_tasks_is_decided_alike(spark, monkeypatch, most_steps):
    import random

    from tablewright.operators import admission

    monkeypatch.setattr(admission, "MOST_STEPS", most_steps)
    rng = random.Random(most_steps)
    rows = [(seq, rng.choice("aaab"), f"d{rng.randint(0, 400)}", rng.choice([1, 2, 3, 5, 8, 40, -6, 0])) for seq in range(3000)]
    rows += [(3000, "a", "d999", None), (3001, "a", "d1", 5), (3002, "b", "d7", 2)]
    req = spark.createDataFrame(rows, REQ)
    items = spark.createDataFrame([("a", 300), ("b", -2)], ITEMS)
    orders = spark.createDataFrame([(f"d{i}",) for i in range(390)], "customer_order_id string")
    lines = spark.createDataFrame([("d3", "a")], "customer_order_id string, merchandise_item_id string")
    for requests in (req, with_order_key_rules(req, orders, lines)):
        split = admit(requests, items, split_requests=10, run_width=128)
        assert sorted(split.collect()) == sorted(admit(requests, items).collect())


@given(st.lists(st.integers(-5, 12), max_size=12), st.integers(-9, 60))
def test_stock_steps_equal_a_replay(quantities, stock):
    steps = StockSteps(60)
    for quantity in quantities:
        steps.request(quantity)
    taken = steps.taken[steps.starts.searchsorted(stock, "right") - 1]
    left = _brute_force(stock, quantities)[-1][1] if quantities else stock
    assert stock - taken == left
