"""Laws of the jobs, checked on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators.admission import admit
from tablewright.operators.cleaning import fill_from_group, find_duplicates, remove_duplicates
from tablewright.operators.ordered import running_max

SETTINGS = settings(max_examples=8, deadline=None)

maybe_text = st.one_of(st.none(), st.sampled_from(["A", "B", "a ", ""]))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["p", "q", "r"])), maybe_text),
                min_size=1, max_size=30))
def test_fill_keeps_rows_and_is_idempotent(spark, rows):
    df = spark.createDataFrame([(i, p, a) for i, (p, a) in enumerate(rows)], "id long, parcel string, addr string")
    once = fill_from_group(df, "parcel", "id", "addr")
    got = {r.id: r.addr for r in once.collect()}
    assert len(got) == len(rows)
    assert {r.id: r.addr for r in fill_from_group(once, "parcel", "id", "addr").collect()} == got
    for i, (p, a) in enumerate(rows):
        donors = [(j, b) for j, (pp, b) in enumerate(rows) if pp == p and p is not None and b is not None]
        want = a if a is not None else (min(donors)[1] if donors else None)
        assert got[i] == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 90), st.one_of(st.none(), st.floats(0, 50))),
                min_size=1, max_size=40))
def test_running_peak_never_falls(spark, rows):
    base = dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(loc, base + dt.timedelta(days=d), v) for loc, d, v in rows],
                               "location string, date timestamp_ntz, v double")
    out = running_max(df, ["location"], "date", "v", "peak").collect()
    for loc in {"x", "y"}:
        series = sorted((r.date, r.peak) for r in out if r.location == loc)
        known = [p for _, p in series if p is not None]
        assert known == sorted(known)
        for date, peak in series:
            values = [v for lo, d, v in rows if lo == loc and base + dt.timedelta(days=d) <= date and v is not None]
            assert peak == (max(values) if values else None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.sampled_from([1.0, 2.0, None])),
                min_size=1, max_size=30))
def test_kept_and_repeated_rows_partition_the_input(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id long, k string, v double")
    kept = {r.id for r in remove_duplicates(df, ["k", "v"], "id").collect()}
    repeated = {r.id for r in find_duplicates(df, ["k", "v"], "id").collect()}
    assert kept.isdisjoint(repeated) and kept | repeated == set(range(len(rows)))
    assert len(kept) == len({(k, v) for k, v in rows})


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-4, 15)), min_size=1, max_size=40),
       st.integers(0, 40), st.integers(0, 40))
def test_opening_minus_accepted_is_closing(spark, reqs, stock_a, stock_b):
    req = spark.createDataFrame([(i, m, "d", q) for i, (m, q) in enumerate(reqs)],
                                "insert_seq bigint, merchandise_item_id string, customer_order_id string, quantity int")
    items = spark.createDataFrame([("a", stock_a), ("b", stock_b)], "merchandise_item_id string, qoh int")
    decided = admit(req, items)
    summary = decided.groupBy("merchandise_item_id").agg(
        F.sum(F.when(F.col("accepted"), F.col("quantity"))).alias("taken"),
        F.max_by("qoh_after", "insert_seq").alias("closing")).collect()
    opening = {"a": stock_a, "b": stock_b}
    for r in summary:
        assert r.closing == opening[r.merchandise_item_id] - (r.taken or 0)
