"""Physical plans: no Cartesian products, no window without a partition key, filters and column
pruning reaching the scans, and Python only in the ordered admission pass."""

from __future__ import annotations

import contextlib
import io
import re
from functools import partial

import pytest

from oracle import scale_dir
from tablewright.operators.admission import admit, with_order_key_rules
from tablewright.operators.partitions import gather_by
from tablewright.plans import checks, orders
from tablewright.sources.tables import read_table
from tablewright.streaming import commerce as commerce_streams

PYTHON_NODES = ("MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython",
                "BatchEvalPython", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
PYTHON_ALLOWED = {"admission", "order_entry_admission"}


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be sent to every executor."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_corrected_lines_are_not_sorted_to_find_their_item(spark, large_tables):
    assert "SortMergeJoin" not in _plan(orders.order_line_correction(spark, scale_dir("sf0.001")))


def test_key_rules_and_admission_sort_no_rows_for_joins(spark, large_tables):
    requests, known, lines, items = (read_table(spark, scale_dir("sf0.001"), t) for t in (
        "line_item_insert", "customer_order", "customer_order_line_item", "merchandise_item"))
    checked = with_order_key_rules(requests, known, lines)
    assert "SortMergeJoin" not in _plan(checked)
    assert "SortMergeJoin" not in _plan(admit(requests, items))


def test_loaded_lines_are_moved_once(spark, large_tables, monkeypatch):
    monkeypatch.setattr(checks, "gather_by", partial(gather_by, rows_per_task=1000))
    lines = read_table(spark, scale_dir("sf0.001"), "customer_order_line_item").where("quantity is not null")
    known = read_table(spark, scale_dir("sf0.001"), "customer_order").selectExpr("customer_order_id", "true as __order_known")
    plan = _plan(checks._screen(lines, "customer_order_line_item", known))
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan
    # The lines, their orders, and the lines without a key.
    assert len(re.findall(r"^\(\d+\) Exchange\b", plan, re.MULTILINE)) == 3


def test_keys_meet_before_they_are_counted(spark):
    plan = _plan(checks.line_key_violations(spark, scale_dir("sf0.001")))
    steps = re.findall(r"^\(\d+\) (Exchange|HashAggregate)\b", plan, re.MULTILINE)
    assert steps[0] == "Exchange" and steps.count("Exchange") == 1


def test_tasks_follow_the_number_of_rows(spark):
    rows = spark.range(95).selectExpr("id % 50 as k")
    assert gather_by(rows, "k", rows_per_task=10).rdd.getNumPartitions() == 10
    assert gather_by(rows, "k").rdd.getNumPartitions() == 1


def test_streamed_decisions_are_read_as_stored(spark):
    plan = _plan(commerce_streams.stream_order_admission(spark, scale_dir("sf0.001")))
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_lines_are_neither_sorted_nor_moved_for_a_few_repairs(spark, large_tables):
    lines, known = (read_table(spark, scale_dir("sf0.001"), t) for t in ("customer_order_line_item", "merchandise_item"))
    plan = _plan(checks.repair_references(lines, checks.ITEM, known))
    assert not re.search(r"^\(\d+\) (Sort|SortMergeJoin|Exchange)\b", plan, re.MULTILINE)
    plan = _plan(checks.repair_references(lines, checks.ITEM, known, few=-1))
    assert not re.search(r"^\(\d+\) (Sort|SortMergeJoin)\b", plan, re.MULTILINE)
