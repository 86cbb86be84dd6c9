from __future__ import annotations

import pytest

from oracle import assert_same, duck_rows, scale_dir
from tablewright.operators import hierarchy
from tablewright.plans import bundles as b
from tablewright.plans import checks as k
from tablewright.sources.tables import read_table

CASES = [
    (k.line_key_violations, k.LINE_KEY_VIOLATIONS_SQL),
    (k.orphan_order_lines, k.ORPHAN_ORDER_LINES_SQL),
    (k.column_limit_violations, k.COLUMN_LIMIT_VIOLATIONS_SQL),
    (k.dangling_bundle_parents, k.DANGLING_BUNDLE_PARENTS_SQL),
    (k.purge_orders_without_customer, k.PURGE_ORDERS_WITHOUT_CUSTOMER_SQL),
    (b.bundle_roots, b.BUNDLE_ROOTS_SQL),
    (b.bundle_component_value, b.BUNDLE_COMPONENT_VALUE_SQL),
    (b.bundle_cycle_check, b.BUNDLE_CYCLE_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    data = scale_dir(scale)
    assert_same(job(spark, data), data, sql)


ITEMS = "merchandise_item_id string, description string, unit_price int, qoh int, bundle_id string"


def test_chain_expands_to_six_rows_and_three_from_roots(spark):
    items = spark.createDataFrame([("a", "A", 100, 1, None), ("b", "B", 200, 1, "a"), ("c", "C", None, 1, "b")], ITEMS)
    full = hierarchy.expand_hierarchy(items).collect()
    assert len(full) == 6
    assert sorted((r.merchandise_item_id, r.depth) for r in full) == [
        ("a", 1), ("b", 1), ("b", 2), ("c", 1), ("c", 2), ("c", 3)]
    roots = hierarchy.expand_hierarchy(items, roots_only=True).collect()
    assert [(r.merchandise_item_id, r.description, r.alpha_sort) for r in roots] == [
        ("a", "A", "A"), ("b", " |__ B", "A B"), ("c", " |__  |__ C", "A B C")]
    totals = {r.merchandise_item_id: (r.component_count, str(r.subtree_price))
              for r in hierarchy.subtree_totals(items).collect()}
    assert totals == {"a": (3, "3.0000"), "b": (2, "2.0000"), "c": (1, "0.0000")}


def test_every_path_down_the_hierarchy_is_listed(spark):
    data = scale_dir("odd")
    items = {r.merchandise_item_id: r for r in read_table(spark, data, "merchandise_item").collect()}
    listed = {(r.merchandise_item_id, r.depth, r.description, r.alpha_sort) for r in b.merchandise_hierarchy(spark, data).collect()}
    expected = set()
    for name, item in items.items():
        line = [item]  # the item and what lies above it
        while True:
            labels = [above.description for above in reversed(line)]
            depth = len(line)
            indented = None if item.description is None else (" |__ " * (depth - 1) + item.description)[:500]
            path = labels[0] and labels[0][:700]
            for label in labels[1:]:
                path = None if path is None or label is None else f"{path} {label}"[:700]
            expected.add((name, depth, indented, path))
            if line[-1].bundle_id not in items:
                break
            line.append(items[line[-1].bundle_id])
    assert listed == expected


def test_cycles_are_found_and_fail_the_walks(spark):
    items = spark.createDataFrame(
        [("a", "A", 1, 1, None), ("x", "X", 1, 1, "y"), ("y", "Y", 1, 1, "x"), ("z", "Z", 1, 1, "x"),
         ("s", "S", 1, 1, "s")], ITEMS)
    assert sorted(r.merchandise_item_id for r in hierarchy.cycle_members(items).collect()) == ["s", "x", "y"]
    with pytest.raises(hierarchy.HierarchyCycleError):
        hierarchy.bundle_roots(items)
    with pytest.raises(hierarchy.HierarchyCycleError):
        hierarchy.expand_hierarchy(items, max_depth=5)


def test_commerce_load_accounts_for_every_row(spark):
    data = scale_dir("odd")
    rows = {r.table_name: r for r in k.commerce_load(spark, data).collect()}
    assert set(rows) == set(k.TABLE_KEYS)
    for t, r in rows.items():
        _, distinct = duck_rows(data, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})")
        assert r.rows_loaded + r.rows_quarantined == distinct[0][0]
        _, n = duck_rows(data, f"SELECT count(*) FROM {t}")
        assert r.rows_read == n[0][0] == r.rows_loaded + r.rows_quarantined + r.rows_copied
