"""Table-change operators, sources and column functions on rows built here."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tablewright.functions.text import VACANCY_CODES, length_label, recode
from tablewright.operators import tables as t
from tablewright.operators.integrity import (
    cascade_delete,
    column_limit_violations,
    foreign_key_violations,
    primary_key_violations,
)
from tablewright.operators.ordered import number_within_groups, previous_in_sequence, running_max
from tablewright.sources.tables import create_table, csv_scan, declared_schema, write_text_files


def test_update_and_delete_leave_rows_with_null_conditions(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "k string, v int")
    cond = F.col("v") > 1
    updated = {r.k: r.v for r in t.update_where(df, cond, {"v": F.lit(0)}).collect()}
    assert updated == {"a": 1, "b": None, "c": 0}
    assert sorted(r.k for r in t.delete_where(df, cond).collect()) == ["a", "b"]


def test_insert_matches_names_and_rejects_unknown_columns(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    new = spark.createDataFrame([("b",)], "k string")
    assert sorted(tuple(r) for r in t.insert_rows(df, new).collect()) == [("a", 1), ("b", None)]
    with pytest.raises(ValueError):
        t.insert_rows(df, spark.createDataFrame([("b", 1)], "k string, w int"))
    with pytest.raises(ValueError):
        t.drop_columns(df, ["w"])
    assert t.drop_columns(df, ["v"]).columns == ["k"]


def test_key_checks(spark):
    lines = spark.createDataFrame([("o1", "m1"), ("o1", "m1"), ("o2", None), ("o3", "m1")],
                                  "o string, m string")
    got = sorted((r.o, r.m, r.row_count, r.reason) for r in primary_key_violations(lines, ["o", "m"]).collect())
    assert got == [("o1", "m1", 2, "duplicate key"), ("o2", None, 1, "null key")]
    parents = spark.createDataFrame([("o1",), ("o2",)], "o string")
    assert [r.o for r in foreign_key_violations(lines, parents, ["o"]).collect()] == ["o3"]
    kept_parents, kept_lines = cascade_delete(parents, lines, F.col("o") == "o1", ["o"])
    assert [r.o for r in kept_parents.collect()] == ["o2"]
    assert sorted(r.o for r in kept_lines.collect()) == ["o2", "o3"]


def test_length_limits_count_characters(spark):
    # Made-up names for the test, one with non-ASCII letters.
    df = spark.createDataFrame([("c1", "Zoë Ünal"), ("c2", "x" * 51), ("c3", None)], "id string, name string")
    got = [(r.row_key, r.value_length) for r in column_limit_violations(df, "t", "id", {"name": 8}).collect()]
    assert got == [("c2", 51)]
    assert [r[0] for r in df.select(length_label(F.col("name"))).collect()] == ["8chars", "51chars", None]


def test_recode_is_exact_unless_a_collation_is_given(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("Yes",), ("y",), (None,)], "v string")
    exact = [r[0] for r in df.select(recode(F.col("v"), VACANCY_CODES)).collect()]
    assert exact == ["Yes", "No", "Yes", "y", None]
    folded = [r[0] for r in df.select(recode(F.col("v"), VACANCY_CODES, "UTF8_LCASE")).collect()]
    assert folded == ["Yes", "No", "Yes", "Yes", None]


def test_csv_scan_reads_declared_types(spark, tmp_path):
    # Made-up catalogue rows in the semicolon format; the empty parent field reads as NULL.
    path = tmp_path / "items.csv"
    path.write_text('merchandise_item_id;description;unit_price;qoh;bundle_id\n'
                    '"M1";"Tea, green";1250;10;\n"M2";"Cup";399;3;"M1"\n')
    rows = csv_scan(spark, str(path), "merchandise_item").collect()
    assert [tuple(r) for r in rows] == [("M1", "Tea, green", 1250, 10, None), ("M2", "Cup", 399, 3, "M1")]


def test_text_files_change_no_value(spark, tmp_path):
    # Texts made up to hold everything that separates fields and rows.
    texts = ["", None, " a ", 'say "x"', '"', '""', "a;b", "back\\slash\\", 'end\\"', "two\nlines", "\r\n", "tab\t", "Zoë", "#", "null", "'"]
    rows = [(f"M{i}", text, i if i % 3 else None, -i, texts[-1 - i]) for i, text in enumerate(texts)] * 2
    table = spark.createDataFrame(rows, declared_schema("merchandise_item")).repartition(3)
    write_text_files(table, f"{tmp_path}/items")
    found = csv_scan(spark, f"{tmp_path}/items", "merchandise_item")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))
    lines = "".join(file.read_text() for file in (tmp_path / "items").glob("*.txt"))
    assert '"M1";;1;-1;"null"\n' in lines and '"M0";"";;0;"\'"\n' in lines
    (tmp_path / "bad.csv").write_text('"customer_order_id";"customer_id"\n"D1";"C1";"more"\n')
    with pytest.raises(Exception):
        csv_scan(spark, f"{tmp_path}/bad.csv", "customer_order").collect()
    (tmp_path / "typed.csv").write_text('"customer_order_id";"merchandise_item_id";"quantity"\n"D1";"M1";many\n')
    with pytest.raises(Exception):
        csv_scan(spark, f"{tmp_path}/typed.csv", "customer_order_line_item").collect()


def test_a_named_table_has_declared_types(spark):
    name = f"default.orders_{uuid.uuid4().hex}"
    orders = spark.createDataFrame([("C1", "D1", 5)], "customer_id string, customer_order_id string, more int")
    assert [tuple(r) for r in create_table(orders, "customer_order", name).collect()] == [("D1", "C1")]
    with pytest.raises(Exception, match="exist"):
        create_table(orders, "customer_order", name)
    assert create_table(orders.limit(0), "customer_order", name, replace=True).count() == 0


def test_bucketed_scans_equal_plain_windows(spark):
    from pyspark.sql import Window

    rows = [(g, i, None if i % 4 == 0 else float(i % 7)) for g in ("a", "b", None) for i in range(0, 300, 3)]
    df = spark.createDataFrame(rows, "g string, i long, v double")
    w = Window.partitionBy("g").orderBy("i")
    plain = df.withColumns({"rn": F.row_number().over(w), "prev": F.lag("v").over(w),
                            "peak": F.max("v").over(w)})
    numbered = number_within_groups(df, ["g"], "i", "rn", bucket=F.expr("i div 16"))
    lagged = previous_in_sequence(df, ["g"], "i", F.col("v"), "prev", bucket=F.expr("i div 16"))
    peaked = running_max(df, ["g"], "i", "v", "peak", bucket=F.expr("i div 16"))
    want = {(r.g, r.i): (r.rn, r.prev, r.peak) for r in plain.collect()}
    got_rn = {(r.g, r.i): r.rn for r in numbered.collect()}
    got_prev = {(r.g, r.i): (r.prev, r.prev_exists) for r in lagged.collect()}
    got_peak = {(r.g, r.i): r.peak for r in peaked.collect()}
    for key, (rn, prev, peak) in want.items():
        assert got_rn[key] == rn
        assert got_prev[key] == (prev, rn > 1)
        assert got_peak[key] == peak
