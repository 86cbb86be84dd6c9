"""Streaming jobs equal their batch counterparts, across micro-batches and a restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from oracle import normalized, scale_dir
from tablewright.plans import  housing, orders
from tablewright.sources.tables import read_table
from tablewright.streaming import commerce as sc
from tablewright.streaming import epidemic as se
from tablewright.streaming import housing as sh
from tablewright.streaming import in_order
from tablewright.streaming.runner import new_run, read_stream, run_to_end


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def _split(table_path, folder, parts, order=None, seed=None):
    """Write the table as ``parts`` files, in ``order`` or shuffled by ``seed``."""
    t = pq.read_table(table_path)
    if order:
        t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    elif seed is not None:
        import random
        idx = list(range(t.num_rows))
        random.Random(seed).shuffle(idx)
        t = t.take(idx)
    size = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        path = folder / f"part-{i:04d}.parquet"
        files.append((path, t.slice(i * size, size)))
    return files


def _stream_in_two_runs(spark, tmp_path, table, start, order=None, seed=None):
    """Feed half the files, stop, feed the rest, restart on the same checkpoint."""
    src = tmp_path / "src"
    src.mkdir()
    data = scale_dir("odd")
    files = _split(f"{data}/{table}.parquet", src, 6, order, seed)
    schema = read_table(spark, data, table).schema
    run = new_run(spark, f"test_{table}")
    for chunk in (files[:3], files[3:]):
        for path, part in chunk:
            pq.write_table(part, path)
            os.utime(path, (1_700_000_000, 1_700_000_000))  # files of equal age are read in any order
        stream = read_stream(spark, str(src), schema, max_files_per_trigger=1)
        run_to_end(start(stream, run))
    return run


def test_daily_demand_stream(spark, tmp_path):
    run = _stream_in_two_runs(spark, tmp_path, "line_item_insert", sc.start_daily_item_demand, seed=3)
    assert _rows(sc.daily_item_demand_result(spark, run)) == _rows(sc.stream_daily_item_demand(spark, scale_dir("odd")))


@pytest.mark.parametrize("shuffled", [None, 5])
def test_order_admission_stream(spark, tmp_path, shuffled):
    data = scale_dir("odd")
    items = read_table(spark, data, "merchandise_item")
    run = _stream_in_two_runs(spark, tmp_path, "line_item_insert", lambda s, r: sc.start_order_admission(s, items, r),
                              order=None if shuffled else "insert_seq", seed=shuffled)
    assert _rows(sc.order_admission_result(spark, run)) == _rows(orders.admit_order_lines(spark, data))


@pytest.mark.parametrize("shuffled", [None, 5])
def test_name_change_audit_stream(spark, tmp_path, monkeypatch, shuffled):
    monkeypatch.setattr(in_order, "FULL_STATE_EVERY", 2)
    data = scale_dir("odd")
    accounts = read_table(spark, data, "customer_account")
    run = _stream_in_two_runs(spark, tmp_path, "customer_name_update", lambda s, r: sc.start_name_change_audit(s, accounts, r),
                              order=None if shuffled else "update_seq", seed=shuffled)
    assert _rows(sc.name_change_audit_result(spark, run)) == _rows(orders.name_change_audit(spark, data))


def test_housing_dedup_stream_in_any_order(spark, tmp_path):
    data = scale_dir("odd")
    run = _stream_in_two_runs(spark, tmp_path, "housing_sales", sh.start_housing_dedup, seed=3)
    batch = housing.remove_duplicate_sales(spark, data).select(
        "unique_id", "parcel_id", "property_address", "sale_date", "sale_price", "legal_reference",
        "sold_as_vacant")
    assert _rows(sh.housing_dedup_result(spark, run)) == _rows(batch)


def test_housing_clean_stream_in_one_batch_equals_batch_cleaning(spark):
    data = scale_dir("sf0.001")
    streamed = sh.stream_housing_clean(spark, data)
    batch = housing.housing_clean(spark, data)
    assert streamed.columns == batch.columns
    assert _rows(streamed) == _rows(batch)


@pytest.mark.parametrize("job,batch_job", [
    (sc.stream_order_admission, orders.admit_order_lines),
    (sc.stream_name_change_audit, orders.name_change_audit),
])
def test_whole_table_streams_equal_batch(spark, job, batch_job):
    data = scale_dir("sf0.001")
    assert _rows(job(spark, data)) == _rows(batch_job(spark, data))


@pytest.mark.parametrize("job,sql", [
    (sc.stream_decrease_inventory, sc.STREAM_DECREASE_INVENTORY_SQL),
    (sh.stream_housing_dedup, sh.STREAM_HOUSING_DEDUP_SQL),
])
def test_change_log_streams_match_reference_sql(spark, job, sql):
    from oracle import assert_same

    data = scale_dir("odd")
    assert_same(job(spark, data), data, sql)


def test_customer_update_merge_stream(spark, tmp_path):
    data = scale_dir("odd")
    accounts = read_table(spark, data, "customer_account")
    run = _stream_in_two_runs(spark, tmp_path, "customer_name_update",
                              lambda s, r: sc.start_customer_update_merge(s, accounts, r), seed=11)
    assert _rows(sc.customer_update_merge_result(spark, run, accounts)) == \
        _rows(orders.customer_update_merge(spark, data))


def test_housing_clean_stream_fills_from_late_donors(spark, tmp_path):
    import datetime as dt

    import pandas as pd
    import pyarrow as pa

    # Made-up sales of two parcels; p1's donor arrives in the second batch.
    cols = ["unique_id", "parcel_id", "land_use", "property_address", "sale_date", "sale_price",
            "legal_reference", "sold_as_vacant", "owner_name", "owner_address", "acreage", "tax_district",
            "land_value", "building_value", "total_value", "year_built", "bedrooms", "full_bath", "half_bath"]
    def sale(uid, parcel, address):
        return [uid, parcel, "SINGLE FAMILY", address, dt.datetime(2020, 1, uid, 15), 100.0, f"L{uid}", "Y",
                "OWNER", "1 ELM ST, TOWN, TN", 0.5, "GENERAL", 1.0, 2.0, 3.0, 1990, 3, 2, 0]
    stored = f"{scale_dir('odd')}/housing_sales.parquet"
    arrow_schema = pq.read_schema(stored)
    schema = read_table(spark, scale_dir("odd"), "housing_sales").schema
    src = tmp_path / "src"
    src.mkdir()
    run = new_run(spark, "test_housing_clean")
    batches = [[sale(5, "p1", None), sale(6, "p2", "9 OAK AVE, CITY"), sale(7, "p2", None)],
               [sale(3, "p1", "1 MAIN ST, CITY"), sale(8, "p1", None)]]
    for i, rows in enumerate(batches):
        table = pa.Table.from_pandas(pd.DataFrame(rows, columns=cols), schema=arrow_schema, preserve_index=False)
        pq.write_table(table, src / f"batch-{i}.parquet")
        run_to_end(sh.start_housing_clean(read_stream(spark, str(src), schema), run))
    got = {r.unique_id: r.property_split_address for r in sh.housing_clean_result(spark, run, schema).collect()}
    assert got == {5: "1 MAIN ST", 6: "9 OAK AVE", 7: "9 OAK AVE", 3: "1 MAIN ST", 8: "1 MAIN ST"}


STREAMS = {
    "credit_request": (sc.stream_credit_check,),
    "line_item_insert": (sc.stream_decrease_inventory, sc.stream_order_admission),
    "customer_name_update": (sc.stream_name_change_audit, sc.stream_customer_update_merge),
    "covid_deaths": (se.stream_global_numbers,),
    "housing_sales": (sh.stream_housing_dedup, sh.stream_housing_clean),
}


@pytest.mark.parametrize("table", STREAMS)
def test_streams_read_tables_stored_as_folders(spark, tmp_path, table):
    data = scale_dir("sf0.001")
    for name in (table, "customer_account", "merchandise_item"):
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        for path, part in _split(f"{data}/{name}.parquet", folder, 3):
            pq.write_table(part, path)
    for job in STREAMS[table]:
        assert _rows(job(spark, str(tmp_path))) == _rows(job(spark, data))


def test_streams_without_any_rows_give_empty_results(spark, tmp_path):
    source = tmp_path / "src"
    source.mkdir()
    stream = read_stream(spark, str(source), read_table(spark, scale_dir("odd"), "line_item_insert").schema)
    items = read_table(spark, scale_dir("odd"), "merchandise_item")
    for start, result in ((sc.start_order_admission, sc.order_admission_result),
                          (sc.start_decrease_inventory, sc.decrease_inventory_result)):
        run = new_run(spark, "test_empty")
        run_to_end(start(stream, items, run))
        assert result(spark, run).count() == 0
