"""Streaming commerce jobs: credit decisions, stock levels, order admission and rename audits.

Each job has a ``start_*`` function that wires a streaming DataFrame of arriving rows to its sink
for a given ``StreamRun`` (so a stopped job can be restarted on the same run), a ``*_result``
function that reads the job's final answer from the sink, and a function of ``(spark, data_dir)``
that streams a stored table through the job from its first file to its last.

Rules that depend on earlier rows keep one small state per key: a running sum per item, the remaining
stock per item, the last name per customer. Rows are taken by their sequence number, so the order in
which files arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.operators.admission import admit
from tablewright.plans.commerce import check_credit
from tablewright.plans.orders import rename_log
from tablewright.sources.tables import read_table
from tablewright.streaming.in_order import InOrder, read_in_order, start_in_order
from tablewright.streaming.runner import (
    BATCH,
    StreamRun,
    append_to_files,
    latest_per_key,
    read_appended,
    read_changes,
    run_job,
    start_batches,
    table_stream,
    write_changes,
)

ITEM, ORDER, CUSTOMER = "merchandise_item_id", "customer_order_id", "customer_id"


# --- credit decisions: stateless, stream-static join ------------------------------------------

def start_credit_check(requests: DataFrame, accounts: DataFrame, run: StreamRun,
                       available_now: bool = True) -> StreamingQuery:
    """Append one decision per arriving credit request, judged against the static accounts."""
    return append_to_files(check_credit(requests, accounts), run, available_now)


def credit_check_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    return read_appended(spark, run, StructType.fromDDL(
        "request_id bigint, customer_id string, request_amount int, approved boolean"))


def stream_credit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit requests decided as they arrive; the sink holds one row per request row."""
    accounts = read_table(spark, data_dir, "customer_account")
    stream = table_stream(spark, data_dir, "credit_request")
    run = run_job(spark, "credit_check", lambda r: start_credit_check(stream, accounts, r))
    return credit_check_result(spark, run)


# --- stock levels: built-in streaming aggregation per item ------------------------------------

def start_decrease_inventory(requests: DataFrame, items: DataFrame, run: StreamRun,
                             available_now: bool = True) -> StreamingQuery:
    """Keep, per known item, the running sum of requested quantities in the state store, and log
    the stock of every item a batch changed.

    Quantities are summed with a partial aggregate in each batch, so a hot item's rows are combined
    before they reach its state.
    """
    known = requests.select(ITEM, "quantity").join(items.select(ITEM, "qoh"), ITEM)
    state = known.groupBy(ITEM).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("taken"),
        F.max(F.col("quantity").isNull()).alias("unknown_quantity"),
        F.max("qoh").alias("opening"),
    )
    stock = F.when(F.col("unknown_quantity"), F.lit(None)).otherwise(F.col("opening") - F.col("taken"))
    return write_changes(state.select(ITEM, stock.cast("int").alias("qoh")), run, "update", available_now)


def decrease_inventory_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    changes = read_changes(spark, run, f"{ITEM} string, qoh int")
    return latest_per_key(changes, [ITEM], ["qoh"])


# The streamed stock equals the batch result restricted to known items that some request names.
STREAM_DECREASE_INVENTORY_SQL = """
SELECT i.merchandise_item_id,
       CAST(CASE WHEN count(*) > count(r.quantity) THEN NULL ELSE i.qoh - sum(r.quantity) END AS INTEGER) AS qoh
FROM merchandise_item i JOIN line_item_insert r USING (merchandise_item_id)
GROUP BY i.merchandise_item_id, i.qoh
"""


def stream_decrease_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of every requested known item after all requests, kept current as they arrive."""
    items = read_table(spark, data_dir, "merchandise_item")
    stream = table_stream(spark, data_dir, "line_item_insert")
    run = run_job(spark, "decrease_inventory", lambda r: start_decrease_inventory(stream, items, r))
    return decrease_inventory_result(spark, run)


# --- order admission: ordered state per item ---------------------------------------------------

def _admit_lines(requests: DataFrame, items: DataFrame) -> DataFrame:
    decided = admit(requests.withColumn(ORDER, F.lit(None).cast("string")), items)
    return decided.select("insert_seq", ITEM, "quantity", "accepted", "reason", "qoh_after")


ADMISSION = InOrder(
    key=ITEM, sequence="insert_seq", state="qoh", after="qoh_after",
    given={"insert_seq": "insert_seq", ITEM: ITEM, "quantity": "quantity"},
    decisions=f"insert_seq bigint, {ITEM} string, quantity int, accepted boolean, reason string, qoh_after int",
    decide=_admit_lines)


def start_order_admission(requests: DataFrame, items: DataFrame, run: StreamRun,
                          available_now: bool = True) -> StreamingQuery:
    """Admit arriving requests per item against the stock left by earlier accepted ones."""
    return start_in_order(requests, items.select(ITEM, "qoh"), ADMISSION, run, available_now)


def order_admission_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    return read_in_order(spark, run, ADMISSION)


def stream_order_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line admission run over the stream of requested lines."""
    items = read_table(spark, data_dir, "merchandise_item")
    stream = table_stream(spark, data_dir, "line_item_insert")
    run = run_job(spark, "order_admission", lambda r: start_order_admission(stream, items, r))
    return order_admission_result(spark, run)


# --- rename audit: last name per customer ------------------------------------------------------

NAME_AUDIT = InOrder(
    key=CUSTOMER, sequence="update_seq", state="customer_name", after="new_name",
    given={"update_seq": "update_seq", CUSTOMER: CUSTOMER, "customer_name": "new_name"},
    decisions=f"update_seq bigint, {CUSTOMER} string, old_name string, new_name string",
    decide=lambda updates, names: rename_log(names, updates))


def start_name_change_audit(updates: DataFrame, accounts: DataFrame, run: StreamRun,
                            available_now: bool = True) -> StreamingQuery:
    """Write an audit row per arriving rename of a known customer."""
    names = accounts.select(CUSTOMER, "customer_name")
    known = updates.join(names.select(CUSTOMER), CUSTOMER, "left_semi")
    return start_in_order(known, names, NAME_AUDIT, run, available_now)


def name_change_audit_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    return read_in_order(spark, run, NAME_AUDIT)


def stream_name_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rename audit run over the stream of renames."""
    accounts = read_table(spark, data_dir, "customer_account")
    stream = table_stream(spark, data_dir, "customer_name_update")
    run = run_job(spark, "name_change_audit", lambda r: start_name_change_audit(stream, accounts, r))
    return name_change_audit_result(spark, run)


# --- rename upsert: last name per customer, kept by the state store ----------------------------

def start_customer_update_merge(updates: DataFrame, accounts: DataFrame, run: StreamRun,
                                available_now: bool = True) -> StreamingQuery:
    """Keep, per known customer, the name of its highest-sequence rename; log changed customers."""
    known = updates.select("update_seq", CUSTOMER, "customer_name").join(accounts.select(CUSTOMER), CUSTOMER)
    last = known.groupBy(CUSTOMER).agg(F.max_by("customer_name", F.col("update_seq")).alias("customer_name"))
    return write_changes(last, run, "update", available_now)


def customer_update_merge_result(spark: SparkSession, run: StreamRun, accounts: DataFrame) -> DataFrame:
    """The customer table with every streamed rename applied; customers without one keep theirs."""
    changes = read_changes(spark, run, f"{CUSTOMER} string, customer_name string")
    latest = latest_per_key(changes, [CUSTOMER], ["customer_name"]).select(
        CUSTOMER, F.col("customer_name").alias("__renamed"), F.lit(True).alias("__has"))
    merged = accounts.join(latest, CUSTOMER, "left")
    name = F.when(F.col("__has").isNotNull(), F.col("__renamed")).otherwise(F.col("customer_name"))
    return merged.select(CUSTOMER, name.alias("customer_name"), "credit_limit")


def stream_customer_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rename upsert kept current as renames arrive."""
    accounts = read_table(spark, data_dir, "customer_account")
    stream = table_stream(spark, data_dir, "customer_name_update")
    run = run_job(spark, "customer_update_merge", lambda r: start_customer_update_merge(stream, accounts, r))
    return customer_update_merge_result(spark, run, accounts)


# --- demand per item and day: partial sums per batch -------------------------------------------

DEMAND_KEYS = [ITEM, "request_date"]


def start_daily_item_demand(requests: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Log, for every batch of requests, their number and quantity per item and day of the request.

    Sums can be added up in any order, so the stream keeps no state and late requests need no waiting
    time. A retried batch overwrites only its own folder.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(ITEM, F.to_date("requested_at").alias("request_date")).agg(
            F.count(F.lit(1)).alias("request_count"), F.sum("quantity").alias("requested_quantity"))
        sums.write.mode("overwrite").parquet(f"{run.sink}/{BATCH}={batch_id}")

    return start_batches(requests.select(ITEM, "requested_at", "quantity"), run, write_batch, "append", available_now)


def daily_item_demand_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The demand per item and day over all batches so far."""
    sums = read_changes(spark, run, f"{ITEM} string, request_date date, request_count bigint, requested_quantity bigint")
    return sums.groupBy(*DEMAND_KEYS).agg(*[F.sum(c).alias(c) for c in ("request_count", "requested_quantity")])


def stream_daily_item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's requested quantity per day, late requests counted on the day they were made."""
    stream = table_stream(spark, data_dir, "line_item_insert")
    run = run_job(spark, "daily_item_demand", lambda r: start_daily_item_demand(stream, r))
    return daily_item_demand_result(spark, run)


STREAM_DAILY_ITEM_DEMAND_SQL = """
SELECT merchandise_item_id, CAST(requested_at AS DATE) AS request_date, count(*) AS request_count,
       CAST(sum(quantity) AS BIGINT) AS requested_quantity
FROM line_item_insert GROUP BY ALL
"""
