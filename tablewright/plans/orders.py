"""Order entry, stock admission, rename audits and customer merges.

These jobs apply the rules a database runs as triggers on every inserted or updated row: a line is
admitted only while stock lasts and lowers the stock when admitted; every rename is logged with the
name before and after. Here each rule runs over a whole table of requests at once, in the order the
requests arrived, and every changed table is written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.admission import admit, with_order_key_rules
from tablewright.operators.ordered import integral_bucket, previous_in_sequence
from tablewright.operators.tables import delete_where, insert_rows, update_where
from tablewright.plans.commerce import lower_stock
from tablewright.sources.tables import read_table
from tablewright.sources.versions import append_run, commit, materialize, write_and_read, write_table, write_together

ITEM, ORDER, CUSTOMER = "merchandise_item_id", "customer_order_id", "customer_id"
BEFORE_ANY_UPDATE = -(2 ** 63)


def admit_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested lines replayed against stock in arrival order, one decision per request."""
    requests = read_table(spark, data_dir, "line_item_insert")
    items = read_table(spark, data_dir, "merchandise_item")
    return admit(requests, items).select(
        "insert_seq", ITEM, "quantity", "accepted", "reason", "qoh_after")


_REPLAY_SQL = """
WITH RECURSIVE r AS (
  SELECT l.insert_seq, l.merchandise_item_id, l.quantity, i.qoh AS opening,
         row_number() OVER (PARTITION BY l.merchandise_item_id ORDER BY l.insert_seq) AS k
  FROM line_item_insert l LEFT JOIN merchandise_item i USING (merchandise_item_id)),
s(merchandise_item_id, k, insert_seq, quantity, accepted, stock) AS (
  SELECT merchandise_item_id, k, insert_seq, quantity, NOT coalesce(opening < quantity, false),
         CASE WHEN coalesce(opening < quantity, false) THEN opening ELSE opening - quantity END
  FROM r WHERE k = 1
  UNION ALL
  SELECT r.merchandise_item_id, r.k, r.insert_seq, r.quantity, NOT coalesce(s.stock < r.quantity, false),
         CASE WHEN coalesce(s.stock < r.quantity, false) THEN s.stock ELSE s.stock - r.quantity END
  FROM s JOIN r ON r.merchandise_item_id = s.merchandise_item_id AND r.k = s.k + 1)
SELECT insert_seq, merchandise_item_id, quantity, accepted,
       CASE WHEN NOT accepted THEN 'Insufficient inventory' END AS reason, CAST(stock AS INTEGER) AS qoh_after
FROM s
"""
ADMIT_ORDER_LINES_SQL = _REPLAY_SQL


def item_admission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested item: requests, accepted and rejected counts, and the stock left after all."""
    decided = admit_order_lines(spark, data_dir)
    return decided.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted_count"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected_count"),
        F.max_by("qoh_after", F.col("insert_seq")).alias("closing_qoh"),
    )


ITEM_ADMISSION_SUMMARY_SQL = f"""
WITH d AS ({_REPLAY_SQL})
SELECT merchandise_item_id, count(*) AS requests, count(*) FILTER (WHERE accepted) AS accepted_count,
       count(*) FILTER (WHERE NOT accepted) AS rejected_count, arg_max_null(qoh_after, insert_seq) AS closing_qoh
FROM d GROUP BY merchandise_item_id
"""


class RejectedRequests(ValueError):
    """Raised by a strict order entry when any request would be rejected."""


def enter_orders(requests: DataFrame, orders: DataFrame, lines: DataFrame, items: DataFrame,
                 strict: bool = False) -> DataFrame:
    """Admit requested lines under the key rules and stock; publish the decisions and new tables.

    Requests are stored with the key rules decided, since admission reads them several times.

    Each request is its own insert: a rejected one does not stop the others. With ``strict`` the
    whole entry fails, before anything is published, if any request is rejected, as one
    multi-row statement would. Decisions are written first; the new line table (stored lines plus
    accepted requests) and the new item table (stock lowered by accepted quantities) are both
    derived from the written decisions and become current together with them, so they cannot
    disagree, and a failure on the way leaves the earlier tables current. Returns one row per request: insert_seq, accepted, reason, qoh_after.
    """
    spark = requests.sparkSession
    checked = materialize(with_order_key_rules(requests, orders, lines), "checked-requests")
    written = write_table(admit(checked, items), "order_entry_decisions")
    decisions = spark.read.parquet(written)
    if strict:
        first = decisions.where(~F.col("accepted")).orderBy("insert_seq").select("insert_seq", "reason").first()
        if first is not None:
            raise RejectedRequests(f"request {first.insert_seq} rejected: {first.reason}")
    accepted = decisions.where(F.col("accepted")).select(ORDER, ITEM, "quantity")
    commit(spark, {
        "order_entry_decisions": written,
        "customer_order_line_item": write_table(lines.unionByName(accepted), "customer_order_line_item"),
        "merchandise_item": write_table(lower_stock(items, accepted), "merchandise_item"),
    })
    return decisions.select("insert_seq", "accepted", "reason", "qoh_after")


def restock_needs(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Per item, the quantity that admission rejected and the restock that would have admitted all.

    All requests are admitted if the stock covers the highest running total of their quantities, up to
    the item's first NULL quantity, after which its stock is unknown and nothing is rejected. Running
    totals are taken within stretches of the sequence and joined by the sums of earlier stretches, so
    an item with many requests is not totalled in one task.
    """
    rejected = admit(requests, items).where(~F.col("accepted")).groupBy(ITEM).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("rejected_quantity"))
    unknown = requests.where("quantity is null").groupBy(ITEM).agg(F.min("insert_seq").alias("until"))
    counted = requests.join(unknown, ITEM, "left").where("until is null or insert_seq < until").withColumn(
        "stretch", integral_bucket("insert_seq"))
    total = F.sum(F.col("quantity").cast("bigint")).over(Window.partitionBy(ITEM, "stretch").orderBy("insert_seq"))
    stretches = counted.withColumn("total", total).groupBy(ITEM, "stretch").agg(
        F.max("total").alias("peak"), F.sum(F.col("quantity").cast("bigint")).alias("sum"))
    before = Window.partitionBy(ITEM).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    peaks = stretches.select(ITEM, (F.col("peak") + F.coalesce(F.sum("sum").over(before), F.lit(0))).alias("peak"))
    highest = peaks.groupBy(ITEM).agg(F.max("peak").alias("peak"))
    return items.select(ITEM, "qoh").join(highest, ITEM, "left").join(rejected, ITEM, "left").select(
        ITEM, F.coalesce("rejected_quantity", F.lit(0)).cast("bigint").alias("rejected_quantity"),
        F.greatest(F.coalesce(F.col("peak") - F.col("qoh"), F.lit(0)), F.lit(0)).cast("bigint").alias("restock_needed"))


def item_restock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What admission rejected of every item, and the smallest restock that would have prevented it."""
    return restock_needs(read_table(spark, data_dir, "line_item_insert"), read_table(spark, data_dir, "merchandise_item"))


def order_line_correction(spark: SparkSession, data_dir: str, order: str = "D000000003", item: str = "M000000007",
                          stock: int = 10, quantity: int = 5) -> DataFrame:
    """Correct one order line: restock its item, delete the line, and enter it again if stock allows.

    Every step writes new versions of the tables it changes, and the next step reads what it wrote.
    Returns all stored lines with the final stock of their items. Lines are looked up in a hash table of
    the items, so an item with a large share of the lines is not sorted in one task.
    """
    is_item, is_order = F.col(ITEM) == item, F.col(ORDER) == order
    items = write_and_read(update_where(read_table(spark, data_dir, "merchandise_item"), is_item, {"qoh": F.lit(stock)}),
                           "merchandise_item")
    lines = write_and_read(delete_where(read_table(spark, data_dir, "customer_order_line_item"), is_order & is_item),
                           "customer_order_line_item")

    short = items.where(is_item & (F.col("qoh") < quantity))
    known_order = read_table(spark, data_dir, "customer_order").where(is_order).select(ORDER).limit(1)
    entered = known_order.select(ORDER, F.lit(item).alias(ITEM), F.lit(quantity).alias("quantity")).join(
        short.select(ITEM), ITEM, "left_anti").select(lines.columns)
    taken = entered.select(F.col(ITEM), F.col("quantity").alias("taken"))
    final = write_together({
        "customer_order_line_item": insert_rows(lines, entered),
        "merchandise_item": items.join(taken, ITEM, "left").withColumn(
            "qoh", F.col("qoh") - F.coalesce("taken", F.lit(0))).select(items.columns)})
    return final["customer_order_line_item"].join(
        final["merchandise_item"].select(ITEM, "qoh").hint("shuffle_hash"), ITEM, "left").select(ORDER, ITEM, "quantity", "qoh")


ORDER_LINE_CORRECTION_SQL = """
WITH entered AS (SELECT customer_order_id, 'M000000007' AS merchandise_item_id, 5 AS quantity
                 FROM customer_order WHERE customer_order_id = 'D000000003'),
lines AS (SELECT * FROM customer_order_line_item
          WHERE NOT (customer_order_id = 'D000000003' AND merchandise_item_id = 'M000000007')
          UNION ALL SELECT * FROM entered),
items AS (SELECT merchandise_item_id, CASE WHEN merchandise_item_id <> 'M000000007' THEN qoh
                 ELSE CAST(10 - 5 * (SELECT count(*) FROM entered) AS INTEGER) END AS qoh FROM merchandise_item)
SELECT l.customer_order_id, l.merchandise_item_id, l.quantity, i.qoh FROM lines l LEFT JOIN items i USING (merchandise_item_id)
"""


def order_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested lines admitted under key rules and stock, appended, and stock lowered."""
    return enter_orders(read_table(spark, data_dir, "line_item_insert"),
                        read_table(spark, data_dir, "customer_order"),
                        read_table(spark, data_dir, "customer_order_line_item"),
                        read_table(spark, data_dir, "merchandise_item"))


_ENTRY_REASON = (
    "coalesce(r.blocked, CASE WHEN list_contains(s.taken, r.customer_order_id) THEN 'Duplicate key' END, "
    "CASE WHEN s.stock < r.quantity THEN 'Insufficient inventory' END)"
)
ORDER_ENTRY_SQL = f"""
WITH RECURSIVE r AS (
  SELECT l.insert_seq, l.customer_order_id, l.merchandise_item_id, l.quantity, i.qoh AS opening,
         CASE WHEN NOT EXISTS (SELECT 1 FROM customer_order o WHERE o.customer_order_id = l.customer_order_id)
                   THEN 'Unknown order'
              WHEN EXISTS (SELECT 1 FROM customer_order_line_item t WHERE t.customer_order_id = l.customer_order_id
                           AND t.merchandise_item_id = l.merchandise_item_id) THEN 'Duplicate key' END AS blocked,
         row_number() OVER (PARTITION BY l.merchandise_item_id ORDER BY l.insert_seq) AS k
  FROM line_item_insert l LEFT JOIN merchandise_item i USING (merchandise_item_id)),
s(merchandise_item_id, k, insert_seq, reason, stock, taken) AS (
  SELECT merchandise_item_id, k, insert_seq,
         coalesce(blocked, CASE WHEN opening < quantity THEN 'Insufficient inventory' END),
         CASE WHEN coalesce(blocked, CASE WHEN opening < quantity THEN 'x' END) IS NULL
              THEN opening - quantity ELSE opening END,
         CASE WHEN coalesce(blocked, CASE WHEN opening < quantity THEN 'x' END) IS NULL
              THEN [customer_order_id] ELSE CAST([] AS VARCHAR[]) END
  FROM r WHERE k = 1
  UNION ALL
  SELECT r.merchandise_item_id, r.k, r.insert_seq, {_ENTRY_REASON},
         CASE WHEN {_ENTRY_REASON} IS NULL THEN s.stock - r.quantity ELSE s.stock END,
         CASE WHEN {_ENTRY_REASON} IS NULL THEN list_append(s.taken, r.customer_order_id) ELSE s.taken END
  FROM s JOIN r ON r.merchandise_item_id = s.merchandise_item_id AND r.k = s.k + 1)
SELECT insert_seq, reason IS NULL AS accepted, reason, CAST(stock AS INTEGER) AS qoh_after FROM s
"""


def _account_names(accounts: DataFrame) -> DataFrame:
    return accounts.select(CUSTOMER, F.lit(BEFORE_ANY_UPDATE).cast("bigint").alias("update_seq"),
                           "customer_name", F.lit(False).alias("__is_update"))


def rename_log(accounts: DataFrame, updates: DataFrame, changed_only: bool = False) -> DataFrame:
    """One audit row per update of a known customer, with the name before and after it.

    With ``changed_only`` a row is kept only where the name changes, comparing exactly with NULL
    equal to NULL.

    The account's stored name stands before the customer's first update, so the name before each
    update is simply the previous row's name in sequence order. The predecessor is found with a
    bucketed scan, so a customer with a large share of the updates is not sorted in one task.
    """
    known = updates.join(accounts.select(CUSTOMER), CUSTOMER, "left_semi").select(
        CUSTOMER, "update_seq", "customer_name", F.lit(True).alias("__is_update"))
    history = _account_names(accounts).unionByName(known)
    with_prev = previous_in_sequence(history, [CUSTOMER], "update_seq", F.col("customer_name"), "old_name")
    log = with_prev.where(F.col("__is_update")).select(
        "update_seq", CUSTOMER, "old_name", F.col("customer_name").alias("new_name"))
    return log.where(~F.col("old_name").eqNullSafe(F.col("new_name"))) if changed_only else log


def name_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows for every rename of a known customer, appended to the name change log.

    The log keeps the rows of every run; this returns the rows of the present one.
    """
    accounts = read_table(spark, data_dir, "customer_account")
    updates = read_table(spark, data_dir, "customer_name_update")
    return append_run(rename_log(accounts, updates), "name_change_log")


NAME_CHANGE_AUDIT_SQL = """
SELECT u.update_seq, u.customer_id,
       CASE WHEN lag(u.update_seq) OVER w IS NULL THEN a.customer_name ELSE lag(u.customer_name) OVER w END AS old_name,
       u.customer_name AS new_name
FROM customer_name_update u JOIN customer_account a USING (customer_id)
WINDOW w AS (PARTITION BY u.customer_id ORDER BY u.update_seq)
"""


def name_change_audit_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows only where the name actually changes (NULL equals NULL, differs from text)."""
    accounts = read_table(spark, data_dir, "customer_account")
    updates = read_table(spark, data_dir, "customer_name_update")
    return rename_log(accounts, updates, changed_only=True)


NAME_CHANGE_AUDIT_CHANGED_ONLY_SQL = f"""
SELECT * FROM ({NAME_CHANGE_AUDIT_SQL}) WHERE old_name IS DISTINCT FROM new_name
"""


def merge_renames(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers with the name of their last update, even a NULL one; others unchanged.

    The last update per customer is a partial aggregate, so repeated renames of one customer are
    reduced before the shuffle. Updates naming no customer insert nothing. Idempotent.
    """
    last = updates.groupBy(CUSTOMER).agg(F.max_by("customer_name", F.col("update_seq")).alias("__name"),
                                         F.lit(True).alias("__updated"))
    merged = accounts.join(last, CUSTOMER, "left")
    name = F.when(F.col("__updated").isNotNull(), F.col("__name")).otherwise(F.col("customer_name"))
    return merged.select(CUSTOMER, name.alias("customer_name"), "credit_limit")


def customer_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after applying every rename as an upsert; written as a new version."""
    accounts = read_table(spark, data_dir, "customer_account")
    updates = read_table(spark, data_dir, "customer_name_update")
    return write_and_read(merge_renames(accounts, updates), "customer_account")


CUSTOMER_UPDATE_MERGE_SQL = """
SELECT a.customer_id, CASE WHEN l.customer_id IS NULL THEN a.customer_name ELSE l.name END AS customer_name,
       a.credit_limit
FROM customer_account a
LEFT JOIN (SELECT customer_id, arg_max_null(customer_name, update_seq) AS name FROM customer_name_update GROUP BY 1) l
       USING (customer_id)
"""


def start_name_history(accounts: DataFrame) -> DataFrame:
    """The history before any rename: every customer holds its stored name."""
    return accounts.select(CUSTOMER, "customer_name", F.lit(None).cast("bigint").alias("from_seq"),
                           F.lit(None).cast("bigint").alias("to_seq"),
                           F.lit(None).cast("timestamp_ntz").alias("changed_at"))


def extend_name_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The history with further renames, all later than those it already holds.

    A rename to a different name ends the customer's current period and starts the next; one to the
    same name changes nothing. Ended periods are taken over as they are.
    """
    current = history.where(F.col("to_seq").isNull()).drop("to_seq")
    renames = updates.join(current.select(CUSTOMER), CUSTOMER, "left_semi").select(
        CUSTOMER, "customer_name", F.col("update_seq").alias("from_seq"), F.col("updated_at").alias("changed_at"))
    events = current.unionByName(renames).withColumn(
        "__at", F.coalesce("from_seq", F.lit(BEFORE_ANY_UPDATE).cast("bigint")))
    named = previous_in_sequence(events, [CUSTOMER], "__at", F.col("customer_name"), "__old")
    periods = named.where(~(F.col("__old_exists") & F.col("__old").eqNullSafe(F.col("customer_name"))))
    # The complement turns the order round, so the row before is the period that follows.
    ended = previous_in_sequence(periods.withColumn("__back", F.bitwise_not("__at")), [CUSTOMER], "__back",
                                 F.col("from_seq"), "to_seq")
    return history.where(F.col("to_seq").isNotNull()).unionByName(ended.select(*history.columns))


def customer_name_history(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Every name each customer has held, and from which rename to which.

    Renames are applied in ``runs`` stretches of the sequence, each extending the stored history that
    the last one left, as a job does that runs once for every delivery of renames.
    """
    updates = read_table(spark, data_dir, "customer_name_update")
    history = write_and_read(start_name_history(read_table(spark, data_dir, "customer_account")),
                             "customer_name_history")
    first, last = updates.agg(F.min("update_seq"), F.max("update_seq")).first()
    if first is None:
        return history
    width = (last - first) // runs + 1
    for start in range(first, last + 1, width):
        delivered = updates.where(F.col("update_seq").between(start, start + width - 1))
        history = write_and_read(extend_name_history(history, delivered), "customer_name_history")
    return history


CUSTOMER_NAME_HISTORY_SQL = """
WITH e AS (
  SELECT customer_id, customer_name, NULL AS seq, NULL AS changed_at FROM customer_account
  UNION ALL
  SELECT customer_id, customer_name, update_seq, updated_at FROM customer_name_update SEMI JOIN customer_account
         USING (customer_id)),
p AS (
  SELECT * FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR customer_name IS DISTINCT FROM lag(customer_name) OVER w)
SELECT customer_id, customer_name, seq AS from_seq,
       lead(seq) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST) AS to_seq, changed_at
FROM p
"""
