"""Commerce integrity jobs: key and reference checks, text limits, cascading deletes and loading.

The declared model: a customer (``customer_account``) has orders (``customer_order``), an order has
lines (``customer_order_line_item``, keyed by order and item, with a cascading reference to the
order), a line names an item (``merchandise_item``), and an item may belong to a bundle item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.integrity import (
    cascade_delete,
    column_limit_violations as limit_violations,
    first_violation,
    foreign_key_violations,
    primary_key_violations,
)
from tablewright.operators.partitions import gather_by
from tablewright.sources.tables import csv_scan, read_declared, read_table
from tablewright.sources.versions import commit, materialize_counted, write_and_read, write_table, write_together

ITEM = "merchandise_item_id"
ORDER = "customer_order_id"
CUSTOMER = "customer_id"
LINE_KEY = [ORDER, ITEM]
# Pairs of a misspelt id and its repair that every task may hold: a few megabytes.
FEW_REPAIRS = 100_000

# Declared character limits of the text columns.
TEXT_LIMITS = {
    "customer_account": {"customer_id": 10, "customer_name": 50},
    "customer_order": {"customer_order_id": 10, "customer_id": 10},
    "customer_order_line_item": {"customer_order_id": 10, "merchandise_item_id": 10},
    "merchandise_item": {"merchandise_item_id": 10, "description": 50, "bundle_id": 10},
}
TABLE_KEYS = {
    "customer_account": ["customer_id"],
    "customer_order": ["customer_order_id"],
    "customer_order_line_item": LINE_KEY,
    "merchandise_item": ["merchandise_item_id"],
}


def line_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, item) pairs stored more than once, and lines with a NULL key part."""
    lines = read_table(spark, data_dir, "customer_order_line_item")
    return primary_key_violations(lines, LINE_KEY)


LINE_KEY_VIOLATIONS_SQL = """
SELECT customer_order_id, merchandise_item_id, count(*) AS row_count,
       CASE WHEN customer_order_id IS NULL OR merchandise_item_id IS NULL THEN 'null key'
            ELSE 'duplicate key' END AS reason
FROM customer_order_line_item GROUP BY 1, 2
HAVING count(*) > 1 OR customer_order_id IS NULL OR merchandise_item_id IS NULL
"""


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines whose order does not exist, as often as they occur."""
    lines = read_table(spark, data_dir, "customer_order_line_item")
    orders = read_table(spark, data_dir, "customer_order")
    return foreign_key_violations(lines, orders, [ORDER])


ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM customer_order_line_item l
WHERE customer_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_order o WHERE o.customer_order_id = l.customer_order_id)
"""


def column_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and item values longer than their declared columns allow."""
    accounts = read_table(spark, data_dir, "customer_account")
    items = read_table(spark, data_dir, "merchandise_item")
    return limit_violations(accounts, "customer_account", CUSTOMER, TEXT_LIMITS["customer_account"]) \
        .unionByName(limit_violations(items, "merchandise_item", ITEM, TEXT_LIMITS["merchandise_item"]))


COLUMN_LIMIT_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'customer_account' AS table_name, customer_id AS row_key, 'customer_id' AS column_name,
         length(customer_id) AS n, 10 AS lim FROM customer_account
  UNION ALL SELECT 'customer_account', customer_id, 'customer_name', length(customer_name), 50 FROM customer_account
  UNION ALL SELECT 'merchandise_item', merchandise_item_id, 'merchandise_item_id', length(merchandise_item_id), 10
            FROM merchandise_item
  UNION ALL SELECT 'merchandise_item', merchandise_item_id, 'description', length(description), 50 FROM merchandise_item
  UNION ALL SELECT 'merchandise_item', merchandise_item_id, 'bundle_id', length(bundle_id), 10 FROM merchandise_item)
SELECT table_name, row_key, column_name, CAST(n AS INTEGER) AS value_length, 'too long' AS reason
FROM v WHERE n > lim
"""


def number_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers too large for their declared decimal type: item prices and staged epidemic counts."""
    items = read_table(spark, data_dir, "merchandise_item").select(
        F.lit("merchandise_item").alias("table_name"), F.col("merchandise_item_id").alias("row_key"),
        F.lit(None).cast("timestamp_ntz").alias("date"), F.lit("unit_price").alias("column_name"),
        F.col("unit_price").cast("double").alias("value")).where(F.abs("value") >= 1e8)
    found = items
    for table, column in (("covid_deaths", "population"), ("covid_vaccinations", "people_fully_vaccinated")):
        reports = read_table(spark, data_dir, table).select(
            F.lit(table).alias("table_name"), F.col("location").alias("row_key"), "date",
            F.lit(column).alias("column_name"), F.col(column).cast("double").alias("value"))
        found = found.unionByName(reports.where((F.abs("value") >= 1e18) | F.isnan("value")).distinct())
    return found.withColumn("reason", F.lit("too large"))


NUMBER_LIMIT_VIOLATIONS_SQL = """
SELECT 'merchandise_item' AS table_name, merchandise_item_id AS row_key, CAST(NULL AS TIMESTAMP) AS date,
       'unit_price' AS column_name, CAST(unit_price AS DOUBLE) AS value, 'too large' AS reason
FROM merchandise_item WHERE unit_price NOT BETWEEN -99999999 AND 99999999
UNION ALL
SELECT DISTINCT 'covid_deaths', location, date, 'population', population, 'too large'
FROM covid_deaths WHERE NOT (population > -1e18 AND population < 1e18)
UNION ALL
SELECT DISTINCT 'covid_vaccinations', location, date, 'people_fully_vaccinated', people_fully_vaccinated, 'too large'
FROM covid_vaccinations WHERE NOT (people_fully_vaccinated > -1e18 AND people_fully_vaccinated < 1e18)
"""


def dangling_bundle_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose bundle parent is set but names no existing item (case and spaces count)."""
    items = read_table(spark, data_dir, "merchandise_item")
    named = items.where(F.col("bundle_id") != F.lit("")).select(ITEM, "bundle_id")
    return foreign_key_violations(named, items, ["bundle_id"], [ITEM])


DANGLING_BUNDLE_PARENTS_SQL = """
SELECT merchandise_item_id, bundle_id FROM merchandise_item c
WHERE bundle_id IS NOT NULL AND bundle_id <> ''
  AND NOT EXISTS (SELECT 1 FROM merchandise_item p WHERE p.merchandise_item_id = c.bundle_id)
"""


def purge_orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders with no known customer and, by cascade, their lines; return surviving lines.

    Lines whose order never existed stay. Surviving orders and lines are written together as one
    version, and the lines are read back from it.
    """
    orders = read_table(spark, data_dir, "customer_order")
    lines = read_table(spark, data_dir, "customer_order_line_item")
    accounts = read_table(spark, data_dir, "customer_account").select(
        F.col(CUSTOMER).alias("__known"), F.lit(True).alias("__is_known"))
    # Orders without a customer are deleted without meeting the accounts, so NULL keys do not all
    # land in one partition of the join.
    named = orders.where(F.col(CUSTOMER).isNotNull()).join(
        accounts, orders[CUSTOMER] == accounts["__known"], "left").select(*orders.columns, "__is_known")
    unnamed = orders.where(F.col(CUSTOMER).isNull()).select(*orders.columns, F.lit(None).cast("boolean").alias("__is_known"))
    flagged = named.unionByName(unnamed)
    kept_orders, kept_lines = cascade_delete(flagged, lines, F.col("__is_known").isNull(), [ORDER])
    kept = write_together({
        "customer_order": kept_orders.select(*orders.columns),
        "customer_order_line_item": kept_lines,
    })
    return kept["customer_order_line_item"]


PURGE_ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT l.* FROM customer_order_line_item l
WHERE NOT EXISTS (
  SELECT 1 FROM customer_order o WHERE o.customer_order_id = l.customer_order_id
    AND (o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_account a WHERE a.customer_id = o.customer_id)))
"""


def _screen(df: DataFrame, table: str, known_orders: DataFrame | None = None) -> DataFrame:
    """The table without exact copies, each row with how often it occurred (``copies``) and the
    first rule it breaks (or NULL).

    Rows meet by the first column of their key, in as many tasks as they need. There copies are counted,
    the different rows of a key are told apart, and lines find their order, all without moving the
    rows again. Rows with a NULL key are quarantined anyway; they are counted on their own, so that they
    do not meet in one task.
    """
    keys = TABLE_KEYS[table]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    copies = F.count(F.lit(1)).alias("copies")
    unkeyed = df.where(null_key).groupBy(*df.columns).agg(copies).withColumn("reason", F.lit("null key"))

    rows = gather_by(df.where(~null_key), keys[0]).groupBy(*df.columns).agg(copies)
    rows = rows.withColumn("__variants", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    rules = [(F.col("__variants") > 1, "duplicate key")]
    rules += [(F.char_length(F.col(c)) > n, f"too long: {c}") for c, n in TEXT_LIMITS[table].items()]
    if known_orders is not None:
        rows = rows.join(known_orders.hint("shuffle_hash"), ORDER, "left")
        rules.append((F.col("__order_known").isNull(), "unknown order"))
    return rows.withColumn("reason", first_violation(rules)).select(*df.columns, "copies", "reason").unionByName(unkeyed)


def commerce_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw commerce tables against their declared schemas.

    Exact copies of a row are kept once. A row with a NULL or repeated key, text over its declared
    limit, or (for a line) an order that was not loaded goes to the table's quarantine with the
    first reason it fails; the other rows form the typed table. Each table is screened in one pass
    and written once, split by status into ``<table>/status=loaded`` and ``status=quarantined``;
    lines are screened against the orders as written. All four tables become current together.
    The result counts, per table, the rows read, loaded, quarantined and left out as further copies
    of a row: the last three add up to the first. Stored rows tell how often they occurred (``copies``).
    """
    raw = {t: read_declared(spark, data_dir, t) for t in TABLE_KEYS}
    status = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
    written: dict[str, str] = {}
    for t in ("customer_account", "customer_order", "merchandise_item", "customer_order_line_item"):
        known = None
        if t == "customer_order_line_item":
            known = spark.read.parquet(f"{written['customer_order']}/status=loaded").select(
                ORDER, F.lit(True).alias("__order_known"))
        screened = _screen(raw[t], t, known).withColumn("status", status)
        written[t] = write_table(screened, f"commerce_load/{t}", partition_by="status")
    commit(spark, {f"commerce_load/{t}": path for t, path in written.items()})
    counts = None
    for t in TABLE_KEYS:
        stored = spark.read.parquet(written[t])
        part = stored.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
            F.count(F.when(F.col("status") == "loaded", F.lit(1))).alias("rows_loaded"),
            F.count(F.when(F.col("status") == "quarantined", F.lit(1))).alias("rows_quarantined"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("rows_copied"),
        ).select(F.lit(t).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined", "rows_copied")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def load_text_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the four commerce tables from text files in ``<folder>/<table>`` into typed tables.

    Rows and values stay as they are, copies included; a field that does not fit its declared type
    fails the load, and then no table changes. Returns the loaded tables, which become current together.
    """
    return write_together({table: csv_scan(spark, f"{folder}/{table}", table) for table in TABLE_KEYS})


def _loosely(name: Column) -> Column:
    """An id without trailing spaces and with the letters A-Z in lower case."""
    return F.translate(F.rtrim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def repair_references(rows: DataFrame, column: str, known: DataFrame, few: int = FEW_REPAIRS) -> DataFrame:
    """``rows`` with ids of ``column`` that differ from a known one only in case or trailing spaces mended.

    An id that is known, or that resembles none or several known ids, stays. Only the distinct unknown
    ids are compared, and the repairs found are stored. Up to ``few`` of them are sent to every task, so
    the rows stay where they are; more are dealt out by id with the rows. The rows are never sorted.
    """
    ids = known.select(F.col(column).alias("__known")).where(F.col("__known").isNotNull())
    unknown = rows.select(F.col(column).alias("__wrong")).where(F.col("__wrong").isNotNull()).distinct().join(
        ids, F.col("__wrong") == F.col("__known"), "left_anti")
    alike = unknown.hint("shuffle_hash").join(ids, _loosely(F.col("__wrong")) == _loosely(F.col("__known")))
    repairs, found = materialize_counted(
        alike.groupBy("__wrong").agg(F.min("__known").alias("__right"), F.max("__known").alias("__other"))
        .where(F.col("__right") == F.col("__other")).select("__wrong", "__right"), "id-repairs")
    repairs = repairs.hint("broadcast" if found <= few else "shuffle_hash")
    mended = rows.join(repairs, F.col(column) == F.col("__wrong"), "left")
    return mended.withColumn(column, F.coalesce("__right", column)).select(*rows.columns)


def repair_order_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order lines with misspelt order and item ids mended; written as a new table version."""
    lines = read_table(spark, data_dir, "customer_order_line_item")
    for column, table in ((ORDER, "customer_order"), (ITEM, "merchandise_item")):
        lines = repair_references(lines, column, read_table(spark, data_dir, table))
    return write_and_read(lines, "customer_order_line_item")


_REPAIRS_SQL = """
SELECT wrong, min(id) AS mended
FROM (SELECT DISTINCT {column} AS wrong FROM customer_order_line_item
      WHERE {column} NOT IN (SELECT {column} FROM {table}))
JOIN (SELECT DISTINCT {column} AS id FROM {table})
  ON lower(rtrim(wrong, ' ')) = lower(rtrim(id, ' '))
GROUP BY wrong HAVING count(*) = 1
"""
REPAIR_ORDER_LINE_KEYS_SQL = f"""
SELECT coalesce(o.mended, l.customer_order_id) AS customer_order_id,
       coalesce(i.mended, l.merchandise_item_id) AS merchandise_item_id, l.quantity
FROM customer_order_line_item l
LEFT JOIN ({_REPAIRS_SQL.format(column=ORDER, table="customer_order")}) o ON o.wrong = l.customer_order_id
LEFT JOIN ({_REPAIRS_SQL.format(column=ITEM, table="merchandise_item")}) i ON i.wrong = l.merchandise_item_id
"""
