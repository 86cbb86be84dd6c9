"""Bundle hierarchy jobs over ``merchandise_item``: listings, roots, subtree totals and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import hierarchy
from tablewright.sources.tables import read_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchandise_item")


def merchandise_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item starts a tree; each descendant is listed with depth, indented label and path."""
    return hierarchy.expand_hierarchy(_items(spark, data_dir))


def merchandise_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees from top-level items only, so each reachable item is listed once."""
    return hierarchy.expand_hierarchy(_items(spark, data_dir), roots_only=True)


def bundle_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, the top-level item of its tree and its level below it."""
    return hierarchy.bundle_roots(_items(spark, data_dir))


BUNDLE_ROOTS_SQL = """
WITH RECURSIVE r(merchandise_item_id, root_item_id, level) AS (
  SELECT merchandise_item_id, merchandise_item_id, 1 FROM merchandise_item i
  WHERE NOT EXISTS (SELECT 1 FROM merchandise_item p WHERE p.merchandise_item_id = i.bundle_id)
  UNION ALL
  SELECT c.merchandise_item_id, r.root_item_id, r.level + 1
  FROM r JOIN merchandise_item c ON c.bundle_id = r.merchandise_item_id)
SELECT merchandise_item_id, root_item_id, CAST(level AS INTEGER) AS level FROM r
"""


def bundle_component_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, how many items its subtree holds and their summed unit price."""
    return hierarchy.subtree_totals(_items(spark, data_dir))


BUNDLE_COMPONENT_VALUE_SQL = """
WITH RECURSIVE d(top_id, merchandise_item_id, unit_price) AS (
  SELECT merchandise_item_id, merchandise_item_id, unit_price FROM merchandise_item
  UNION ALL
  SELECT d.top_id, c.merchandise_item_id, c.unit_price
  FROM d JOIN merchandise_item c ON c.bundle_id = d.merchandise_item_id)
SELECT top_id AS merchandise_item_id, CAST(count(*) AS BIGINT) AS component_count,
       CAST(coalesce(sum(CAST(unit_price AS DECIMAL(38,0))), 0) * 0.01 AS DECIMAL(24,4)) AS subtree_price
FROM d GROUP BY top_id
"""


def bundle_cycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items lying on a cycle of bundle parents; empty when the hierarchy is a forest."""
    return hierarchy.cycle_members(_items(spark, data_dir))


BUNDLE_CYCLE_CHECK_SQL = """
WITH RECURSIVE w(start_id, cur, steps) AS (
  SELECT merchandise_item_id, bundle_id, 1 FROM merchandise_item
  UNION ALL
  SELECT w.start_id, p.bundle_id, w.steps + 1 FROM w JOIN merchandise_item p ON p.merchandise_item_id = w.cur
  WHERE w.cur <> w.start_id AND w.steps <= (SELECT count(*) FROM merchandise_item))
SELECT i.merchandise_item_id, i.bundle_id FROM merchandise_item i
WHERE EXISTS (SELECT 1 FROM w WHERE w.start_id = i.merchandise_item_id AND w.cur = w.start_id)
"""


def bundle_component_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the quantity ordered directly and through the bundles that hold it, against its stock."""
    items = _items(spark, data_dir)
    ordered = read_table(spark, data_dir, "customer_order_line_item").groupBy("merchandise_item_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("direct_quantity"))
    wanted = items.join(ordered, "merchandise_item_id", "left").fillna(0, ["direct_quantity"])
    demand = hierarchy.totals_above(wanted, "direct_quantity").withColumnRenamed("above", "bundle_quantity")
    return demand.join(items.select("merchandise_item_id", "qoh"), "merchandise_item_id").withColumn(
        "exceeds_stock", F.col("direct_quantity") + F.col("bundle_quantity") > F.col("qoh"))


BUNDLE_COMPONENT_DEMAND_SQL = """
WITH RECURSIVE o AS (
  SELECT i.merchandise_item_id, i.bundle_id, i.qoh, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS direct
  FROM merchandise_item i LEFT JOIN customer_order_line_item l USING (merchandise_item_id) GROUP BY ALL),
up(merchandise_item_id, parent) AS (
  SELECT merchandise_item_id, bundle_id FROM o
  UNION ALL
  SELECT up.merchandise_item_id, o.bundle_id FROM up JOIN o ON o.merchandise_item_id = up.parent),
a AS (
  SELECT up.merchandise_item_id, CAST(coalesce(sum(o.direct), 0) AS BIGINT) AS above
  FROM up LEFT JOIN o ON o.merchandise_item_id = up.parent GROUP BY ALL)
SELECT merchandise_item_id, direct AS direct_quantity, above AS bundle_quantity, qoh, direct + above > qoh AS exceeds_stock
FROM o JOIN a USING (merchandise_item_id)
"""
