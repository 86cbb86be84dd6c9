"""Bundle hierarchies stored as adjacency lists: each item may name its parent item.

Trees are walked one level per step: the current level is joined to the items naming it as parent.
Each level is written to the shared storage folder before the next is planned, so lineage stays
short however deep the tree is, and nothing depends on Spark's recursion limits. The output of an
expansion is as large as the listing it defines (an item appears once per start row above it), and
no step compares items pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.functions.money import MONEY, cents_to_units, hundredth
from tablewright.functions.text import bounded, extended_path, indented_label
from tablewright.sources.versions import materialize, materialize_counted

ID, PARENT = "merchandise_item_id", "bundle_id"
LABEL_LIMIT, PATH_LIMIT = 500, 700


class HierarchyCycleError(RuntimeError):
    """Raised when following parents never reaches a top-level item."""


def has_parent_id(parent: Column) -> Column:
    """A parent reference that can match an item: neither NULL nor empty."""
    return parent.isNotNull() & (parent != F.lit(""))


def listed_price(cents: Column) -> Column:
    """A price in currency units as ``decimal(8,2)``; one that does not fit fails the job."""
    fitting = cents_to_units(cents).try_cast("decimal(8,2)")
    too_large = F.raise_error(F.concat(F.lit("a unit price does not fit decimal(8,2), in hundredths: "), cents))
    return F.when(cents.isNotNull() & fitting.isNull(), too_large.cast("decimal(8,2)")).otherwise(fitting)


def expand_hierarchy(items: DataFrame, roots_only: bool = False, max_depth: int = 100) -> DataFrame:
    """List every start item and, level by level, its descendants with depth, label and sort path.

    With ``roots_only`` only items without a parent reference start a tree, and each reachable item
    appears once; otherwise every item starts one and an item appears once per ancestor and once
    for itself. Start rows carry the price as ``decimal(8,2)``; descendants carry NULL. A label is
    the description indented by one marker per ancestor, cut to 500 characters; the sort path is
    the parent's path, a space and the description, cut to 700. A path deeper than ``max_depth``
    means a cycle and raises ``HierarchyCycleError``. Sorted by path, NULLs first.
    """
    base = items.select(ID, "description", "unit_price", PARENT)
    starts = base.where(~F.coalesce(has_parent_id(F.col(PARENT)), F.lit(False))) if roots_only else base
    level = materialize(starts.select(
        ID, F.lit(1).alias("depth"),
        bounded(F.col("description"), LABEL_LIMIT).alias("description"),
        listed_price(F.col("unit_price")).alias("unit_price_decimal"),
        bounded(F.col("description"), PATH_LIMIT).alias("alpha_sort"),
        PARENT,
    ), "hierarchy_level")
    children = base.where(has_parent_id(F.col(PARENT))).select(
        F.col(ID).alias("__child"), F.col("description").alias("__label"), F.col(PARENT).alias("__parent"))
    levels = [level]
    depth = 1
    while True:
        frontier = level.select(F.col(ID).alias("__from"), F.col("depth").alias("__d"),
                                F.col("alpha_sort").alias("__path"))
        nxt = frontier.join(children, frontier["__from"] == children["__parent"]).select(
            F.col("__child").alias(ID),
            (F.col("__d") + 1).alias("depth"),
            indented_label(F.col("__label"), F.col("__d"), LABEL_LIMIT).alias("description"),
            F.lit(None).cast("decimal(8,2)").alias("unit_price_decimal"),
            extended_path(F.col("__path"), F.col("__label"), PATH_LIMIT).alias("alpha_sort"),
            F.col("__parent").alias(PARENT),
        )
        level, rows = materialize_counted(nxt, "hierarchy_level")
        if rows == 0:
            break
        depth += 1
        if depth > max_depth:
            raise HierarchyCycleError(f"bundle paths exceed {max_depth} levels: the hierarchy has a cycle")
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.orderBy(F.col("alpha_sort").asc_nulls_first(), ID, "depth")


def _pointers(items: DataFrame) -> DataFrame:
    """Each item with a pointer to its parent, or to itself when it has no existing parent.

    Columns: merchandise_item_id, __ptr, __dist (steps the pointer covers), __done (the pointer
    reaches a top-level item).
    """
    base = items.select(ID, PARENT)
    ids = base.select(F.col(ID).alias("__pid"))
    # Items that name no parent skip the join, where their keys would all meet in one partition.
    named = F.coalesce(F.col(PARENT) != "", F.lit(False))
    joined = base.where(named).join(ids, F.col(PARENT) == F.col("__pid"), "left").unionByName(
        base.where(~named), allowMissingColumns=True)
    has_parent = F.col("__pid").isNotNull()
    pointers = joined.select(
        ID,
        F.when(has_parent, F.col("__pid")).otherwise(F.col(ID)).alias("__ptr"),
        has_parent.cast("bigint").alias("__dist"),
        has_parent.alias("__linked"))
    roots = pointers.where(~F.col("__linked")).select(F.col(ID).alias("__root"))
    return pointers.join(roots, pointers["__ptr"] == roots["__root"], "left").select(
        ID, "__ptr", "__dist", F.col("__root").isNotNull().alias("__done"))


def _store(state: DataFrame) -> tuple[DataFrame, int]:
    """Write a pointer state to the shared folder; returns it and its number of open pointers.

    The open count is observed while the rows are written, so it costs no second pass.
    """
    seen = Observation("open_pointers")
    counted = state.observe(seen, F.count(F.when(~F.col("__done"), F.lit(1))).alias("open"))
    stored = materialize(counted, "bundle_pointers")
    return stored, int(seen.get["open"])


def _jump(state: DataFrame) -> tuple[DataFrame, int]:
    """One round of pointer doubling: every open pointer moves to its target's pointer."""
    a, b = state.alias("a"), state.alias("b")
    moving = a.where(~F.col("a.__done")).join(b, F.col("a.__ptr") == F.col("b." + ID)).select(
        F.col("a." + ID).alias(ID), F.col("b.__ptr").alias("__ptr"),
        (F.col("a.__dist") + F.col("b.__dist")).alias("__dist"), F.col("b.__done").alias("__done"))
    return _store(state.where(F.col("__done")).unionByName(moving))


def _resolve(items: DataFrame) -> tuple[DataFrame, int]:
    """Pointer doubling until every pointer reaches a top-level item or only cycles remain.

    In a forest the number of open pointers falls in every round (a tree path has items at every
    distance), so a round that resolves nothing proves the open items lie on or below a cycle.
    Returns the state and the number of open pointers (0 for a forest).
    """
    state, open_now = _store(_pointers(items))
    while open_now:
        state, open_next = _jump(state)
        if open_next == open_now:
            break
        open_now = open_next
    return state, open_now


def bundle_roots(items: DataFrame) -> DataFrame:
    """For every item, its top-level item and its level below it (1 for a top-level item).

    Pointer doubling takes about log2(depth) rounds. Fails with ``HierarchyCycleError`` when some
    item's parents never reach a top-level item.
    """
    state, open_count = _resolve(items)
    if open_count:
        raise HierarchyCycleError("some items lie on or below a cycle of bundle parents")
    return state.select(ID, F.col("__ptr").alias("root_item_id"), (F.col("__dist") + 1).cast("int").alias("level"))


def _double(items: DataFrame, amounts: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add up ``amounts`` along the hierarchy, over twice the distance in every round.

    Each item has a pointer ``__up`` to the item above it at the distance covered so far, NULL where
    there is none. ``step`` brings the amounts of a state to twice that distance; then the pointers
    jump. About log2(depth) rounds end with no pointer left. In a forest every round loses some, as a
    path has an item at every distance, so a round that loses none proves a cycle.
    """
    ids = items.select(F.col(ID).alias("__up"))
    # Items that name no parent skip the join, where their keys would all meet in one partition.
    named = F.coalesce(has_parent_id(F.col(PARENT)), F.lit(False))
    below = items.where(named).withColumnRenamed(PARENT, "__named").join(ids, F.col("__named") == F.col("__up"), "left")
    state = below.select(ID, "__up", *amounts).unionByName(
        items.where(~named).select(ID, F.lit(None).cast("string").alias("__up"), *amounts))
    before = None
    while True:
        seen = Observation("pointers_up")
        stored = materialize(state.observe(seen, F.count("__up").alias("left")), "bundle_sums")
        left = int(seen.get["left"])
        if not left:
            return stored.drop("__up")
        if left == before:
            raise HierarchyCycleError("some items lie on or below a cycle of bundle parents")
        before = left
        summed = step(stored)
        further = stored.select(F.col(ID).alias("__at"), F.col("__up").alias("__next"))
        pointing = summed.where("__up is not null").join(further, F.col("__up") == F.col("__at")).select(
            ID, F.col("__next").alias("__up"), *amounts)
        state = pointing.unionByName(summed.where("__up is null"))


def subtree_totals(items: DataFrame) -> DataFrame:
    """For every item, the number of items in its subtree and their summed price in units.

    In each round an item takes over the totals of the items that point to it, which Spark adds up
    before the shuffle. NULL prices are skipped; fails on a cycle.
    """
    def take_over(state: DataFrame) -> DataFrame:
        below = state.where("__up is not null").groupBy(F.col("__up").alias("__at")).agg(
            F.sum("component_count").alias("__n"), F.sum("__cents").alias("__c"))
        return state.join(below, F.col(ID) == F.col("__at"), "left").select(
            ID, "__up", (F.col("component_count") + F.coalesce("__n", F.lit(0))).alias("component_count"),
            (F.col("__cents") + F.coalesce("__c", F.lit(0))).cast("decimal(38,0)").alias("__cents"))

    own = items.select(ID, PARENT, F.lit(1).cast("bigint").alias("component_count"),
                       F.coalesce("unit_price", F.lit(0)).cast("decimal(38,0)").alias("__cents"))
    return _double(own, ["component_count", "__cents"], take_over).select(
        ID, "component_count", (F.col("__cents") * hundredth()).cast(MONEY).alias("subtree_price"))


def totals_above(items: DataFrame, amount: str) -> DataFrame:
    """For every item, its own ``amount`` and ``above``: the sum over all items above it.

    In each round an item takes over the sum of the item that it points to. Fails on a cycle.
    """
    def take_over(state: DataFrame) -> DataFrame:
        higher = state.select(F.col(ID).alias("__at"), F.col("__line").alias("__more"))
        return state.where("__up is not null").join(higher, F.col("__up") == F.col("__at")).select(
            ID, "__up", amount, (F.col("__line") + F.col("__more")).alias("__line")).unionByName(state.where("__up is null"))

    own = items.select(ID, PARENT, amount, F.col(amount).cast("bigint").alias("__line"))
    return _double(own, [amount, "__line"], take_over).select(ID, amount, (F.col("__line") - F.col(amount)).alias("above"))


def cycle_members(items: DataFrame) -> DataFrame:
    """Items lying on a cycle of parents, with their parent reference.

    Pointer doubling first settles every item that reaches a top-level item. Each remaining item
    has a parent among the remaining ones, so after ``2**k >= n`` further doublings each one's
    pointer lies on a cycle, and every cycle member is such a pointer: ``log2(n)`` joins instead of
    one per step around the longest cycle.
    """
    state, open_count = _resolve(items)
    if open_count == 0:
        return items.select(ID, PARENT).limit(0)
    stuck = state.where(~F.col("__done"))
    for _ in range(max(1, math.ceil(math.log2(open_count)) + 1)):
        stuck, _open = _jump(stuck)
    on_cycle = stuck.select(F.col("__ptr").alias(ID)).distinct()
    return items.select(ID, PARENT).join(on_cycle, ID, "left_semi")
