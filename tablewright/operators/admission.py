"""Stock-guarded admission of requested order lines, one item at a time in arrival order.

A request is rejected with 'Insufficient inventory' when its item's current stock and its quantity
are both known and stock < quantity; otherwise it is accepted and its quantity leaves the stock
(a negative quantity adds; an accepted NULL quantity makes the stock unknown for good). A rejected
request uses no stock, so a later smaller one may pass: with stock 10, requests 6, 7, 4, 1 are
accepted, rejected, accepted, rejected. A running sum cannot express this, because each decision
depends on the earlier decisions of the same item.

Items are independent, so the work is spread across items: requests are hash-partitioned by item
and sorted by (item, sequence) inside each partition, and one ordered pass over Arrow batches keeps
a few values of state for the current item. Memory stays bounded however many requests an item has.

An item with very many requests is split. What a run of requests leaves of any incoming stock is a
step function that needs no earlier decision, so runs are summed up in parallel; then one pass over
these few summaries finds the stock that enters each run, and the runs are decided in parallel.

Requests whose item has no known stock need no pass, nor do those after an item's first certainly accepted NULL quantity,
from which its stock is unknown: they are decided by column expressions and aggregates.

Optional key rules (used by order entry) reject a request before the stock check: a precomputed
reason ('Unknown order', or 'Duplicate key' for a pair already stored), or 'Duplicate key' when an
earlier request of the same (order, item) pair was accepted.
"""

from __future__ import annotations

import sys
from bisect import bisect_right

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordered import DEFAULT_WIDTH, integral_bucket
from tablewright.operators.partitions import gather_by
from tablewright.sources.versions import materialize

# Python workers need no installed copy of this package: the functions of this module that
# run in them are sent by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEM, ORDER, SEQ = "merchandise_item_id", "customer_order_id", "insert_seq"
SHORT = "Insufficient inventory"
DUPLICATE = "Duplicate key"
# Requests from which on an item is split, and steps of a summary beyond which its run ends.
SPLIT_REQUESTS = 1 << 18
MOST_STEPS = 1 << 13
# Requests that a task sorts; the number of tasks follows from it.
REQUESTS_PER_TASK = 1 << 17

DECISION_SCHEMA = (
    "insert_seq bigint, merchandise_item_id string, customer_order_id string, quantity int, "
    "accepted boolean, reason string, qoh_after bigint"
)


def _ordered_pass(batches):
    """Decide sorted requests batch by batch, carrying the current item's state across batches.

    Input columns: insert_seq, merchandise_item_id, customer_order_id, quantity, qoh (opening
    stock, constant per item), blocked (reason decided before the pass, or NULL) and repeat_last
    (for a pair requested more than once, the sequence of its last request; else NULL).
    """
    import pyarrow as pa

    out_schema = pa.schema([("insert_seq", pa.int64()), ("merchandise_item_id", pa.string()),
                            ("customer_order_id", pa.string()), ("quantity", pa.int32()),
                            ("accepted", pa.bool_()), ("reason", pa.string()), ("qoh_after", pa.int64())])
    current = None
    stock = None
    open_pairs: set = set()
    for batch in batches:
        cols = batch.to_pydict()
        seqs, items, orders = cols["insert_seq"], cols["merchandise_item_id"], cols["customer_order_id"]
        qty, opening, blocked, repeat_last = cols["quantity"], cols["qoh"], cols["blocked"], cols["repeat_last"]
        n = len(seqs)
        accepted = [False] * n
        reasons = [None] * n
        after = [None] * n
        for i in range(n):
            if items[i] != current:
                current, stock, open_pairs = items[i], opening[i], set()
            reason = blocked[i]
            repeated = repeat_last[i] is not None
            if reason is None and repeated and orders[i] in open_pairs:
                reason = DUPLICATE
            if reason is None:
                q = qty[i]
                if stock is not None and q is not None and stock < q:
                    reason = SHORT
                else:
                    if stock is not None:
                        stock = None if q is None else stock - q
                    if repeated:
                        open_pairs.add(orders[i])
            if repeated and seqs[i] == repeat_last[i]:
                open_pairs.discard(orders[i])
            accepted[i] = reason is None
            reasons[i] = reason
            after[i] = stock
        yield pa.RecordBatch.from_arrays(
            [pa.array(seqs, pa.int64()), pa.array(items, pa.string()), pa.array(orders, pa.string()),
             pa.array(qty, pa.int32()),
             pa.array(accepted, pa.bool_()), pa.array(reasons, pa.string()), pa.array(after, pa.int64())],
            schema=out_schema)


class StockSteps:
    """What a run of requests takes from any incoming stock of at most ``most``.

    A stock from ``starts[i]`` up to the next start loses ``taken[i]``.
    """

    def __init__(self, most: int):
        self.most = self.top = most
        self.starts = np.array([np.iinfo(np.int64).min // 4])
        self.taken = np.zeros(1, np.int64)

    def request(self, quantity: int) -> None:
        if quantity > self.top:
            return  # no stock that can be left here is enough
        passes_from = self.taken + quantity
        ends = np.append(self.starts[1:], self.most + 1)
        split = (passes_from > self.starts) & (passes_from < ends)
        starts = np.concatenate([self.starts, passes_from[split]])
        taken = np.concatenate([self.taken + quantity * (self.starts >= passes_from), self.taken[split] + quantity])
        order = np.argsort(starts)
        starts, taken = starts[order], taken[order]
        changes = np.append(True, taken[1:] != taken[:-1])
        self.starts, self.taken = starts[changes], taken[changes]
        self.top = int((np.append(self.starts[1:], self.most + 1) - 1 - self.taken).max())


_SUMMARY = ("merchandise_item_id string, bucket bigint, insert_seq bigint, qoh bigint, starts array<bigint>, "
            "taken array<bigint>, customer_order_id string, quantity int, repeat_last bigint")


def _sum_up(batches):
    """Summaries of the runs of sorted requests of split items.

    Requests that depend on more than the stock (a pair requested again) or end it (a NULL quantity)
    stand between the runs as they are. Blocked ones change nothing.
    """
    import pyarrow as pa

    run, steps = None, None

    def row(values, steps=None, rest=(None, None, None)):
        lists = (None, None) if steps is None else (steps.starts, steps.taken)
        columns = zip(_SUMMARY.split(", "), (*values, *lists, *rest))
        kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "array<bigint>": pa.list_(pa.int64())}
        return pa.RecordBatch.from_pydict({field.split()[0]: pa.array([value], kinds[field.split()[1]])
                                           for field, value in columns})

    for batch in batches:
        for item, bucket, seq, qoh, most, order, quantity, blocked, repeat_last in zip(*(
                batch.column(c).to_pylist() for c in (ITEM, "bucket", SEQ, "qoh", "most", ORDER, "quantity", "blocked", "repeat_last"))):
            alone = blocked is None and (quantity is None or repeat_last is not None)
            if run and (alone or run[:2] != (item, bucket) or len(steps.starts) > MOST_STEPS):
                yield row(run, steps)
                run = None
            if alone:
                yield row((item, bucket, seq, qoh), None, (order, quantity, repeat_last))
                continue
            if run is None:
                run, steps = (item, bucket, seq, qoh), StockSteps(most)
            if blocked is None:
                steps.request(quantity)
    if run:
        yield row(run, steps)


def _carry_stock(batches):
    """The stock that enters each run (``enters``), and the decisions on the requests between runs."""
    import pyarrow as pa

    current, stock, open_pairs = None, None, set()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row[ITEM] != current:
                current, stock, open_pairs = row[ITEM], row["qoh"], set()
            quantity, reason = row["quantity"], None
            if row["starts"] is not None:
                out.append((row[SEQ], current, None, None, None, None, stock, row["bucket"], True))
                if stock is not None:
                    stock -= row["taken"][bisect_right(row["starts"], stock) - 1]
                continue
            if row[ORDER] in open_pairs and row["repeat_last"] is not None:
                reason = DUPLICATE
            elif stock is not None and quantity is not None and stock < quantity:
                reason = SHORT
            else:
                stock = None if stock is None or quantity is None else stock - quantity
                if row["repeat_last"] is not None:
                    open_pairs.add(row[ORDER])
            if row["repeat_last"] == row[SEQ]:
                open_pairs.discard(row[ORDER])
            out.append((row[SEQ], current, row[ORDER], quantity, reason is None, reason, stock, row["bucket"], False))
        if out:
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             names=[SEQ, ITEM, ORDER, "quantity", "accepted", "reason", "qoh_after", "bucket", "enters"])


def _decide_runs(batches):
    """Decide requests from the stock that enters their run, which comes before the run's first one."""
    import pyarrow as pa

    stock = None
    for batch in batches:
        out = []
        for seq, item, order, quantity, blocked, enters, qoh in zip(*(
                batch.column(c).to_pylist() for c in (SEQ, ITEM, ORDER, "quantity", "blocked", "enters", "qoh"))):
            if enters:
                stock = qoh
                continue
            reason = blocked
            if reason is None and stock is not None:
                if stock < quantity:
                    reason = SHORT
                else:
                    stock -= quantity
            out.append((seq, item, order, quantity, reason is None, reason, stock))
        if out:
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             names=[SEQ, ITEM, ORDER, "quantity", "accepted", "reason", "qoh_after"])


def _admit_split(known: DataFrame, width: int, tasks: int) -> DataFrame:
    """Decide the requests of items that have too many for one task; ``width`` bounds a run's sequence numbers."""
    restocked = known.groupBy(ITEM).agg(F.sum(F.greatest(-F.col("quantity").cast("bigint"), F.lit(0))).alias("restocked"))
    stored = materialize(known.join(restocked, ITEM).select(
        *known.columns, integral_bucket(SEQ, width).alias("bucket"),
        (F.greatest("qoh", F.lit(0)) + F.coalesce("restocked", F.lit(0))).alias("most")), "split-requests")
    summaries = stored.repartition(tasks, ITEM, "bucket").sortWithinPartitions(ITEM, "bucket", SEQ).mapInArrow(_sum_up, _SUMMARY)
    carried = materialize(
        summaries.repartition(ITEM).sortWithinPartitions(ITEM, SEQ).mapInArrow(
            _carry_stock, DECISION_SCHEMA + ", bucket bigint, enters boolean"), "split-stock")
    between = carried.where(~F.col("enters")).drop("bucket", "enters")
    entering = carried.where("enters").select(ITEM, "bucket", SEQ, F.col("qoh_after").alias("qoh"), "enters")
    in_runs = stored.where("blocked is not null or (quantity is not null and repeat_last is null)").drop("qoh", "most", "repeat_last")
    runs = in_runs.withColumn("enters", F.lit(False)).unionByName(entering, allowMissingColumns=True)
    return between.unionByName(
        runs.repartition(tasks, ITEM, "bucket").sortWithinPartitions(ITEM, "bucket", SEQ, F.desc("enters"))
        .mapInArrow(_decide_runs, DECISION_SCHEMA))


def admit(requests: DataFrame, items: DataFrame, split_requests: int = SPLIT_REQUESTS,
          run_width: int = DEFAULT_WIDTH) -> DataFrame:
    """Decide every request; columns ``DECISION_SCHEMA`` with ``qoh_after`` cast to INT.

    ``requests`` holds insert_seq, merchandise_item_id, customer_order_id and quantity, and may
    carry key rules as columns ``blocked``, ``repeat_first`` and ``repeat_last`` (see
    ``with_order_key_rules``). Opening stock is the item's ``qoh``; unknown items have NULL stock.
    Items with more than ``split_requests`` requests are decided in runs, over several tasks. Stocks are
    looked up in hash tables, so requests are sorted for the ordered pass only.
    """
    rule_cols = {"blocked": "string", "repeat_first": "bigint", "repeat_last": "bigint"}
    req = requests.withColumns({c: F.lit(None).cast(t) for c, t in rule_cols.items()
                                if c not in requests.columns})
    req = req.select(SEQ, ITEM, ORDER, "quantity", *rule_cols).join(items.select(ITEM, "qoh").hint("shuffle_hash"), ITEM, "left")

    # Once a request with a NULL quantity is accepted, the item's stock is NULL for good and every
    # later request passes the stock rule. The first request that is certainly accepted with a
    # NULL quantity (not blocked, not a repeat of an earlier pair) cuts the item's ordered pass;
    # later requests, other than repeats of a pair, are decided by expressions like those of
    # items without stock.
    certain_null = (F.col("quantity").isNull() & F.col("blocked").isNull()
                    & (F.col("repeat_first").isNull() | (F.col(SEQ) == F.col("repeat_first"))))
    cuts = req.where(F.col("qoh").isNotNull() & certain_null).groupBy(ITEM).agg(F.min(SEQ).alias("__cut"))
    req = req.join(cuts.hint("shuffle_hash"), ITEM, "left")
    in_pass = F.col("qoh").isNotNull() & (
        F.col("__cut").isNull() | (F.col(SEQ) <= F.col("__cut")) | F.col("repeat_first").isNotNull())

    settled = req.where(~in_pass)
    first_of_pair = F.col("repeat_first").isNull() | (F.col(SEQ) == F.col("repeat_first"))
    reason = F.coalesce(F.col("blocked"), F.when(~first_of_pair, F.lit(DUPLICATE)))
    unknown_decided = settled.select(
        SEQ, ITEM, ORDER, "quantity", reason.isNull().alias("accepted"), reason.alias("reason"),
        F.lit(None).cast("bigint").alias("qoh_after"))

    known = req.where(in_pass).select(SEQ, ITEM, ORDER, "quantity", F.col("qoh").cast("bigint").alias("qoh"),
                                      "blocked", "repeat_last")
    per_item = requests.groupBy(ITEM).count()
    total, most = per_item.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    tasks = total // REQUESTS_PER_TASK + 1
    split = None
    if most > split_requests:
        busy = F.broadcast(per_item.where(F.col("count") > split_requests).select(ITEM))
        split = _admit_split(known.join(busy, ITEM, "left_semi"), run_width, tasks)
        known = known.join(busy, ITEM, "left_anti")
    known_decided = known.repartition(tasks, ITEM).sortWithinPartitions(ITEM, SEQ).mapInArrow(_ordered_pass, DECISION_SCHEMA)
    if split is not None:
        known_decided = known_decided.unionByName(split)
    decided = known_decided.unionByName(unknown_decided)
    return decided.withColumn("qoh_after", F.col("qoh_after").cast("int"))


def with_order_key_rules(requests: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests with the key rules decided before the stock pass, as columns.

    ``blocked`` is 'Unknown order' when the order does not exist, else 'Duplicate key' when the
    (order, item) pair is already stored. For a pair requested several times (and not blocked),
    ``repeat_first`` and ``repeat_last`` give its first and last sequence numbers, so the pass can
    tell which repeats meet an accepted earlier request. Only requested pairs are aggregated;
    stored lines are matched against them with a semi-join instead of being grouped themselves. Every
    join looks up a hash table, so neither lines nor requests are sorted.
    """
    req = gather_by(requests.select(SEQ, ORDER, ITEM, "quantity"), ORDER, ITEM, rows_per_task=REQUESTS_PER_TASK)
    pairs = req.groupBy(ORDER, ITEM).agg(
        F.count(F.lit(1)).alias("__n"), F.min(SEQ).alias("__first"), F.max(SEQ).alias("__last"))
    stored = lines.select(ORDER, ITEM).join(pairs.select(ORDER, ITEM).hint("shuffle_hash"), [ORDER, ITEM], "left_semi") \
        .distinct().withColumn("__stored", F.lit(True))
    known_orders = orders.select(F.col(ORDER).alias("__order"), F.lit(True).alias("__known"))
    flagged = (req.join(pairs.hint("shuffle_hash"), [ORDER, ITEM], "left")
               .join(stored.hint("shuffle_hash"), [ORDER, ITEM], "left")
               .join(known_orders.hint("shuffle_hash"), F.col(ORDER) == F.col("__order"), "left"))
    blocked = (F.when(F.col("__known").isNull(), F.lit("Unknown order"))
                .when(F.col("__stored"), F.lit(DUPLICATE)))
    repeated = blocked.isNull() & (F.col("__n") > 1)
    return flagged.select(
        SEQ, ORDER, ITEM, "quantity", blocked.alias("blocked"),
        F.when(repeated, F.col("__first")).alias("repeat_first"),
        F.when(repeated, F.col("__last")).alias("repeat_last"))
