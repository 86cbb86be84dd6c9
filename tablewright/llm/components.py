"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.sources.versions import materialize


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    With ``larger_only`` the neighbours above the node move (a large star); otherwise the node and
    its neighbours below it do (a small star).
    """
    if larger_only:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    lowest = around.groupBy("a").agg(F.min("b").alias("low"))
    linked = around.join(lowest, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    moved = linked.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``root``.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type, in any direction and with
    repeats. Nodes without an edge to another node are left out; an empty table gives an empty one.

    Alternating large and small stars (Kiveris et al., 2014) shorten every path to its minimum in
    logarithmically many rounds. A round keeps at most the number of edges it was given, works on
    minima that Spark combines before the shuffle, and is stored, so a lost executor repeats one
    round at most.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        seen = Observation()
        stored = materialize(current.observe(
            seen, F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("digest")), "components")
        state = (seen.get["rows"], seen.get["digest"])
        if state == before or not state[0]:
            roots = stored.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return stored.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = state
        current = _toward_minimum(_toward_minimum(stored, True).distinct(), False).distinct()
