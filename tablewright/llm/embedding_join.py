"""Near-duplicate vectors by an exact metric range join.

Unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart, so a cosine threshold is a radius. Pivot
vectors cut the space into cells, one per nearest pivot. A vector can only have a partner in another
cell if, by the triangle inequality, it lies within that cell's reach (its farthest member) plus the
radius, and no more than twice the radius farther from its pivot than from its own. It is copied
into exactly those cells, and every cell is then compared on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import components
from tablewright.sources.versions import materialize

MIN_COSINE = 0.9
# Vectors per cell to aim for, and the side of a tile: one task compares two sets of this size.
CELL_ROWS = 4096
MAX_PIVOTS = 256
# Widens every bound by more than rounding in double precision can lose.
SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as unit rows in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str):
    """Whether a vector has a direction: not NULL, not zero, and all components finite."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def _homes(distinct: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector with its nearest pivot and the distances to all pivots."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = np.sqrt(np.maximum(0, 2 - 2 * _matrix(batch.column("vector")) @ pivots.T))
                home = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rep"), batch.column("copies"), batch.column("vector"),
                     pa.array(home.astype(np.int32)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(0, away.size + 1, len(pivots), dtype=np.int32)),
                         pa.array(away.ravel()))],
                    names=["rep", "copies", "vector", "home", "away"])

    kinds = dict(distinct.dtypes)
    return distinct.mapInArrow(
        run, f"rep {kinds['rep']}, copies bigint, vector {kinds['vector']}, home int, away array<double>")


def _tiles(homes: DataFrame, cells: int, radius: float, cell_rows: int) -> DataFrame:
    """Members and visitors of every cell, dealt over tiles that pair each member with each visitor.

    A pair from two cells meets in the lower one only. Cell members also visit their own cell.
    """
    reach = {r["home"]: r["reach"] for r in homes.groupBy("home").agg(
        F.max(F.expr("away[home]")).alias("reach")).collect()}  # one row per pivot
    reaches = F.array(*[F.lit(reach.get(c, -10.0)) for c in range(cells)])
    near = F.filter(F.sequence(F.lit(0), F.col("home")), lambda c: (c == F.col("home")) | (
        (F.get("away", c) <= F.get(F.lit(reaches), c) + radius + SLACK)
        & (F.get("away", c) <= F.expr("away[home]") + 2 * radius + SLACK)))
    placed = materialize(homes.select("rep", "copies", "vector", "home", near.alias("visits")), "vector-cells")
    members = {r["home"]: r["n"] for r in placed.groupBy("home").agg(F.count("*").alias("n")).collect()}
    visitors = {r["c"]: r["n"] for r in placed.select(F.explode("visits").alias("c")).groupBy("c").agg(
        F.count("*").alias("n")).collect()}
    parts = lambda sizes: F.array(*[F.lit(-(-sizes.get(c, 0) // cell_rows) or 1) for c in range(cells)])
    rows, cols = F.lit(parts(members)), F.lit(parts(visitors))
    deal = lambda n: F.pmod(F.xxhash64("rep"), n).cast("int")
    as_member = F.transform(F.sequence(F.lit(0), F.get(cols, F.col("home")) - 1), lambda j: F.struct(
        F.col("home").alias("cell"), deal(F.get(rows, F.col("home"))).alias("i"), j.alias("j"),
        F.lit(True).alias("member")))
    as_visitor = F.flatten(F.transform("visits", lambda c: F.transform(
        F.sequence(F.lit(0), F.get(rows, c) - 1), lambda i: F.struct(
            c.alias("cell"), i.alias("i"), deal(F.get(cols, c)).alias("j"), F.lit(False).alias("member")))))
    return placed.select("rep", "copies", "vector", "home",
                         F.explode(F.concat(as_member, as_visitor)).alias("at")).select(
        "rep", "copies", "vector", "home", "at.*")


def _compare(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links of one tile: per linked vector its linked rows and a vector it is connected to."""
    member = table.column("member").to_numpy()
    order = np.argsort(~member, kind="stable")
    table = table.take(pa.array(order)).combine_chunks()
    split = int(member.sum())
    unit = _matrix(table.column("vector").combine_chunks())
    rep = table.column("rep")
    copies = table.column("copies").to_numpy().astype(np.float64)  # whole numbers, which add up fastest like this
    home = table.column("home").to_numpy()
    _, name = np.unique(np.asarray(rep.to_pylist(), dtype=object), return_inverse=True)
    # Most pairs are far apart, which single precision shows; only vectors with a close one are compared exactly.
    rough = unit.astype(np.float32)
    error = (unit.shape[1] + 4) * float(np.finfo(np.float32).eps)
    close = rough[:split] @ rough[split:].T >= min_cosine - error
    close &= name[:split, None] != name[None, split:]
    rows, cols = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    part = close[np.ix_(rows, cols)] & (unit[rows] @ unit[split + cols].T >= min_cosine)
    # Members see all their links here; a visitor from the same cell sees its own where it is a member.
    guest = home[split + cols] != table.column("cell").to_numpy()[split + cols]
    counts = np.concatenate([part @ copies[split + cols], np.where(guest, copies[rows] @ part, 0)])
    root = name.copy()  # the smallest name seen spreads along links until nothing changes
    far = len(name)
    while part.size:
        low = np.full(len(name) + 1, far)
        np.minimum.at(low, name, root)
        at_row, at_col = low[name[rows]], low[name[split + cols]]
        new_row = np.minimum(at_row, np.where(part, at_col[None, :], far).min(axis=1))
        new_col = np.minimum(at_col, np.where(part, new_row[:, None], far).min(axis=0))
        if (new_row == root[rows]).all() and (new_col == root[split + cols]).all():
            break
        root[rows], root[split + cols] = new_row, new_col
    first = np.zeros(len(name), np.int64)
    first[name[::-1]] = np.arange(len(name))[::-1]
    linked = np.concatenate([part.any(axis=1), part.any(axis=0)])
    keep = np.concatenate([rows, split + cols])[linked]
    return pa.table({"rep": rep.take(pa.array(keep)), "links": pa.array(counts[linked].astype(np.int64)),
                     "joined": rep.take(pa.array(first[root[keep]]))})


def links(distinct: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links among distinct vectors: per tile and linked vector, how many rows it links to.

    ``distinct`` has ``rep`` (a unique id), ``copies`` (the rows it stands for) and ``vector``.
    Returns ``rep``, ``links`` (to be summed over a vector's rows) and ``joined``: a vector to which
    links connect it. The links of one vector are counted once each.
    """
    rows = distinct.count()
    kinds = dict(distinct.dtypes)
    empty = distinct.sparkSession.createDataFrame(
        [], f"rep {kinds['rep']}, links bigint, joined {kinds['rep']}")
    if not rows:
        return empty
    cells = min(MAX_PIVOTS, -(-rows // cell_rows))
    chosen = distinct.orderBy(F.xxhash64("rep")).limit(cells).select("vector").toArrow()
    pivots = _matrix(chosen.column("vector").combine_chunks())
    radius = math.sqrt(2 - 2 * min_cosine)
    tiles = _tiles(_homes(distinct, pivots), len(pivots), radius, cell_rows)
    return tiles.groupBy("cell", "i", "j").applyInArrow(
        lambda table: _compare(table, min_cosine), empty.schema)


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links of every vector at cosine ``min_cosine`` or more, computed in double precision.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept`` (whether that
    is its own id). Vectors that are NULL, empty, zero or hold NULL or non-finite components link
    with nothing, and neither do those with a NULL id. Vectors of different lengths never link. Ids are
    unique. An empty table gives an empty one; other columns are ignored.

    Equal vectors are compared once and counted by their number. The join is exact for any data, but
    cells only spare comparisons where vectors cluster: without clusters, every distance in high
    dimensions is alike, every vector reaches every cell, and the work grows with the square of the
    distinct vectors, spread evenly over tiles of bounded size.
    """
    given = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    linkable = usable("vector") & F.col("vec_id").isNotNull()
    sound = given.where(linkable)
    distinct = materialize(sound.groupBy("vector").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    lengths = [r["length"] for r in distinct.groupBy(F.size("vector").alias("length")).count().collect()]
    by_length = [links(distinct.where(F.size("vector") == length), min_cosine, cell_rows) for length in lengths]
    found = materialize(reduce(DataFrame.unionByName, by_length, links(distinct.limit(0))), "vector-links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("rep").alias("a"), F.col("joined").alias("b")))
    groups = (distinct.join(counts, "rep", "left").join(roots, distinct["rep"] == roots["node"], "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "rep").alias("component_id")))
    # Comparing vectors is slow, so rows are sorted by a checksum first; equal vectors have equal ones.
    checksum = F.xxhash64("vector").alias("checksum")
    linked = sound.select("*", checksum).join(groups.select("*", checksum), ["checksum", "vector"]).select(
        "vec_id", "n_links", "component_id")
    alone = given.where(~linkable).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
