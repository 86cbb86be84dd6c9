"""A prefix trie over conversations: which openings they share, and what sharing them saves.

Every conversation is a row of turn ids (128-bit digests of role and text). Spark puts the rows in
order over range shards; inside a shard, blocks of rows become padded matrices, in which a node of
the trie is a run of rows that agree in their first columns. A node that reaches the edge of a block
may go on in the next one, so only these nodes are put together again afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.versions import materialize

# Cells of one padded matrix; a longer conversation is a matrix of its own.
BLOCK_CELLS = 1 << 18
ID_BYTES = 16
NOTHING = hashlib.sha256(b"").hexdigest()

MEASURES = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_PARTS = pa.schema([
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    *[(name, pa.int64()) for name in MEASURES], ("ends_sha256", pa.string()),
    # Set for nodes at the edge of a block only: their key, and the members that end there.
    ("key", pa.binary()), ("ends", pa.list_(pa.int64())),
    ("parent_key", pa.binary()),  # set if the parent lies at the edge
    ("shard", pa.int64()), ("block", pa.int64()),
    # Set for the root: the first and the last conversation of the block.
    ("first", pa.binary()), ("first_sizes", pa.list_(pa.int64())), ("last", pa.binary())])
_PARTS_DDL = ("depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
              "n_leaves bigint, saved_bytes bigint, ends_sha256 string, key binary, ends array<bigint>, "
              "parent_key binary, shard bigint, block bigint, first binary, first_sizes array<bigint>, last binary")


def _prefix_keys(sequence: bytes) -> list[bytes]:
    """A digest of every prefix of a row of turn ids, from the empty one to the whole row."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(0, len(sequence), ID_BYTES):
        digest.update(sequence[at:at + ID_BYTES])
        keys.append(digest.digest())
    return keys


def _ids_digest(ids: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def block_nodes(conv: np.ndarray, sequences: list[bytes], sizes: np.ndarray, shard: int, block: int) -> pa.RecordBatch:
    """The trie nodes of one block of conversations, as far as the block alone shows them.

    ``sizes`` are the text bytes of all turns, one conversation after another.
    """
    count = len(conv)
    length = np.array([len(s) // ID_BYTES for s in sequences])
    width = int(length.max()) + 1  # column 0 is the root, column d the turn at depth d
    row = np.repeat(np.arange(count), length)
    column = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length) + 1
    ids = np.zeros((count, width, 2), np.uint64)
    ids[row, column] = np.frombuffer(b"".join(sequences), ">u8").reshape(-1, 2)
    text_bytes = np.zeros((count, width), np.int64)
    text_bytes[row, column] = sizes

    by_id = conv.view(np.uint64) ^ np.uint64(1 << 63)
    order = np.lexsort(np.vstack([by_id, ids.reshape(count, -1)[:, ::-1].T]))
    conv, ids, text_bytes, length = conv[order], ids[order], text_bytes[order], length[order]

    # changed[r, d]: row r differs from the row before in one of its first d turns.
    changed = np.ones((count, width), bool)
    changed[1:] = np.logical_or.accumulate((ids[1:] != ids[:-1]).any(axis=2), axis=1)
    present = np.arange(width) <= length[:, None]
    opens = changed & present
    ends_here = np.arange(width) == length[:, None]
    # Extensions follow the conversation they extend, so a leaf is followed by something else.
    leaf = np.append(changed[np.arange(1, count), length[:-1]], True)
    repeated = np.cumsum((text_bytes * ~opens)[:, ::-1], axis=1)[:, ::-1]
    children = np.zeros((count, width), np.int64)
    children[:, :-1] = opens[:, 1:]

    # Read column by column, every run of rows between two changes is one node (or padding).
    flat = changed.T.ravel()
    start = np.flatnonzero(flat)
    total = lambda cells: np.add.reduceat(np.broadcast_to(cells, (count, width)).T.ravel().astype(np.int64), start)
    depth, top = np.divmod(start, count)
    members = np.diff(np.append(start, flat.size))
    smallest = np.minimum.reduceat(np.broadcast_to(conv[:, None], (count, width)).T.ravel(), start)
    n_ends = total(ends_here)
    edge = (top == 0) | (top + members == count)
    parent = (np.cumsum(flat) - 1)[np.maximum(start - count, 0)]

    first, last = sequences[order[0]], sequences[order[-1]]
    keys_first, keys_last = _prefix_keys(first), _prefix_keys(last)
    key_of = lambda node: (keys_first if top[node] == 0 else keys_last)[depth[node]]
    nodes = np.flatnonzero(present.T.ravel()[start])
    key, ends, digest, parent_key = ([None] * len(nodes) for _ in range(4))
    for at in np.flatnonzero(edge[nodes] | (n_ends[nodes] > 0)).tolist():
        node = nodes[at]
        ended = conv[top[node]:top[node] + n_ends[node]]
        if edge[node]:
            key[at], ends[at] = key_of(node), ended
        else:
            digest[at] = _ids_digest(ended.tolist())
    for at in np.flatnonzero(edge[parent[nodes]] & (depth[nodes] > 0)).tolist():
        parent_key[at] = key_of(parent[nodes[at]])
    none = [None] * (len(nodes) - 1)  # the root is the first node
    columns = [depth[nodes], smallest[nodes], np.ma.masked_array(smallest[parent[nodes]], depth[nodes] == 0),
               members[nodes], total(children)[nodes], total(leaf[:, None])[nodes], total(repeated)[nodes],
               digest, key, ends, parent_key, np.full(len(nodes), shard), np.full(len(nodes), block),
               [first, *none], [text_bytes[0, 1:length[0] + 1], *none], [last, *none]]
    return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, _PARTS)], schema=_PARTS)


def _shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, block = TaskContext.get().partitionId(), 0
    for batch in batches:
        sequences, sizes = batch.column("sequence"), batch.column("sizes")
        length = np.array([len(s) for s in sizes.to_pylist()]) if batch.num_rows else np.zeros(0, int)
        start = 0
        while start < batch.num_rows:
            widest = np.maximum.accumulate(length[start:] + 1)
            stop = start + max(1, int(np.searchsorted(widest * np.arange(1, len(widest) + 1), BLOCK_CELLS, "right")))
            part = slice(start, stop)
            yield block_nodes(batch.column("conv_id").to_numpy(zero_copy_only=False)[part],
                              sequences.slice(start, stop - start).to_pylist(),
                              sizes.slice(start, stop - start).flatten().to_numpy(zero_copy_only=False), shard, block)
            start, block = stop, block + 1


def _seams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring blocks count twice or miss along the opening that they share.

    Reads the first and last conversation of every block in order. The nodes of the shared opening
    are one child and, if the earlier conversation is all opening, one leaf too many, and each of
    their texts is repeated once more than either block saw.
    """
    before = None
    for batch in batches:
        for row in batch.to_pylist():
            first = row["first"]
            if before is not None:
                shared, limit = 0, min(len(before), len(first)) // ID_BYTES
                while shared < limit and (before[shared * ID_BYTES:(shared + 1) * ID_BYTES]
                                          == first[shared * ID_BYTES:(shared + 1) * ID_BYTES]):
                    shared += 1
                depth = np.arange(shared + 1)
                size = np.array([0, *row["first_sizes"][:shared]], np.int64)
                ended = int(len(before) == shared * ID_BYTES)
                yield pa.RecordBatch.from_arrays([
                    pa.array(_prefix_keys(first[:shared * ID_BYTES]), pa.binary()),
                    pa.array(-(depth < shared).astype(np.int64)), pa.array(np.full(shared + 1, -ended)),
                    pa.array(np.cumsum(size[::-1])[::-1])], names=["key", "n_children", "n_leaves", "saved_bytes"])
            before = row["last"]


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of the ids that end there, read piece by piece in ascending order."""
    key, digest = None, None
    as_batch = lambda: pa.RecordBatch.from_arrays(
        [pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])
    for batch in batches:
        for node, ends in zip(batch.column("key").to_pylist(), batch.column("ends")):
            text = ",".join(map(str, ends.as_py())).encode()
            if node == key:
                digest.update(b"," + text)
            else:
                if key is not None:
                    yield as_batch()
                key, digest = node, hashlib.sha256(text)
    if key is not None:
        yield as_batch()


def _sequences(messages: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its turn ids one after another, and the text bytes of every turn."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    turns = messages.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct(F.col("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("opening"),
                 F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("id"),
                 F.octet_length(text).cast("bigint").alias("size")).alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).alias("turn")))
    # collect_list leaves out the NULL that only says that a conversation exists.
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("sequence"),
                          F.col("turns.size").alias("sizes"))


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``messages`` as a node of a trie.

    ``messages`` has the columns ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. Turns are
    in order of ``turn``, NULL first, then of role and text; a NULL role or text is empty; messages
    without a conversation are left out. ``conversations`` may name ids that have no messages.

    Returns one row per node: ``conv_id`` (its smallest member), ``depth`` (turns of the opening),
    ``parent_conv_id``, ``n_convs`` (members: conversations that start this way), ``n_children``,
    ``n_leaves`` (nodes without children at or below it), ``saved_bytes`` (text that need not be
    stored or processed again at or below it, as its members share it) and ``ends_sha256`` (a digest
    of the ids, ascending and comma-joined, of members that are over here). The root has depth 0.
    Without any conversation there is no node.

    A task holds one conversation's turn ids at least (24 bytes a turn), but never its texts.
    """
    sorted_rows = _sequences(messages, conversations).repartitionByRange("sequence", "conv_id") \
        .sortWithinPartitions("sequence", "conv_id")
    parts = materialize(sorted_rows.mapInArrow(_shard_nodes, _PARTS_DDL), "trie-parts")
    at_edge = parts.where("key is not null")

    # One row per block passes through a single task.
    blocks = at_edge.where("depth = 0").select("shard", "block", "first", "first_sizes", "last")
    seams = blocks.repartition(1).sortWithinPartitions("shard", "block").mapInArrow(
        _seams, "key binary, n_children bigint, n_leaves bigint, saved_bytes bigint")
    pieces = at_edge.select("key", "parent_key", "depth", "conv_id", *MEASURES).unionByName(
        seams, allowMissingColumns=True)
    whole = pieces.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in MEASURES])
    digests = at_edge.where(F.size("ends") > 0).select("key", "shard", "block", "ends").repartition("key") \
        .sortWithinPartitions("key", "shard", "block").mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    joined = materialize(whole.join(digests, "key", "left"), "trie-edges")

    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inner = parts.where("key is null")
    rest = ["depth", "conv_id", *MEASURES, "ends_sha256"]
    below_edge = inner.where("parent_key is not null").select("parent_key", *rest).unionByName(
        joined.select("parent_key", *rest)).join(parents, "parent_key", "left")
    nodes = below_edge.select(F.col("above").alias("parent_conv_id"), *rest).unionByName(
        inner.where("parent_key is null").select("parent_conv_id", *rest))
    return nodes.select("conv_id", "depth", "parent_conv_id", *MEASURES,
                        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
