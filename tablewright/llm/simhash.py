"""Near-duplicate texts by SimHash fingerprints and deletion-variant signatures.

Two 64-bit fingerprints that differ in at most four bits differ in at most one bit in one of three
segments: if every segment differed in two, there would be six. So each fingerprint is filed, for
every bit, under its segment with that one bit replaced by a wildcard; fingerprints filed together
are candidates, and their full bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.components import components
from tablewright.llm.words import blocks, joined, split_words
from tablewright.sources.versions import materialize

MAX_DISTANCE = 4
SHINGLE_WORDS = 4
# First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Fingerprints of one signature that a task compares at once; a larger signature is cut into tiles.
TILE_ROWS = 1 << 15
# Signatures up to this many fingerprints are compared by shifting the whole block against itself.
SHORT_RUN = 16


def majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of the hashes; zero for none.

    Eight counters share a 64-bit word, one per byte, and are emptied before they can overflow.
    """
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 * 256):
        part = hashes[start:start + 255 * 256]
        rows = np.zeros(-(-len(part) // 255) * 255, np.uint64)
        rows[:len(part)] = part
        rows = rows.reshape(-1, 255)
        for bit in range(8):
            lanes = ((rows >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(axis=1)
            ones[bit::8] += lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def _fingerprint_block(texts: pa.Array, shingle: int) -> np.ndarray:
    offsets, words = split_words(texts)
    buffer, starts, ends = joined(words)
    digest = xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.uint64)
    for row, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if first == last:
            continue
        width = min(shingle, last - first)
        left = starts[first:last - width + 1].tolist()
        right = ends[first + width - 1:last].tolist()
        hashes = np.fromiter((digest(buffer[a:b], 42) for a, b in zip(left, right)), np.uint64, len(left))
        out[row] = majority_bits(hashes)
    return out


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its text replaced by a SimHash ``fingerprint`` (BIGINT, the 64 bits as they are).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; every shingle
    of ``shingle`` words counts as often as it occurs. A text with fewer words is one shingle; one
    without words, or NULL, has the fingerprint zero.
    """
    others = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*others, T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            values = _fingerprint_block(block.column(text), shingle).view(np.int64)
            columns = [block.column(f.name) for f in others] + [pa.array(values)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def _segment(start: int, width: int):
    return F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1)


def signatures(prints: DataFrame) -> DataFrame:
    """Every fingerprint under its 64 one-wildcard segment variants: ``signature``, ``fingerprint``.

    A signature holds the wildcard's bit number above the 22 bits of the segment.
    """
    variants = [(F.lit((start + bit) << 22) + _segment(start, width).bitwiseAND(~(1 << bit))).cast("int")
                for start, width in SEGMENTS for bit in range(width)]
    return prints.select(F.explode(F.array(*variants)).alias("signature"), "fingerprint")


def _tiled(filed: DataFrame, prints: DataFrame, tile_rows: int) -> DataFrame:
    """Cut signatures with over ``tile_rows`` fingerprints into tiles that cover all their pairs."""
    exact = [F.struct(F.lit(i).alias("i"), _segment(*s).alias("v")) for i, s in enumerate(SEGMENTS)]
    largest = (prints.select(F.explode(F.array(*exact)).alias("s")).groupBy("s").count()
               .agg(F.max("count")).first()[0])
    if not largest or 2 * largest <= tile_rows:  # a variant unites two segment values
        return filed.withColumn("tile", F.lit(0))
    crowded = filed.groupBy("signature").count().where(F.col("count") > tile_rows)
    parts = F.ceil(F.col("count") / (tile_rows // 2)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (
        F.least("own", other) * F.col("parts") + F.greatest("own", other)).cast("int"))
    return (filed.join(crowded.select("signature", parts.alias("parts")), "signature", "left")
            .fillna(1, ["parts"]).withColumn("own", own)
            .select("signature", "fingerprint", F.explode(tiles).alias("tile")))


def _near(a: np.ndarray, b: np.ndarray, wildcard: np.ndarray, distance: int) -> np.ndarray:
    """Whether pairs link, each pair under one variant of a segment only.

    Equal segments share all variants: they count under the wildcard at the segment's first bit.
    Others share the variant of the one bit in which they differ.
    """
    apart = a ^ b
    first = np.isin(wildcard, [start for start, _ in SEGMENTS])
    differs = ((apart >> wildcard.astype(np.uint64)) & np.uint64(1)) == 1
    return (first | differs) & (np.bitwise_count(apart) <= distance)


def _spanning(prints: np.ndarray, wildcard: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever is connected among many fingerprints, at most one per fingerprint."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _near(left, at, np.full(1, wildcard), distance)
            if near.any():
                found = left[near]
                yield np.full(len(found), at), found
                reached.extend(found)
                left = left[~near]


def link_filed(keys: np.ndarray, prints: np.ndarray, wildcards: np.ndarray,
               distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints sorted by ``keys``: all that connect the members of each key."""
    found = [(prints[:0], prints[:0])]
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    for start, size in zip(edges[:-1][sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        found.extend(_spanning(prints[start:start + size], int(wildcards[start]), distance))
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    at, shift = np.flatnonzero(short), 1
    while True:
        at = at[at + shift < len(keys)]
        at = at[keys[at] == keys[at + shift]]
        if not len(at):
            break
        hit = at[_near(prints[at], prints[at + shift], wildcards[at], distance)]
        found.append((prints[hit], prints[hit + shift]))
        shift += 1
    return tuple(np.concatenate(side) for side in zip(*found))


def links(prints: DataFrame, distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` holds distinct values in the column ``fingerprint``. ``distance`` is at most four,
    which three segments allow. Two fingerprints within the distance are always joined by a path of
    links, each of them within the distance; not every such pair is listed.
    """
    if not 0 <= distance <= 4:
        raise ValueError("three segments find distances up to four bits")
    filed = _tiled(signatures(prints), prints, tile_rows)
    dealt = (filed.select(F.shiftleft(F.col("signature").cast("long"), 32).bitwiseOR(
                F.col("tile").cast("long")).alias("key"), "fingerprint")
             .repartition("key").sortWithinPartitions("key"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(stop: int) -> pa.RecordBatch:
            a, b = link_filed(keys[:stop], held[:stop], keys[:stop] >> 54, distance)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            held = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            stop = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if stop:  # the last key may go on in the next batch
                yield linked(stop)
                keys, held = keys[stop:], held[stop:]
        if len(keys):
            yield linked(len(keys))

    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    distance: int = MAX_DISTANCE, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate class of every document, whatever its text.

    Returns one row per row of ``docs`` with every column but the text, ``fingerprint`` (BIGINT),
    ``component_id``: the smallest ``doc_id`` reachable over documents whose fingerprints differ in
    at most ``distance`` bits, itself included, and ``class``: the smallest fingerprint reachable,
    which names the class whatever the ids. Texts without words link like any others. NULL ids
    are passed over when the smallest is taken; a class of NULL ids only has the component NULL. An
    empty table gives an empty one. Columns of ``docs`` with these names are left out.

    Copies share a fingerprint and are compared once, so a group of copies costs one row.
    """
    clashing = {"fingerprint", "component_id", "class"} - {doc_id, text}
    marked = materialize(fingerprints(docs.drop(*clashing), text, shingle), "fingerprints")
    groups = materialize(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "fingerprint-groups")
    roots = components(links(groups.select("fingerprint"), distance))
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("class"))
    lowest = rooted.groupBy("class").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "class").select("fingerprint", "component_id", "class")
    return marked.join(named, "fingerprint").select(*marked.columns, "component_id", "class")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     distance: int = MAX_DISTANCE, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id.

    NULL ids come last; among equal ids the smallest hash of the text decides, and rows equal in both
    are repeats of which one stays. All columns are kept.
    """
    keys = {"id": F.col(doc_id), "text_hash": F.xxhash64(text)}
    slim = docs.select(*[key.alias(name) for name, key in keys.items()], F.col(text).alias("text"))
    classes = near_duplicates(slim, "id", "text", distance, shingle)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash"))
    chosen = materialize(classes.groupBy("class").agg(first.alias("first")).select(
        "first.id", "first.text_hash"), "kept-documents")
    def meet(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        ids = ids.select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"))
        return rows.join(ids, F.col(doc_id).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__hash")), how)

    kept = meet(docs, chosen, "left_semi")
    repeated = materialize(slim.groupBy("id", "text_hash").count().where("count > 1"), "repeated-documents")
    if repeated.isEmpty():
        return kept
    # Only the texts of repeated rows are compared.
    return meet(kept, repeated, "left_anti").unionByName(
        meet(kept, repeated, "left_semi").dropDuplicates([doc_id, text]))
