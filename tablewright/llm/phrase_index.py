"""Benchmark decontamination with a positional inverted index over the training texts.

The index is partitioned by document: each stored row covers a block of whole documents and lists,
for every term in it, the places where the term occurs. A term's postings are thereby spread over
all blocks, however common it is, and each block answers a phrase on its own: it takes the postings
of the phrase's rarest term, shifts them to where the phrase would start, and keeps the starts that
the next rarest terms confirm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import ALPHANUMERIC, blocks, hashed_vocabulary, split_words
from tablewright.sources.versions import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text that are matched at once; a larger benchmark takes several passes.
PASS_BYTES = 4 << 20
# Bytes of text in one row of the index; more of them repeat fewer terms but take more memory.
INDEX_BYTES = 2 << 20
# Places of rarest words that are looked at together.
CANDIDATES = 1 << 18
FOUND = ["exact_words", "exact_items", "hit_words", "items"]


def _post(texts: pa.Array) -> dict[str, np.ndarray]:
    """The postings of one block: terms by ascending hash, and each term's places in ascending order."""
    ends, words = split_words(texts, ALPHANUMERIC)
    codes, _, hashes = hashed_vocabulary(words)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    places = np.argsort(rank[codes], kind="stable").astype(np.int32)
    return {"doc_ends": ends[1:], "terms": hashes[order], "places": places,
            "term_ends": np.cumsum(np.bincount(rank[codes], minlength=len(order)))}


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of every word of every text, one row per block of documents.

    ``doc_ids`` are the block's documents and ``doc_ends`` where each ends among the block's words;
    ``terms`` are 64-bit hashes, ``places`` the positions of all terms one after another, and
    ``term_ends`` where each term's places end. The number lists are packed little-endian arrays of
    64-bit (``doc_ends``, ``terms``, ``term_ends``) and 32-bit (``places``) integers.
    """
    packed = ("doc_ends", "terms", "term_ends", "places")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, INDEX_BYTES):
            lists = _post(block.column(text))
            ids = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(doc_id))
            yield pa.RecordBatch.from_arrays(
                [ids] + [pa.array([lists[name].tobytes()], pa.binary()) for name in packed],
                names=["doc_ids", *packed])

    kind = docs.schema[doc_id].dataType.simpleString()
    index = docs.select(doc_id, text).mapInArrow(
        run, f"doc_ids array<{kind}>, " + ", ".join(f"{name} binary" for name in packed))
    return materialize(index.withColumn("block", F.monotonically_increasing_id()), "phrase-index")


class Phrases:
    """The windows of benchmark items: ``width`` consecutive words, or a shorter item as a whole."""

    def __init__(self, texts: pa.Array, width: int):
        offsets, words = split_words(texts, ALPHANUMERIC)
        codes, _, self.terms = hashed_vocabulary(words)
        sizes = np.diff(offsets)
        per_item = np.where(sizes > 0, np.maximum(sizes - width, 0) + 1, 0)
        self.item = np.repeat(np.arange(len(sizes)), per_item)
        within = np.arange(len(self.item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        self.length = np.minimum(sizes[self.item], width)
        places = np.arange(width)[None, :]
        self.used = places < self.length[:, None]
        at = (offsets[:-1][self.item] + within)[:, None] + np.where(self.used, places, 0)
        self.words = codes[at] if len(self.item) else np.zeros((0, width), np.int32)


def find(phrases: Phrases, terms: np.ndarray, term_ends: np.ndarray, places: np.ndarray,
         doc_ends: np.ndarray, slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where phrases occur in one block: window numbers, and the places of each window's words.

    With ``slack`` zero these are exact phrases. Otherwise every word may lie up to ``slack`` words
    from its place in the phrase (a proximity match); the nearest occurrence counts, and no two words
    share one. All words lie in one document. Unused places are -1.
    Matches come in portions, as common words can have very many.
    """
    if not len(terms) or not len(phrases.item):
        return
    slot = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    starts = np.concatenate([[0], term_ends[:-1]])
    count = np.where(terms[slot] == phrases.terms, (term_ends - starts)[slot], 0)
    often = np.where(phrases.used, count[phrases.words], np.iinfo(np.int64).max)
    windows = np.flatnonzero(often.min(axis=1) > 0)
    if not len(windows):
        return
    # All postings as one ascending list of (term, place) numbers.
    size = int(doc_ends[-1]) + 1
    postings = np.repeat(np.arange(len(terms)) * size, term_ends - starts) + places
    first_places = np.concatenate([[0], doc_ends])
    before = np.cumsum(often[windows].min(axis=1)) // CANDIDATES
    for window in np.split(windows, np.flatnonzero(np.diff(before)) + 1):
        order = np.argsort(often[window], axis=1, kind="stable")
        rarest = slot[phrases.words[window, order[:, 0]]]
        shifts = 2 * slack + 1  # the phrase may start so many places around where the rarest word puts it
        many = (term_ends - starts)[rarest] * shifts
        row = np.repeat(np.arange(len(window)), many)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        anchor = places[starts[rarest][row] + nth // shifts].astype(np.int64)
        start = anchor - order[row, 0] + nth % shifts - slack
        doc = np.searchsorted(doc_ends, anchor, side="right")
        low, high = first_places[doc], doc_ends[doc] - 1
        at = np.full((len(row), order.shape[1]), -1)
        at[np.arange(len(row)), order[row, 0]] = anchor
        for step in range(1, order.shape[1]):
            if not len(row):
                break
            offset = order[row, step]
            used = phrases.used[window[row], offset]
            term, wanted = slot[phrases.words[window[row], offset]] * size, start + offset
            after = np.searchsorted(postings, term + wanted)
            following = postings[np.minimum(after, len(postings) - 1)] - term
            place = following
            if slack:
                earlier = postings[np.maximum(after - 1, 0)] - term
                inside = lambda x: (x >= low) & (x <= high)
                place = np.where(inside(following) & ~(inside(earlier) & (wanted - earlier <= following - wanted)), following, earlier)
            kept = ~used | ((np.abs(place - wanted) <= slack) & (place >= low) & (place <= high))
            at[np.arange(len(row)), offset] = np.where(used, place, -1)
            row, start, low, high, at = row[kept], start[kept], low[kept], high[kept], at[kept]
        if slack and len(row):
            ordered = np.sort(at, axis=1)
            apart = ((ordered[:, 1:] != ordered[:, :-1]) | (ordered[:, 1:] < 0)).all(axis=1)
            row, at = row[apart], at[apart]
        yield window[row], at


def _match_pass(index: DataFrame, items: pa.Table, width: int, slack: int) -> DataFrame:
    """Hit words and matched items of every indexed document for the items of one pass."""
    phrases = Phrases(items.column("text").combine_chunks(), width)
    names = items.column("item_id").combine_chunks()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                packed = {name: np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in (
                    ("doc_ends", np.int64), ("terms", np.uint64), ("term_ends", np.int64), ("places", np.int32))}
                ids, ends = batch.column("doc_ids")[row].values, packed["doc_ends"]
                firsts = np.concatenate([[0], ends[:-1]])
                ragged = lambda owner, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(
                    owner, np.arange(len(ids) + 1)).astype(np.int32)), values)
                hit, exact = np.zeros((2, int(ends[-1])), bool)
                pairs, exact_pairs = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
                for window, at in find(phrases, slack=slack, **packed):
                    owner = np.stack([np.searchsorted(ends, at.max(axis=1), side="right"), phrases.item[window]], axis=1)
                    whole = ((at[:, 1:] == at[:, :-1] + 1) | (at[:, 1:] < 0)).all(axis=1)
                    hit[at[at >= 0]] = True
                    exact[at[whole][at[whole] >= 0]] = True
                    pairs.append(np.unique(owner, axis=0))
                    exact_pairs.append(np.unique(owner[whole], axis=0))
                lists = []
                for words, found in ((exact, exact_pairs), (hit, pairs)):
                    places, (doc, item) = np.flatnonzero(words), np.unique(np.concatenate(found), axis=0).T
                    doc_of = np.searchsorted(ends, places, side="right")
                    lists += [ragged(doc_of, pa.array((places - firsts[doc_of]).astype(np.int32))),
                              ragged(doc, names.take(pa.array(item)))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ids), batch.column("block")[row].as_py())),
                    pa.array(np.arange(len(ids), dtype=np.int32)), ids, pa.array(ends - firsts),
                    *lists], names=["block", "row", "doc_id", "n_words", *FOUND])

    doc_kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    item_kind = "string" if pa.types.is_string(names.type) else "bigint"
    return index.mapInArrow(run, f"block bigint, row int, doc_id {doc_kind}, n_words bigint, "
                                 f"exact_words array<int>, exact_items array<{item_kind}>, "
                                 f"hit_words array<int>, items array<{item_kind}>")


def match(index: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
          width: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Every indexed document with the benchmark passages that occur in it.

    Returns one row per document: ``doc_id``, ``n_words``, ``hit_words`` (ascending positions of the
    words in an occurrence of a window) and ``items`` (the distinct ids, BIGINT or STRING, of items
    with an occurring window; NULL ids count for hits but are not listed), and the same of exact
    occurrences alone as ``exact_words`` and ``exact_items``. A window is
    ``width`` consecutive words of an item; an item with fewer words, but not none, is one window.
    ``slack`` above zero finds proximity matches as ``find`` describes.
    """
    kind = "string" if benchmark.schema[item_id].dataType.simpleString() == "string" else "bigint"
    items = benchmark.where(F.length(text) > 0).select(
        F.col(item_id).cast(kind).alias("item_id"), F.col(text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = None
    for number in range(passes):
        one = _match_pass(index, items.where(part == number).toArrow(), width, slack)
        found = one if found is None else found.unionByName(one)
    if passes > 1:
        together = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        found = found.groupBy("block", "row", "doc_id", "n_words").agg(*map(together, FOUND))
    named = lambda items: F.array_distinct(F.filter(items, lambda x: x.isNotNull())).alias(items)
    return found.select("doc_id", "n_words", "hit_words", named("items"), "exact_words", named("exact_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that repeat a window of a benchmark item; all columns are kept."""
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    found = match(build_index(docs.select(key.alias("key"), F.col(text).alias("text")), "key", "text"),
                  benchmark, width=width)
    hit = materialize(found.where(F.size("hit_words") > 0).select(
        F.col("doc_id.id").alias("__id"), F.col("doc_id.text_hash").alias("__hash")), "contaminated-documents")
    return docs.join(hit, F.col(doc_id).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__hash")), "left_anti")
