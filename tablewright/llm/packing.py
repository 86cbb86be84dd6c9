"""Batches of training sequences with as little padding as possible.

Every sequence is padded to the boundary of its length bucket. Given the number of sequences of each
length, dynamic programming finds the boundaries with the least padding of all; batches that fit a
token budget then form inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.numbering import number_rows
from tablewright.sources.versions import materialize

CONTEXT_TOKENS = 2048
BUCKETS = 8
BATCH_TOKENS = 65_536


def count_tokens(text: str) -> Column:
    """Words between ASCII white space; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Up to ``buckets`` boundaries with the least total padding for ascending ``lengths``.

    Each boundary is one of the lengths and the last is the largest. Of equal solutions, the one with
    the smallest boundaries is taken.
    """
    size = len(lengths)
    if not size:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(np.float64)

    def padding(end: int) -> np.ndarray:
        """Padding of the buckets that end at one length, by the length they begin with."""
        return lengths[end] * (rows[end + 1] - rows[:end + 1]) - (tokens[end + 1] - tokens[:end + 1])

    least, choices = np.array([padding(end)[0] for end in range(size)]), []
    for _ in range(1, min(buckets, size)):
        before, choice = np.append(0.0, least), np.zeros(size, np.int64)
        for end in range(size):
            total = before[:end + 1] + padding(end)
            choice[end] = total.argmin()
            least[end] = total[choice[end]]
        choices.append(choice)
    ends, at = [size - 1], size - 1
    for choice in reversed(choices):
        if choice[at] == 0:
            break
        at = int(choice[at]) - 1
        ends.append(at)
    return [int(lengths[end]) for end in reversed(ends)]


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokens: Column | None = None,
         context: int = CONTEXT_TOKENS, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Cut all documents into sequences and put these into batches of similar length.

    A document of over ``context`` tokens becomes several sequences; one without tokens is an empty
    sequence, so every row of ``docs`` is in the result. Returns ``doc_id``, ``part`` (from 0),
    ``first_token``, ``n_tokens``, ``padded_tokens`` (the bucket's boundary), ``batch`` (from 0
    within the bucket) and ``slot`` (from 0 within the batch). A batch holds at most ``batch_tokens``
    padded tokens, or one sequence if that is longer. ``tokens`` counts a row's tokens, by default
    its words. An empty table gives an empty one.
    """
    counted = docs.select(F.col(doc_id).alias("doc_id"),
                          (count_tokens(text) if tokens is None else tokens).cast("bigint").alias("total"))
    last = F.greatest(F.ceil(F.col("total") / context) - 1, F.lit(0)).cast("int")
    sequences = materialize(
        counted.select("doc_id", "total", F.explode(F.sequence(F.lit(0), last)).alias("part")).select(
            "doc_id", "part", (F.col("part").cast("bigint") * context).alias("first_token"),
            F.least(F.col("total") - F.col("part").cast("bigint") * context, F.lit(context))
            .cast("int").alias("n_tokens")), "sequences")
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()  # context + 1 rows
    ends = best_boundaries(histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), buckets)
    bounds = F.array(*[F.lit(end) for end in ends or [0]])
    placed = sequences.withColumn("padded_tokens", F.array_min(F.filter(bounds, lambda b: b >= F.col("n_tokens"))))
    numbered = number_rows(placed, ["doc_id", "part", "first_token", "n_tokens"], ["padded_tokens"])
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_tokens", F.lit(1))), F.lit(1))
    return numbered.select(
        "doc_id", "part", "first_token", "n_tokens", "padded_tokens",
        F.floor(F.col("number") / per_batch).cast("bigint").alias("batch"),
        F.pmod(F.col("number"), per_batch).cast("int").alias("slot"))
