"""Accepting and rejecting pages by their URL.

Rules decide the URLs that they fit. They also supply examples: one character model learns the URLs
that rules accept, another those that rules reject. Every other URL is judged by how much likelier
one model finds it than the other, per character, against a threshold set on the labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import blocks, by_blocks

ALLOW, BLOCK = "allow", "block"
# URLs per verdict that the character models are fitted on, about; and the longest among them, in bytes.
FIT_URLS = 20_000
FIT_BYTES = 2048
# Bytes of context from which a character is predicted at most.
LONGEST_CONTEXT = 5
# Steps per unit of log-likelihood in which differences are counted when the threshold is set.
SCORE_STEPS = 200
# The lowest threshold is taken that comes this close to the best one, so unknown URLs tend to stay.
TOLERANCE = 0.02


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    text: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, below = self.text.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class CharacterModel:
    """Byte sequences of all orders up to the longest context, each smoothed by the next shorter one.

    A byte's probability after a context is interpolated with its probability after the context
    without its first byte, weighted by how many different bytes have followed (Witten and Bell).
    """

    def __init__(self, urls: pa.Array):
        self.grams, self.contexts = [], []
        text, inside = _laid_out(urls)
        for order in range(LONGEST_CONTEXT + 1):
            gram, count = np.unique(_grams(text, order)[inside], return_counts=True)
            context, first = np.unique(gram >> np.uint64(8), return_index=True)
            kinds = np.diff(np.append(first, len(gram)))
            self.grams.append((gram, count))
            self.contexts.append((context, np.add.reduceat(count, first) if len(first) else count, kinds))

    def log_probability(self, text: np.ndarray, inside: np.ndarray) -> np.ndarray:
        chance = np.full(int(inside.sum()), 1 / 256)
        for order in range(LONGEST_CONTEXT + 1):
            gram = _grams(text, order)[inside]
            seen = _look_up(self.grams[order][0], gram, self.grams[order][1])
            total = _look_up(self.contexts[order][0], gram >> np.uint64(8), self.contexts[order][1])
            kinds = _look_up(self.contexts[order][0], gram >> np.uint64(8), self.contexts[order][2])
            chance = np.where(total > 0, (seen + kinds * chance) / np.maximum(total + kinds, 1), chance)
        return np.log(chance)


def _look_up(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _laid_out(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All URLs in one row of bytes with blanks between, and which bytes are to be predicted.

    Every URL is followed by one byte that ends it and by blanks that hide it from the next.
    """
    gap = b"\x03" + bytes(LONGEST_CONTEXT)
    joined = bytes(LONGEST_CONTEXT) + b"".join(u + gap for u in pc.fill_null(urls, "").cast(pa.binary()).to_pylist())
    text = np.frombuffer(joined, np.uint8)
    sizes = pc.fill_null(pc.binary_length(urls), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = LONGEST_CONTEXT + np.concatenate([[0], np.cumsum(sizes + len(gap))])[:-1]
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes + 1, -1)
    return text, np.cumsum(change)[:-1] > 0


def _grams(text: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, packed into one number."""
    packed = np.zeros(len(text), np.uint64)
    for back in range(order, -1, -1):
        packed <<= np.uint64(8)
        packed[back:] |= text[:len(text) - back]
    return packed


@dataclass
class UrlModel:
    """Character models of accepted and rejected URLs and the threshold between them."""

    accepted: CharacterModel
    rejected: CharacterModel
    threshold: float = 0.0

    def difference(self, urls: pa.Array) -> np.ndarray:
        """Per URL, the mean over its characters of accepted minus rejected log-likelihood."""
        text, inside = _laid_out(urls)
        gap = self.accepted.log_probability(text, inside) - self.rejected.log_probability(text, inside)
        sizes = pc.fill_null(pc.binary_length(urls), 0).to_numpy(zero_copy_only=False) + 1
        return np.bincount(np.repeat(np.arange(len(urls)), sizes), gap, len(urls)) / sizes


def fit(labelled: DataFrame, url: str = "url", verdict: str = "verdict", fit_urls: int = FIT_URLS) -> UrlModel:
    """Fit both character models to about ``fit_urls`` URLs each and set the threshold on all URLs.

    The sample takes URLs of at most ``FIT_BYTES`` bytes by a hash of their content. If one verdict
    has no URLs, its model knows only that all bytes are alike.
    """
    rows = labelled.select(F.col(url).alias("url"), (F.col(verdict) == ALLOW).alias("good")).where(
        "url is not null and good is not null")
    sizes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    share = F.when(F.col("good"), fit_urls / sizes.get(True, 1)).otherwise(fit_urls / sizes.get(False, 1))
    drawn = rows.where((F.octet_length("url") <= FIT_BYTES)
                       & (F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20))).toArrow().combine_chunks()
    good = drawn.column("good")
    pick = lambda mask: drawn.column("url").filter(mask).combine_chunks()
    model = UrlModel(CharacterModel(pick(good)), CharacterModel(pick(pc.invert(good))))
    sent = SparkSession.active().sparkContext.broadcast(model)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "url"):
            step = np.round(sent.value.difference(block.column("url")) * SCORE_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.column("good"), pa.array(step)], names=["good", "step"])

    counted = rows.mapInArrow(count, "good boolean, step int").groupBy("good", "step").count().collect()
    if len(sizes) == 2:
        steps = np.array(sorted({r["step"] for r in counted}))
        table = np.zeros((2, len(steps)))
        for r in counted:
            table[int(r["good"]), np.searchsorted(steps, r["step"])] += r["count"]
        # Share of rejected URLs below each step plus share of accepted URLs from it on.
        right = (np.cumsum(table[0]) - table[0]) / table[0].sum() + np.cumsum(table[1][::-1])[::-1] / table[1].sum()
        at = int(np.argmax(right >= right.max() - TOLERANCE))
        model.threshold = float(steps[at] + steps[max(at - 1, 0)]) / 2 / SCORE_STEPS
    return model


def judge(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """The verdict on every page's URL.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the longest rule
    that fits, else NULL), ``verdict`` and ``score`` (the mean log-likelihood difference per
    character). A URL that is NULL or has no ``://`` has an empty host and path, fits no rule and is
    left to the models. An empty table gives an empty one.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    fitting = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: len(r.text), reverse=True)])
    ruled = parts.withColumn("fits", fitting)
    model = fit(ruled.select("url", "fits.verdict"))
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def difference(urls: pa.Array) -> pa.Array:
        return by_blocks(urls, lambda part: pa.array(sent.value.difference(part)))

    scored = ruled.withColumn("score", difference("url"))
    by_model = F.when(F.col("score") >= model.threshold, ALLOW).otherwise(BLOCK)
    return scored.select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                         F.coalesce("fits.verdict", by_model).alias("verdict"), "score")
