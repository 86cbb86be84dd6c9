"""A convolutional text classifier for toxic documents.

Every word has a small embedding: the sum of a vector for the hashed word and one for its hashed
first letters, so inflected forms of a known word are close to it. Filters over one, two and three
words slide along the whole text, each keeps its strongest response, and a linear layer turns these
into a probability. The network is trained in numpy on a bounded sample of labelled texts; a decision
threshold is then set for each language from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import ALPHANUMERIC, blocks, by_blocks, hashed_vocabulary, split_words

# A text is called toxic from this score on, whatever its language.
DECISION = 0.7
# Texts per label that the network is trained on, about; and the longest text among them, in bytes.
FIT_TEXTS = 1500
FIT_BYTES = 1 << 15
BUCKETS = 1 << 15
PREFIX_LETTERS = 4
EMBEDDING = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
TRAINING_STEPS = 18_000
# Share of a text's words hidden in each step, so that no single word decides.
HIDDEN_WORDS = 0.3
LEARNING_RATE = 0.1
# How many missed toxic texts one wrongly rejected text outweighs, as shares of their kind.
CLEAN_WEIGHT = 4
# Labelled texts of each kind that a language needs for a threshold of its own.
OWN_THRESHOLD_FROM = 20
# Steps in which scores are counted when thresholds are set.
SCORE_BINS = 400
# Frequent function words that tell a text's language for choosing its threshold.
FUNCTION_WORDS = {
    "de": "der die das und ist von zu den mit nicht für auf ein eine im dem des sich",
    "en": "the of and to in is that it for was on are as with his they at be this",
    "es": "el los las del que y en un una por con para no su se lo como más",
    "fr": "le les des et est dans qui que une pour pas au sur avec du ce il la",
}


@dataclass
class ToxicityModel:
    """Weights of the network and the threshold of each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (width, EMBEDDING, FILTERS)
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def respond(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """The network's log-odds of each text, and the text's language group."""
        codes, vectors, offsets, groups = _encode(texts, self.embedding)
        strongest = []
        bounds = np.stack([offsets[:-1], np.maximum(offsets[1:] - len(WIDTHS), offsets[:-1] + 1)], axis=1).ravel()
        for weights in self.filters:
            total = (vectors @ weights[0])[codes]
            for step in range(1, len(weights)):
                total[:-step] += (vectors @ weights[step])[codes[step:]]
            strongest.append(np.maximum.reduceat(total, bounds)[::2])
        return np.concatenate(strongest, axis=1) @ self.output + self.bias, groups

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 in which each language's threshold lies at ``DECISION``."""
        if not len(texts):
            return np.zeros(0)
        odds, groups = self.respond(texts)
        shift = np.array([self.thresholds.get(g, 0.0) for g in groups])
        level = np.log(DECISION / (1 - DECISION))
        return 1 / (1 + np.exp(-np.clip(odds - shift + level, -30, 30)))


def _buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's index among the distinct words, and their two embedding rows."""
    codes, distinct, hashes = hashed_vocabulary(words)
    names = pa.array(distinct, pa.binary()).cast(pa.string())
    prefix_codes, _, prefix_hashes = hashed_vocabulary(pc.utf8_slice_codeunits(names, 0, PREFIX_LETTERS))
    half = np.uint64(BUCKETS // 2)
    rows = np.stack([hashes % half, prefix_hashes[prefix_codes] % half + half], axis=1).astype(np.int64)
    return codes, rows.reshape(-1, 2), names


def _encode(texts: pa.Array, embedding: np.ndarray):
    """Words of a block as indices of vectors, with blank words after each text."""
    offsets, words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    codes, rows, names = _buckets(words)
    marks = {word: at for at, known in enumerate(FUNCTION_WORDS.values()) for word in known.split()}
    language = np.array([marks.get(name, -1) for name in names.to_pylist()], np.int64)
    vectors = np.concatenate([embedding[rows].sum(axis=1), np.zeros((1, embedding.shape[1]), np.float32)])
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    spoken = language[codes] if len(codes) else np.zeros(0, np.int64)
    votes = np.zeros((len(texts), len(FUNCTION_WORDS)), np.int64)
    np.add.at(votes, (owner[spoken >= 0], spoken[spoken >= 0]), 1)
    groups = np.array([*FUNCTION_WORDS, "other"], object)[np.where(votes.any(axis=1), votes.argmax(axis=1), -1)]
    padded = np.full(len(codes) + len(WIDTHS) * len(texts), len(vectors) - 1)
    padded[np.arange(len(codes)) + len(WIDTHS) * owner] = codes
    return padded, vectors.astype(np.float32), offsets + len(WIDTHS) * np.arange(len(offsets)), groups.tolist()


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network to labelled texts with stochastic gradient steps (Adagrad)."""
    rng = np.random.default_rng(seed)
    embedding = (rng.normal(0, 0.1, (BUCKETS, EMBEDDING))).astype(np.float32)
    filters = [rng.normal(0, 0.3, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
    output = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
    model = ToxicityModel(embedding, filters, output)
    offsets, words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    codes, rows, _ = _buckets(words)
    history = [np.full(x.shape, 1e-2, np.float32) for x in (*filters, output)]
    seen = np.full(BUCKETS, 1e-2, np.float32)
    blank = np.zeros((len(WIDTHS), EMBEDDING), np.float32)

    def step(weights: np.ndarray, slope: np.ndarray, past: np.ndarray) -> None:
        past += slope * slope
        weights -= LEARNING_RATE * slope / np.sqrt(past)

    for _ in range(-(-TRAINING_STEPS // len(toxic)) if len(toxic) else 0):
        for doc in rng.permutation(len(toxic)):
            at = rows[codes[offsets[doc]:offsets[doc + 1]]]
            at = at[rng.random(len(at)) >= HIDDEN_WORDS]
            if not len(at):
                continue
            vectors = np.concatenate([embedding[at].sum(axis=1), blank])
            peaks, places = [], []
            for weights in filters:
                total = sum(vectors[j:len(at) + j] @ weights[j] for j in range(len(weights)))
                places.append(total.argmax(axis=0))
                peaks.append(total.max(axis=0))
            pooled = np.concatenate(peaks)
            error = 1 / (1 + np.exp(-np.clip(pooled @ output + model.bias, -30, 30))) - toxic[doc]
            back = error * output
            step(output, error * pooled, history[-1])
            model.bias -= 0.02 * error
            for k, weights in enumerate(filters):
                part = back[k * FILTERS:(k + 1) * FILTERS]
                near = places[k][None, :] + np.arange(len(weights))[:, None]  # (width, FILTERS)
                to_words = part[None, :, None] * weights.transpose(0, 2, 1)
                step(weights, (part[None, :, None] * vectors[near]).transpose(0, 2, 1), history[k])
                inside = near < len(at)
                touched, slope = at[near[inside]], to_words[inside]
                for side in (0, 1):
                    np.add.at(seen, touched[:, side], (slope * slope).mean(axis=1))
                    pace = LEARNING_RATE / np.sqrt(seen[touched[:, side]])
                    np.add.at(embedding, touched[:, side], -pace[:, None] * slope)
    return model


def _thresholds(docs: DataFrame, labels: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """Per language, the log-odds that best part toxic from other texts among the labelled ones.

    Texts are scored where they lie; only ids and scores meet the labels.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            odds, groups = sent.value.respond(block.column("text"))
            step = np.clip(np.round(odds * 10), -SCORE_BINS, SCORE_BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(groups), pa.array(step)],
                                             names=["doc_id", "grp", "bin"])

    rated = docs.mapInArrow(rate, f"doc_id {dict(docs.dtypes)['doc_id']}, grp string, bin int")
    counted = rated.join(labels, "doc_id").groupBy("grp", "toxic", "bin").agg(F.count("*").alias("n")).collect()
    tables = {"all": np.zeros((2, 2 * SCORE_BINS + 1))}
    for r in counted:
        for name in (r["grp"], "all"):
            tables.setdefault(name, np.zeros((2, 2 * SCORE_BINS + 1)))[r["toxic"], r["bin"] + SCORE_BINS] += r["n"]
    best = {}
    for name in sorted(tables):
        clean, toxic = tables[name] if tables[name].sum(axis=1).min() >= OWN_THRESHOLD_FROM else tables["all"]
        # Weighed sum of the share of clean texts below and of toxic texts from each step on.
        right = np.cumsum(clean) - clean, np.cumsum(toxic[::-1])[::-1]
        quality = CLEAN_WEIGHT * right[0] / max(1, clean.sum()) + right[1] / max(1, toxic.sum())
        ties = np.flatnonzero(quality >= quality.max() - 1e-12)
        best[name] = float(ties[len(ties) // 2] - SCORE_BINS - 0.5) / 10
    return {g: best.get(g, best["all"]) for g in (*FUNCTION_WORDS, "other")}


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
        fit_texts: int = FIT_TEXTS) -> ToxicityModel:
    """Train on about ``fit_texts`` labelled texts of each kind, then set thresholds from all others.

    ``toxic`` in ``labels`` is 1 or 0; rows with another or no label teach nothing. The sample takes
    documents with texts of at most ``FIT_BYTES`` bytes by a hash of their id, and at most three
    quarters of all, so that thresholds rest on texts that the network has not seen. Without labels of
    both kinds there is nothing to tell apart, and the model finds no text toxic.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marks = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, fit_texts / sizes.get(1, 1)).otherwise(fit_texts / sizes.get(0, 1))
    in_sample = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.least(share, F.lit(0.75)) * (1 << 20)
    # The sample's ids are few by construction, so the texts need not move to meet them.
    drawn = texts.where(F.octet_length("text").between(1, FIT_BYTES)).join(
        F.broadcast(marks.where(in_sample)), "doc_id").select("text", "toxic").toArrow()
    known = drawn.column("toxic").to_numpy()
    if len(np.unique(known)) < 2:
        silent = train(pa.array([], pa.string()), np.zeros(0))
        silent.thresholds = dict.fromkeys((*FUNCTION_WORDS, "other"), 1e3)
        return silent
    drawn = drawn.take(pc.sort_indices(drawn, [("text", "ascending"), ("toxic", "ascending")]))
    model = train(drawn.column("text").combine_chunks(), drawn.column("toxic").to_numpy())
    model.thresholds = _thresholds(texts, marks.where(~in_sample), model)
    return model


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The toxicity of a whole text from 0 to 1; from ``DECISION`` on the text counts as toxic.

    Every text has a score: one that is NULL or has no words is scored like blank words.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_blocks(texts, lambda part: pa.array(sent.value.score(part)))

    return score(text)
