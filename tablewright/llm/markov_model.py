"""A hidden Markov language model over the words of a corpus.

Latent states emit symbols: each of the most frequent words is a symbol of its own, and all other
words share one symbol per class of word endings. Within its class a word is drawn by its own count,
which Spark keeps in a table that grows with the corpus. The states are trained with Baum-Welch: every
partition adds up its expected transitions and emissions, and the sums give the next model. The scaled
forward recursion then yields the exact probability of each whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import blocks, hashed_vocabulary, split_words
from tablewright.sources.versions import materialize

STATES = 8
FREQUENT_WORDS = 64_000
ENDING_CLASSES = 1024
ENDING_LETTERS = 3
SYMBOLS = 1 + FREQUENT_WORDS + ENDING_CLASSES  # symbol 0 ends a text
SMOOTHING = 0.1
# Tokens that the first model is trained on, taken from all texts in windows of so many tokens, and its
# passes over them; then passes over the corpus.
FIRST_TOKENS = 400_000
FIRST_WINDOW = 1024
FIRST_PASSES = 25
CORPUS_PASSES = 2
# Training follows stretches of this many tokens, so many of them at once.
STRETCH = 64
SIDE_BY_SIDE = 4096
# Weight of the overall symbol frequencies in each state's emissions, in tokens.
PRIOR_TOKENS = 200.0
# Slices in which expected emissions travel between tasks.
SLICES = 64


@dataclass
class Vocabulary:
    """What is known of the training tokens besides the counts of rare words."""

    frequent: np.ndarray  # ascending hashes
    counts: np.ndarray  # of the frequent words
    class_tokens: np.ndarray  # tokens and distinct words of each class of rare words
    class_words: np.ndarray
    texts: int

    @property
    def tokens(self) -> int:
        return int(self.counts.sum() + self.class_tokens.sum()) + self.texts

    @property
    def distinct(self) -> int:
        return int(len(self.counts) + self.class_words.sum()) + (self.texts > 0)

    def frequencies(self) -> np.ndarray:
        """Smoothed share of every symbol among the training tokens."""
        counts = np.zeros(SYMBOLS)
        counts[0] = self.texts
        counts[1:1 + len(self.counts)] = self.counts
        counts[1 + FREQUENT_WORDS:] = self.class_tokens
        return (counts + SMOOTHING) / (counts + SMOOTHING).sum()


@dataclass
class MarkovModel:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # (SYMBOLS, STATES)

    def log_likelihood(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log10 probability of each sequence by the scaled forward recursion.

        All sequences advance together, the longest first, so those still running stay in front.
        """
        starts = np.concatenate([[0], ends[:-1]])
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        running = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
        total, state = np.zeros(len(ends)), None
        for at, count in enumerate(running.tolist()):
            ahead = self.start if state is None else state[:count] @ self.move
            state = ahead * self.emit[symbols[starts[:count] + at]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:count] += np.log10(scale)
        out = np.empty(len(ends))
        out[order] = total
        return out


def _transfers(model: MarkovModel, emitted: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """What each stretch makes of the states before it: one matrix per stretch, up to a factor."""
    states = len(model.start)
    product = np.tile(np.eye(states), (emitted.shape[1], 1, 1))
    for at, (emission, opening) in enumerate(zip(emitted, opens)):
        begin = np.flatnonzero(opening)  # here the states before decide nothing from now on
        weight = product[begin].sum(axis=2, keepdims=True)
        product = (product.reshape(-1, states) @ model.move).reshape(product.shape)
        product[begin] = weight * model.start
        product *= emission[:, None]
        if at % 16 == 15:  # long before numbers get too small
            product /= product.sum(axis=(1, 2), keepdims=True)
    return product / product.sum(axis=(1, 2), keepdims=True)


def _expect(model: MarkovModel, symbols: np.ndarray, ends: np.ndarray):
    """Expected starts, transitions and emissions of whole texts.

    Texts lie one after another in stretches that are worked through side by side. The states that
    enter a stretch from the left, and what follows it on the right, are found first, from one matrix
    per stretch, so the counts are those of following every text from end to end.
    """
    pad = -len(symbols) % STRETCH
    first = np.zeros(len(symbols) + pad, bool)
    first[np.concatenate([[0], ends[:-1]])] = True
    first[len(symbols):] = True
    grid = np.concatenate([symbols, np.zeros(pad, symbols.dtype)]).reshape(-1, STRETCH).T
    opens = first.reshape(-1, STRETCH).T
    real = (np.arange(len(first)) < len(symbols)).reshape(-1, STRETCH).T
    parts = [slice(at, at + SIDE_BY_SIDE) for at in range(0, grid.shape[1], SIDE_BY_SIDE)]
    transfers = np.concatenate([_transfers(model, model.emit[grid[:, p]], opens[:, p]) for p in parts])
    entering, following = np.empty((2, len(transfers), len(model.start)))
    state, rest = model.start, np.ones(len(model.start))
    for at, back in enumerate(range(len(transfers) - 1, -1, -1)):
        if at % 64 == 0:  # long before numbers get too small
            state, rest = state / state.sum(), rest / rest.sum()
        entering[at], following[back] = state, rest
        state, rest = state @ transfers[at], transfers[back] @ rest
    entering /= entering.sum(axis=1, keepdims=True)
    sums = [_expect_stretches(model, grid[:, p], opens[:, p], real[:, p], entering[p], following[p]) for p in parts]
    return tuple(map(sum, zip(*sums)))


def _expect_stretches(model: MarkovModel, grid, opens, real, entering, following):
    """Expected counts of stretches, given the states before and the likelihood of what follows."""
    emitted = model.emit[grid]
    ahead, scales = np.empty_like(emitted), np.empty(grid.shape)
    for t in range(STRETCH):
        before = (entering if t == 0 else ahead[t - 1]) @ model.move
        ahead[t] = np.where(opens[t][:, None], model.start, before) * emitted[t]
        scales[t] = ahead[t].sum(axis=1)
        ahead[t] /= scales[t][:, None]
    starts, moves = np.zeros(len(model.start)), np.zeros_like(model.move)
    back = following / (ahead[-1] * following).sum(axis=1, keepdims=True)
    for t in range(STRETCH - 1, -1, -1):
        weight = ahead[t] * back
        weight /= weight.sum(axis=1, keepdims=True)
        starts += weight[opens[t] & real[t]].sum(axis=0)
        after = emitted[t] * back / scales[t][:, None]
        kept = (~opens[t] & real[t])[:, None]
        moves += model.move * (((ahead[t - 1] if t else entering) * kept).T @ after)
        back = np.where(opens[t][:, None], 1.0, after @ model.move.T)
        ahead[t] = weight * real[t][:, None]
    flat = grid.ravel()
    emissions = np.stack([np.bincount(flat, ahead[:, :, k].ravel(), len(model.emit)) for k in range(ahead.shape[2])], axis=1)
    return starts, moves, emissions


def _maximise(starts, moves, emissions, frequencies: np.ndarray) -> MarkovModel:
    """The model that expected counts make likeliest, smoothed so that nothing is impossible."""
    emissions = emissions + PRIOR_TOKENS * frequencies[:, None]
    return MarkovModel((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
                       emissions / emissions.sum(axis=0))


def count_words(texts: DataFrame) -> DataFrame:
    """Count every word of the column ``text``: its 64-bit hash ``word``, its ``ending`` class and ``n``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            codes, hashes, endings = _hashed(split_words(block.column("text"))[1])
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), pa.array(endings),
                pa.array(np.bincount(codes, minlength=len(hashes)))], names=["word", "ending", "n"])

    return texts.select("text").mapInArrow(run, "word bigint, ending int, n bigint").groupBy(
        "word", "ending").agg(F.sum("n").alias("n"))


def _hashed(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, distinct, hashes = hashed_vocabulary(words)
    letters = pc.utf8_slice_codeunits(pa.array(distinct, pa.binary()).cast(pa.string()), -ENDING_LETTERS, None)
    ending_codes, _, ending_hashes = hashed_vocabulary(letters)
    return codes, hashes, (ending_hashes[ending_codes] % np.uint64(ENDING_CLASSES)).astype(np.int32)


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Choose the most frequent words and sum up the rest by class; only these sums are collected."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    sums = counts.groupBy("ending").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect()
    tokens, words = np.zeros(ENDING_CLASSES, np.int64), np.zeros(ENDING_CLASSES, np.int64)
    for r in sums:
        tokens[r["ending"]], words[r["ending"]] = r["tokens"], r["words"]
    hashes, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    np.subtract.at(tokens, top.column("ending").to_numpy(), n)
    np.subtract.at(words, top.column("ending").to_numpy(), 1)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], tokens, words, texts)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with its ``text`` as symbols, and what can be said of it without rare words' counts.

    ``symbols`` packs 16-bit numbers; ``rare`` lists the hashes of rare words; ``n_tokens`` and
    ``n_known`` count tokens, ``base`` and ``inner`` add up the parts of the unigram probability and
    of the probability within classes that need no rare word's count, all in log10.
    """
    sent = SparkSession.active().sparkContext.broadcast(vocabulary)
    others = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = sent.value
        size = np.log10(v.tokens + SMOOTHING * (v.distinct + 1))
        in_class = np.log10(v.class_tokens + SMOOTHING * (v.class_words + 1))
        for block in blocks(batches, "text"):
            rows = block.num_rows
            offsets, words = split_words(block.column("text"))
            codes, hashes, endings = _hashed(words)
            at = np.minimum(np.searchsorted(v.frequent, hashes), max(len(v.frequent) - 1, 0))
            frequent = v.frequent[at] == hashes if len(v.frequent) else np.zeros(len(hashes), bool)
            symbol = np.where(frequent, 1 + at, 1 + FREQUENT_WORDS + endings).astype(np.uint16)
            known = np.log10(v.counts[at] + SMOOTHING) if len(v.counts) else np.zeros(len(hashes))
            base = np.where(frequent, known, 0.0) - size
            inner = np.where(frequent, 0.0, -in_class[endings])
            owner = np.repeat(np.arange(rows), np.diff(offsets))
            per_text = lambda values: np.bincount(owner, values[codes], rows)
            rare = ~frequent[codes]
            places = np.zeros(len(codes) + rows, np.uint16)
            places[np.arange(len(codes)) + owner] = symbol[codes]
            bounds = offsets + np.arange(rows + 1)
            yield pa.RecordBatch.from_arrays([block.column(f.name) for f in others] + [
                pa.Array.from_buffers(pa.binary(), rows, [
                    None, pa.py_buffer((2 * bounds).astype(np.int32).tobytes()), pa.py_buffer(places.tobytes())]),
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=rows))]).astype(np.int32)),
                    pa.array(hashes[codes[rare]].view(np.int64))),
                pa.array(np.diff(bounds)),
                pa.array((per_text(frequent.astype(float)) + (v.texts > 0)).astype(np.int64)),
                pa.array(per_text(base) + np.log10(v.texts + SMOOTHING) - size),
                pa.array(per_text(inner))],
                names=[*[f.name for f in others], "symbols", "rare", "n_tokens", "n_known", "base", "inner"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.select(*[f.name for f in others], "text").mapInArrow(
        run, kept + "symbols binary, rare array<bigint>, n_tokens bigint, n_known bigint, base double, inner double")


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16), np.cumsum(sizes, dtype=np.int64) // 2


def _portions(column: pa.Array, tokens: int = STRETCH * SIDE_BY_SIDE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``tokens`` tokens, or one text that is longer."""
    for part in blocks([pa.RecordBatch.from_arrays([column], names=["symbols"])], "symbols", 2 * tokens):
        yield _unpack(part.column("symbols"))


def train(encoded: DataFrame, vocabulary: Vocabulary, seed: int = 3) -> MarkovModel:
    """Train the states on all rows of ``encoded``.

    Passes over a small first portion part the states from each other; each later pass covers every
    row, and Spark adds up the expected counts of all partitions.
    """
    frequencies = vocabulary.frequencies()
    rng = np.random.default_rng(seed)
    emit = frequencies[:, None] * rng.uniform(0.5, 1.5, (SYMBOLS, STATES))
    model = MarkovModel(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
                        emit / emit.sum(axis=0))
    rows = encoded.count()
    if not rows:
        return model
    share = FIRST_TOKENS / max(vocabulary.tokens, 1)
    width = 2 * FIRST_WINDOW
    windows = encoded.select("row", "symbols", F.explode(F.sequence(
        F.lit(0), F.octet_length("symbols") - 1, F.lit(width))).alias("at"))
    first = windows.where(F.pmod(F.xxhash64("row", "at"), F.lit(1 << 20)) < share * (1 << 20)).select(
        F.substring("symbols", F.col("at") + 1, F.lit(width)).alias("symbols")).toArrow()
    if first.num_rows:
        symbols, ends = _unpack(first.column("symbols").combine_chunks())
        for _ in range(FIRST_PASSES):
            model = _maximise(*_expect(model, symbols, ends), frequencies)
    for _ in range(CORPUS_PASSES):
        model = _maximise(*_expect_all(encoded, model), frequencies)
    return model


def _expect_all(encoded: DataFrame, model: MarkovModel):
    """Expected counts over all partitions, summed slice by slice."""
    sent = SparkSession.active().sparkContext.broadcast(model)
    width = -(-SYMBOLS // SLICES)

    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            for symbols, ends in _portions(batch.column("symbols")):
                found = _expect(sent.value, symbols, ends)
                sums = found if sums is None else tuple(a + b for a, b in zip(sums, found))
        if sums is not None:
            parts = [np.vstack([sums[0], sums[1]])] + [
                sums[2][i * width:(i + 1) * width] for i in range(SLICES)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(parts), dtype=np.int32)),
                pa.array([p.astype(np.float32).tobytes() for p in parts], pa.binary())], names=["slice", "sums"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column("slice").to_pylist(), batch.column("sums").to_pylist()):
                values = np.frombuffer(sums, np.float32)
                totals[part] = totals.get(part, 0.0) + values.astype(np.float64)
        yield pa.RecordBatch.from_arrays([
            pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            names=["slice", "sums"])

    schema = "slice int, sums binary"
    summed = encoded.select("symbols").mapInArrow(expect, schema).repartition("slice").mapInArrow(add, schema)
    by_slice = {r["slice"]: np.frombuffer(r["sums"]).reshape(-1, STATES) for r in summed.collect()}
    return by_slice[0][0], by_slice[0][1:], np.concatenate([by_slice[i] for i in range(1, SLICES + 1)])


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all whole texts.

    Words are runs of characters other than ASCII white space with A-Z lower-cased; every text ends
    with one more token. Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word frequencies) and ``score`` (log10 probability under the trained model). A
    NULL text is empty. Without training rows all words are unknown. An empty table gives an empty one.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text).alias("text"))
    learned = given.where(~F.col("held_out"))
    counts = materialize(count_words(learned), "word-counts")
    vocabulary = learn_vocabulary(counts, learned.count())
    encoded = materialize(encode(given, vocabulary).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = train(encoded.where(~F.col("held_out")), vocabulary)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(sent.value.log_likelihood(*_unpack(symbols)))

    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_score"), F.count("n").alias("rare_known"))
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "base", "inner",
                            likelihood("symbols").alias("path"))
    both = scored.join(rare, "row", "left").fillna(0, ["rare_score", "rare_known"])
    return both.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.col("rare_score")).alias("base_score"),
        (F.col("path") + F.col("inner") + F.col("rare_score")).alias("score"))
