"""Language identification from words, with a fallback to character n-grams.

A word that the model knows is scored by its logarithmic frequency in every language. An unknown
word falls back to the longest character n-grams of it that are known, from five characters down to
one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import LETTERS, blocks, by_blocks, split_words

UNDETERMINED = "und"
# Texts per language that the model is fitted on, about; and the longest text among them, in bytes.
FIT_TEXTS = 1000
FIT_BYTES = 1 << 16
# A word of the sample is known from this many occurrences on.
KNOWN_FROM = 2
LONGEST_GRAM = 5
SMOOTHING = 0.1
# Words after which more evidence no longer raises the score.
FULL_EVIDENCE = 20


# Signs beyond ASCII that belong to no word, such as curly quotes and dashes.
FOREIGN_SIGNS = r"[^\x00-\x7F\p{L}\p{M}]+"


def spoken_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The lower-cased words of each text, made of letters only: row offsets and all words in order."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), FOREIGN_SIGNS, " "), LETTERS)


@dataclass
class Frequencies:
    """Logarithmic frequencies by language: a row of ``logs`` for each key."""

    rows: dict[str, int]
    logs: np.ndarray

    def of(self, key: str) -> np.ndarray | None:
        row = self.rows.get(key)
        return None if row is None else self.logs[row]


@dataclass
class LanguageModel:
    """Logarithmic frequencies per language of known words and of character n-grams."""

    languages: list[str]
    words: Frequencies
    grams: Frequencies

    def word_score(self, word: str) -> np.ndarray | None:
        """The word's evidence for each language; None if not even one of its letters is known."""
        known = self.words.of(word)
        if known is not None:
            return known
        padded = f"<{word}>"
        for size in range(LONGEST_GRAM, 0, -1):
            found = [row for i in range(len(padded) - size + 1)
                     if (row := self.grams.rows.get(padded[i:i + size])) is not None]
            if found:
                return self.grams.logs[found].mean(axis=0)
        return None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language and score of each text, as a struct array."""
        has_letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        has_letters = has_letters.to_numpy(zero_copy_only=False) & bool(self.languages)
        size = max(1, len(self.languages))
        offsets, words = spoken_words(texts)
        coded = words.dictionary_encode()
        evidence = np.zeros((len(coded.dictionary), size))
        scored = np.zeros(len(evidence))
        for at, word in enumerate(coded.dictionary.to_pylist()):
            found = self.word_score(word)
            if found is not None:
                evidence[at], scored[at] = found, 1
        codes = coded.indices.to_numpy()
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        total = np.stack([np.bincount(owner, evidence[codes, k], len(texts)) for k in range(size)], axis=1)
        used = np.bincount(owner, scored[codes], len(texts))
        mean = total / np.maximum(used, 1)[:, None] * np.minimum(used, FULL_EVIDENCE)[:, None]
        chance = np.exp(mean - mean.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        best = np.where(has_letters, chance.argmax(axis=1), len(self.languages))
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(np.where(has_letters, chance.max(axis=1), 0.0))],
            names=["language", "score"])


def _frequencies(counts: list[dict[str, int]]) -> Frequencies:
    every = sorted(set().union(*counts))
    table = np.array([[c.get(key, 0) for c in counts] for key in every], float).reshape(len(every), len(counts))
    logs = np.log((table + SMOOTHING) / (table.sum(axis=0) + SMOOTHING * len(every)))
    return Frequencies({key: row for row, key in enumerate(every)}, logs.astype(np.float32))


def fit(labelled: DataFrame, text: str = "text", language: str = "lang",
        fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """Learn the languages of ``labelled`` from about ``fit_texts`` of its texts per language.

    The sample takes texts of at most ``FIT_BYTES`` bytes by a hash of their content, so it is the
    same on every run. Rows without a language or without text teach nothing; without any other
    rows the model knows no language and every prediction is undetermined. Words are counted by Spark;
    only the words of the bounded sample reach the driver.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "lang is not null and octet_length(text) between 1 and %d" % FIT_BYTES)
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], _frequencies([]), _frequencies([]))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, fit_texts / n)])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            offsets, words = spoken_words(block.column("text"))
            owner = np.repeat(np.arange(block.num_rows), np.diff(offsets))
            seen = pa.table({"lang": block.column("lang").take(pa.array(owner)), "word": words,
                             "n": pa.array(np.ones(len(words), np.int64))})
            yield from seen.group_by(["lang", "word"]).aggregate([("n", "sum")]).select(
                ["lang", "word", "n_sum"]).rename_columns(["lang", "word", "n"]).to_batches()

    known = (usable.where(drawn).mapInArrow(count, "lang string, word string, n bigint")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= KNOWN_FROM).toArrow())
    languages = sorted(sizes)
    words: dict[str, dict[str, int]] = {name: {} for name in languages}
    grams: dict[str, dict[str, int]] = {name: {} for name in languages}
    for lang, word, n in zip(*(known.column(c).to_pylist() for c in ("lang", "word", "n"))):
        words[lang][word] = n
        counts, padded = grams[lang], f"<{word}>"
        for size in range(1, LONGEST_GRAM + 1):
            for i in range(len(padded) - size + 1):
                gram = padded[i:i + size]
                counts[gram] = counts.get(gram, 0) + 1
    return LanguageModel(languages, _frequencies(list(words.values())),
                         _frequencies(list(grams.values())))


def identify(model: LanguageModel, text: str | Column = "text") -> Column:
    """The language of a text and the model's certainty: a struct of ``language`` and ``score``.

    The whole text counts. A text that is NULL or holds no letter is ``und`` with score zero; equal
    evidence goes to the language first in the alphabet.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return by_blocks(texts, sent.value.predict)

    return predict(text)
