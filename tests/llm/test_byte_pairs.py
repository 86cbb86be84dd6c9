"""Byte-pair encoding against the library that vocabulary files are made for."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    with open(path, encoding="utf-8") as file:
        return byte_pairs.Vocabulary(file.read())


def made_up_texts():
    rng = random.Random(7)
    pieces = ["the", "in", "er", "a", "aa", "s", " ", "  ", "\n", "'s", "1", "2024", "é", "日本", "\U0001F600", "!?", "<|endoftext|>", "՘", "\x00", "\x85"]
    return [None, "", " ", "a" * 5000, "<|endoftext|>", "x <|endoftext|>  y", "ab" * 900 + "!"] + [
        "".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(3000)] + [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 90))) for _ in range(3000)]


def test_tokens_and_round_trip(spark, vocabulary, path):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id int, text string, tokens string")
    encoded = byte_pairs.encode(docs, vocabulary, tokens="packed")
    rows = sorted(encoded.select("doc_id", "packed", byte_pairs.decode("packed", vocabulary).alias("text")).collect())
    library = Tokenizer.from_file(path)
    want = library.encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert [np.frombuffer(row["packed"], "<u4").tolist() for row in rows] == [tokens.ids for tokens in want]
    assert [row["text"] for row in rows] == [text or "" for text in texts]


def test_single_words_merge_alike(vocabulary):
    word = vocabulary.of_byte[np.frombuffer(b"therearewordsthatneedmanymerges", np.uint8)]
    _, together = byte_pairs.merge(np.zeros(len(word), np.int64), word, vocabulary)
    assert together.tolist() == byte_pairs.merge_long(word.tolist(), vocabulary)


def test_no_texts(spark, vocabulary):
    none = spark.createDataFrame([], "text string")
    assert byte_pairs.encode(none, vocabulary).count() == 0
    assert len(byte_pairs.Encoder(vocabulary).encode(pa.array([], pa.string()))) == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.Vocabulary('{"model": {"type": "WordPiece"}, "pre_tokenizer": null, "normalizer": null, "added_tokens": []}')
