"""Training-data jobs over the tables of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (byte_pairs, embedding_join, language, markov_model, packing, phrase_index, sharding,
                             simhash, toxicity, url_filter)
from tablewright.sources.tables import read_table

SHARDS = 16
# Sites and sections that are known to be worth keeping or not.
URL_RULES = [
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
]


def _fold(folds: int) -> Column:
    """The fold of a document: a checksum of its id, which says whether it is held out."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(0))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint (hexadecimal) and near-duplicate class of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items.

    ``n_near_items`` also counts items of which a passage occurs with words moved by one place.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = phrase_index.match(phrase_index.build_index(docs), read_table(spark, data_dir, "benchmark"), slack=1)
    names = F.array_sort(F.transform("exact_items", lambda item: item.cast("string")))
    n_hit = F.size("exact_words").cast("bigint")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("exact_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.size("items").cast("bigint").alias("n_near_items"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding at cosine 0.9 or more."""
    return embedding_join.near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled shard and slot for every document; the shards' row counts differ by one at most."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences in batches of similar length."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two of three folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.DECISION).cast("int"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a hidden Markov model of nine of ten folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return markov_model.score_texts(docs, _fold(10) == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of tokens and text.

    ``tokenizer`` is a tokenizer file, by default ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names. Only the calling process reads it.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    vocabulary = byte_pairs.Vocabulary(path.read_text(encoding="utf-8"))
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = encoded.select("doc_id", "tokens", byte_pairs.decode("tokens", vocabulary).alias("text"))
    return decoded.select("doc_id", F.expr("octet_length(tokens) div 4").cast("bigint").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
