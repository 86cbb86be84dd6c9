"""The corpus pipeline: from raw documents to batches of training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that stay, with their columns
unchanged; the last returns the batches. Every stage is stored before the next one reads it, so a
lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import language, packing, phrase_index, simhash, toxicity
from tablewright.sources.tables import read_table
from tablewright.sources.versions import materialize

# Below this certainty a document mixes languages or is no language at all.
MIN_CERTAINTY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a classifier fitted to the labelled ones finds toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model) < toxicity.DECISION)


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters and those whose language is uncertain.

    Fails if no document names its language, as nothing can be learned then.
    """
    model = language.fit(docs)
    if not model.languages:
        raise ValueError("no document names its language, so languages cannot be told apart")
    found = language.identify(model)
    return docs.where(found["score"] >= MIN_CERTAINTY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat passages of the benchmark."""
    return phrase_index.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into sequences and put these into batches of similar length."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir`` and return the batches."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
