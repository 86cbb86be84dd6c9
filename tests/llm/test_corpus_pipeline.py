"""What each stage of the corpus pipeline keeps, on documents made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

rng = random.Random(11)
WORDS = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(400)]
         for lang, letters in {"xx": "abcdefgh", "yy": "nopqrstu"}.items()}
LEAK = " ".join(rng.choices(WORDS["xx"], k=14))
NOTHING, SIGNS, COPY, LEAKING, TWICE = 5000, 5001, 5002, 5003, 5004


def _text(lang: str, words: int = 60) -> str:
    return " ".join(rng.choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Toxic documents hold the word "zork", which stands for an insult."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = []
    for i in range(800):
        lang = ("xx", "yy")[i % 2]
        rows.append((i, _text(lang) + (f" zork {_text(lang, 9)} zork" if i % 5 == 0 else ""), lang))
    twice = (TWICE, _text("xx"), "xx")
    rows += [(NOTHING, None, None), (SIGNS, "12 – 34", "xx"), (COPY, rows[1][1], None), twice, twice,
             (LEAKING, f"{_text('xx', 20)} {LEAK.upper()} {_text('xx', 20)}", "xx")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    documents.withColumn("source", F.lit("s")).withColumn("n_chars", F.length("text")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _kept(stage, spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(r["doc_id"] for r in found.select("doc_id").collect())


ALL = [*range(800), NOTHING, SIGNS, COPY, LEAKING, TWICE, TWICE]


def _without(*ids):
    return [i for i in ALL if i not in ids]


def test_toxic_documents_go(spark, data):
    kept = set(_kept(pipeline.drop_toxic, spark, data))
    toxic = set(range(0, 800, 5))
    assert len(kept & toxic) <= 0.05 * len(toxic)
    assert len(kept - toxic) >= 0.99 * len(set(ALL) - toxic) and NOTHING in kept


def test_documents_without_a_language_go(spark, data):
    assert _kept(pipeline.drop_unidentified, spark, data) == _without(NOTHING, SIGNS)


def test_one_of_each_copy_stays(spark, data):
    assert _kept(pipeline.drop_near_duplicates, spark, data) == sorted({*_without(COPY)})


def test_documents_with_benchmark_passages_go(spark, data):
    assert _kept(pipeline.drop_benchmark_leaks, spark, data) == _without(LEAKING)


def test_all_stages_together(spark, data):
    packed = {r["doc_id"] for r in pipeline.run(spark, data).select("doc_id").distinct().collect()}
    assert not packed & {NOTHING, SIGNS, COPY, LEAKING}
    assert 1 in packed and TWICE in packed
    assert len(packed) >= 0.98 * 641


def test_languages_need_labels(spark, data):
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="language"):
        pipeline.drop_unidentified(spark, docs, data)
