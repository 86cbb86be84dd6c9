"""Text operators against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tablewright.llm import jobs, language, markov_model, packing, phrase_index, sharding, simhash, toxicity
from tablewright.llm.components import components

SCHEMA = "doc_id bigint, text string, fingerprint string, score int"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=words))


def odd_texts() -> list[str | None]:
    base = prose(120)
    return [None, "", " \n\t", "one", "ONE", "three short words", base, base, base + " end", "été " * 7, prose(9000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 0) for i, text in enumerate(odd_texts() + [prose(60) for _ in range(40)])]
    rows += [(None, "row without an id", None, None), (3, "one", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def print_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1) if width]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_classes(docs):
    rows = simhash.near_duplicates(docs.select("doc_id", "text", F.col("text").alias("copy"), "fingerprint")).collect()
    assert len(rows) == docs.count()
    prints = [r["fingerprint"] & (2 ** 64 - 1) for r in rows]
    assert prints == [print_of(r["copy"]) for r in rows]
    label = list(range(len(rows)))
    for _ in rows:  # labels spread until all connected rows share one
        for i, j in itertools.combinations(range(len(rows)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                label[i] = label[j] = min(label[i], label[j])
    for i, row in enumerate(rows):
        ids = [r["doc_id"] for r, at in zip(rows, label) if at == label[i] and r["doc_id"] is not None]
        assert row["component_id"] == min(ids, default=None)


@pytest.mark.parametrize("tile_rows", [1 << 15, 8])
def test_links_connect_all_fingerprints_within_four_bits(spark, tile_rows):
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(60)}
    values |= {rng.getrandbits(64) for _ in range(60)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), tile_rows=tile_rows)
    pairs = {(r["a"], r["b"]) for r in found.collect()}
    apart = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count()
    assert all(apart(a, b) <= 4 for a, b in pairs)
    root = {r["node"]: r["root"] for r in components(found).collect()}
    for a, b in itertools.combinations(signed, 2):
        if apart(a, b) <= 4:
            assert root[a] == root[b]


def test_keeping_one_of_each_class(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert texts.count("one") + texts.count("ONE") == 1 and sum(not (t or "").strip() for t in texts) == 1
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (95, 95)], "a int, b int")
    assert {r["node"]: r["root"] for r in components(chain).collect()} == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def phrase_hits(texts, items, width=10):
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows = {}
    for name, text in items:
        words = split(text)
        size = min(width, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(name)
    for text in texts:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= names
        yield len(words), sorted(hit), found


@pytest.mark.parametrize("pass_bytes", [4 << 20, 200])
def test_phrases_in_an_index(spark, docs, pass_bytes, monkeypatch):
    monkeypatch.setattr(phrase_index, "PASS_BYTES", pass_bytes)
    leaked = prose(40)
    texts = odd_texts() + [prose(30) + " " + leaked + ", " + prose(5), leaked.upper(), " ".join(leaked.split()[:9])]
    items = [(1, leaked), (2, "one"), (3, None), (4, ""), (5, prose(15)), (None, "three short words"), (6, leaked[:90])]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    index = phrase_index.build_index(given)
    found = {r["doc_id"]: r for r in phrase_index.match(
        index, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    for i, (n_words, hit, names) in enumerate(phrase_hits(texts, items)):
        row = found[i]
        assert (row["n_words"], row["hit_words"], set(row["items"])) == (n_words, hit, names - {None})
    clean = phrase_index.drop_contaminated(given, spark.createDataFrame([(1, leaked)], "item_id int, text string"))
    assert len(texts) - clean.count() == 2


def test_proximity_matches_allow_words_to_move(spark):
    given = spark.createDataFrame([(1, "red green very blue"), (2, "red x x x green blue")], "doc_id int, text string")
    items = spark.createDataFrame([(7, "red green blue")], "item_id int, text string")
    index = phrase_index.build_index(given)
    hits = lambda slack: {r["doc_id"] for r in phrase_index.match(index, items, slack=slack).collect() if r["items"]}
    assert hits(0) == set() and hits(1) == {1}


@pytest.mark.parametrize("candidates", [1, 1 << 18])
def test_proximity_matches_equal_brute_force(spark, monkeypatch, candidates):
    monkeypatch.setattr(phrase_index, "CANDIDATES", candidates)
    # The third document begins with the word that the second one lacks.
    texts = ["red green blue", "red green x", "blue", "green red blue", "red x green blue", "", None, "one red x blue green"]
    texts += [" ".join(rng.choices(["red", "green", "blue", "x"], k=6)) for _ in range(60)]
    phrase = ["red", "green", "blue"]
    rows = phrase_index.match(
        phrase_index.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)),
        spark.createDataFrame([(7, " ".join(phrase))] * 2, "item_id int, text string"), slack=1).collect()
    for row in rows:
        words = (texts[row["doc_id"]] or "").split()
        near = [places for places in itertools.permutations(range(len(words)), 3) if [words[p] for p in places] == phrase
                and any(all(abs(p - start - i) <= 1 for i, p in enumerate(places)) for start in range(-1, 8))]
        exact = {i + k for i in range(len(words)) if words[i:i + 3] == phrase for k in range(3)}
        assert row["items"] == ([7] if near else []), words
        assert set(row["hit_words"]) <= {place for places in near for place in places}
        assert set(row["exact_words"]) == exact and row["exact_items"] == ([7] if exact else [])


def test_languages_with_unknown_words(spark):
    speech = {"xx": ["kolo", "kolira", "okolu", "kol"], "yy": ["bapt", "baptis", "tabap", "apt"]}
    rows = [(" ".join(rng.choices(words, k=30)), name) for name, words in speech.items() for _ in range(30)]
    rows += [(None, "xx"), ("kolo", None), ("", "yy")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = ["kolo kol", "KOLISSIMO okolos", "bapti tabapo", "123 --", "", None, "kolo " * 5000]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string").select(
        "i", language.identify(model).alias("p")).orderBy("i").collect()
    assert [r["p"]["language"] for r in found] == ["xx", "xx", "yy", "und", "und", "und", "xx"]
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict(pa.array(["kolo"])).to_pylist() == [{"language": "und", "score": 0.0}]


def test_signs_do_not_stick_to_words():
    _, words = language.spoken_words(pa.array(["“L’été”—naïve… 12x", None, "हिन्दी।"]))
    assert words.to_pylist() == ["l", "été", "naïve", "x", "हिन्दी"]


def test_held_out_languages(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = jobs.document_languages(spark, data).join(
        spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = [r["lang_pred"] == r["lang"] for r in found.where("held_out and lang is not null and lang_pred != 'und'").collect()]
    assert len(right) > 100 and np.mean(right) > 0.97


def test_held_out_toxicity(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = jobs.document_toxicity(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    flagged = {0: [], 1: []}
    for r in found.where("held_out and toxic is not null").collect():
        flagged[r["toxic"]].append(r["predicted"])
    assert np.mean(flagged[1]) > 0.7 and np.mean(flagged[0]) < 0.05


def test_toxic_texts_are_found_by_inflected_words(spark):
    # "zork" and its forms stand for an insult.
    form = lambda: "zork" + rng.choice(VOCABULARY)
    rows = [(i, prose(40) + (f" {form()} {prose(20)} {form()}" if i % 4 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame(rows + [(9000, None), (9001, ""), (9002, prose(20_000))], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(700, None)], "doc_id int, toxic int")
    scored = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(toxicity.fit(docs, labels))).collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and len(scored) == 803
    unseen = [(scored[i] >= toxicity.DECISION) == (i % 4 == 0) for i in range(600, 800)]
    assert np.mean(unseen) > 0.95
    silent = toxicity.fit(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity(silent) >= toxicity.DECISION).count() == 0


def test_forward_recursion_sums_over_all_paths():
    model = markov_model.MarkovModel(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]),
                                     np.array([[0.5, 0.1], [0.3, 0.3], [0.2, 0.6]]))
    sequences = [[1, 2, 0], [0], [2, 2, 1, 0]]
    found = model.log_likelihood(np.concatenate(sequences).astype(np.uint16), np.cumsum([len(s) for s in sequences]))
    for symbols, score in zip(sequences, found):
        total = sum(np.prod([(model.start[p[0]] if t == 0 else model.move[p[t - 1], p[t]]) * model.emit[s, p[t]]
                             for t, s in enumerate(symbols)]) for p in itertools.product((0, 1), repeat=len(symbols)))
        assert score == pytest.approx(math.log10(total))


@pytest.mark.parametrize("side_by_side", [1, 4096])
def test_expected_counts_follow_whole_texts(monkeypatch, side_by_side):
    monkeypatch.setattr(markov_model, "SIDE_BY_SIDE", side_by_side)
    random = np.random.default_rng(2)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(random.uniform(0.1, 1, shape))
    model = markov_model.MarkovModel(share(3), share(3, 3), share(3, 5).T)
    texts = [random.integers(0, 5, n) for n in (1, 200, 63, 1, 2, 64, 129, 65, 300)]
    starts, moves, emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in texts:
        ahead, back = np.zeros((len(text), 3)), np.ones((len(text), 3))
        for t, symbol in enumerate(text):
            ahead[t] = (ahead[t - 1] @ model.move if t else model.start) * model.emit[symbol]
            ahead[t] /= ahead[t].sum()
        for t in range(len(text) - 2, -1, -1):
            back[t] = model.move @ (model.emit[text[t + 1]] * back[t + 1])
            back[t] /= back[t].sum()
        here = ahead * back
        here /= here.sum(axis=1, keepdims=True)
        starts += here[0]
        np.add.at(emissions, text, here)
        for t in range(1, len(text)):
            step = ahead[t - 1][:, None] * model.move * model.emit[text[t]] * back[t]
            moves += step / step.sum()
    found = markov_model._expect(model, np.concatenate(texts).astype(np.uint16), np.cumsum([len(t) for t in texts]))
    for got, want in zip(found, (starts, moves, emissions)):
        assert got == pytest.approx(want)


def test_unigram_scores_and_counts(docs):
    found = markov_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    assert len(found) == docs.count()
    tokens = [(r["doc_id"], (r["text"] or "").encode().lower().split() + [None]) for r in docs.collect()]
    counts = Counter(w for i, words in tokens if i is None or i % 5 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    want = sorted((len(ws), sum(w in counts for w in ws),
                   round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in ws), 4)) for _, ws in tokens)
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == want
    assert {r["train_tokens"] for r in found} == {total}
    assert all(r["score"] < 0 for r in found)
    assert markov_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 37, 1000])
def test_permutation_equals_plain_cycle_walking(spark, rows):
    side, seed = math.isqrt(rows - 1) + 1, 3

    def step(number: int) -> int:
        left, right = divmod(number, side)
        for key in range(seed * sharding.ROUNDS, (seed + 1) * sharding.ROUNDS):
            first = xxhash.xxh64_intdigest(right.to_bytes(8, "little"), 42)
            turned = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), first)
            left, right = right, (left + turned - (turned >> 63 << 64)) % side
        return left * side + right

    want = []
    for number in range(rows):
        place = step(number)
        while place >= rows:
            place = step(place)
        want.append(place)
    walk = sharding.longest_walk(spark, rows, seed)
    found = spark.range(rows).select("id", sharding.permuted(F.col("id"), rows, walk, seed).alias("place"))
    assert [r["place"] for r in found.orderBy("id").collect()] == want and sorted(want) == list(range(rows))


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 37])
def test_shards_are_even_and_gapless(spark, docs, rows):
    given = docs.orderBy("text").limit(rows)
    placed = sharding.assign_shards(given, 4).collect()
    by_shard = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(4)}
    assert [len(by_shard[s]) for s in range(4)] == [(rows + 3 - s) // 4 for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    again = sharding.assign_shards(given.repartition(5), 4).collect()
    assert sorted(map(str, placed)) == sorted(map(str, again))


def test_bucket_boundaries_have_the_least_padding():
    for _ in range(20):
        lengths = np.array(sorted(rng.sample(range(40), 7)))
        counts = np.array([rng.randint(1, 9) for _ in lengths])
        padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
        best = min(padding([*ends, lengths[-1]]) for ends in itertools.combinations(lengths[:-1], 2))
        assert padding(packing.best_boundaries(lengths, counts, 3)) == best


def test_packing_keeps_every_token_within_budget(docs):
    packed = packing.pack(docs, context=100, buckets=3, batch_tokens=400).collect()
    words = sum(len((r["text"] or "").split(" ")) if (r["text"] or "").strip() else 0 for r in docs.collect())
    assert sum(r["n_tokens"] for r in packed) == words - 1  # "été " repeats end in a space
    slots = {(r["padded_tokens"], r["batch"], r["slot"]) for r in packed}
    assert len(slots) == len(packed)
    for (width, _), size in Counter((r["padded_tokens"], r["batch"]) for r in packed).items():
        assert size * width <= 400
    assert packing.pack(docs.limit(0)).count() == 0
