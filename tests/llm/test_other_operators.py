"""Vector, URL and quotation operators on rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import embedding_join, quotations, url_filter


@pytest.mark.parametrize("cell_rows", [4096, 16])
def test_vector_links_equal_brute_force(spark, cell_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(150)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], vectors[0]]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    rows = list(enumerate(vectors + odd))
    found = embedding_join.near_duplicates(
        spark.createDataFrame([(i, v, 5) for i, v in rows], "vec_id int, embedding array<double>, n_links int"),
        cell_rows=cell_rows).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(unit))
    for _ in root:
        root = np.array([root[row].min() for row in linked])
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found}
    want = {i: (int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(unit))}
    want |= {i: (0, i, True) for i in range(len(unit), len(rows))}
    assert got == want


def test_far_vectors_are_compared_in_single_precision():
    side = 2048
    member = np.arange(2 * side) < side
    vectors = np.random.default_rng(1).normal(size=(2 * side, 32))
    tile = pa.table({"rep": np.arange(2 * side), "copies": np.ones(2 * side, np.int64), "vector": pa.array(list(vectors)),
                     "home": np.where(member, 0, 1), "cell": np.zeros(2 * side, np.int64), "member": member})
    tracemalloc.start()
    found = embedding_join._compare(tile, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 0
    assert peak < 8 * side * side  # a double for each pair would take more


def test_rows_find_their_vector_by_checksum(spark):
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0, 0.0]), (4, [1.0, -0.0]), (5, [0.0, 2.0])]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = embedding_join.near_duplicates(spark.createDataFrame(rows, "vec_id int, embedding array<double>"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = sorted((r["vec_id"], r["component_id"]) for r in found.collect())
    finally:
        spark.conf.set(setting, before)
    assert "Sort [checksum#" in plan
    assert got == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 1)]


def test_no_vectors(spark):
    assert embedding_join.near_duplicates(spark.createDataFrame([], "vec_id int, embedding array<float>")).count() == 0


def test_vectors_without_an_id_or_of_another_length_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (3, [2.0, 0.0]), (4, [1.0, 0.0, 0.1]), (None, None)]
    found = embedding_join.near_duplicates(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (1, 1, 1, True), (3, 1, 1, False), (2, 1, 2, True), (4, 1, 2, False), (None, 0, None, True), (None, 0, None, True)]))


RULES = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "site.org/bad/")]


def test_rules_and_parts_of_urls(spark):
    urls = ["http://A.Site.org/bad/1?x=/y", "https://org/", "http://borg/", "http://site.org", "http://x.org/ok#bad", "no url", None, "",
            "http://other.com/bad/" + "7" * 5000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = {r["page_id"]: (r["host"], r["path"][:8], r["rule"], r["verdict"]) for r in url_filter.judge(pages, RULES).collect()}
    assert found[0] == ("a.site.org", "/bad/1", "site.org/bad/", "block")
    assert found[1] == ("org", "/", "org/", "allow") and found[4] == ("x.org", "/ok", "org/", "allow")
    assert found[2][:3] == ("borg", "/", None) and found[3][:3] == ("site.org", "", None)
    assert all(found[i][:3] == ("", "", None) for i in (5, 6, 7))
    assert {verdict for *_, verdict in found.values()} <= {"allow", "block"}
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_character_models_tell_urls_apart(spark):
    rows = [(f"http://x{i}.com/casino/win{i}", "block") for i in range(200)] + [
        (f"http://y{i}.com/library/book{i}", "allow") for i in range(200)]
    model = url_filter.fit(spark.createDataFrame(rows, "url string, verdict string"))
    gaps = model.difference(pa.array(["http://z.net/library/new", "http://z.net/casino/new", None]))
    assert gaps[0] > model.threshold > gaps[1]


def test_character_probabilities_sum_to_one():
    model = url_filter.CharacterModel(pa.array(["abab", "abc"]))
    text = np.concatenate([np.frombuffer(b"\0\0\0\0\0ab" + bytes([c]), np.uint8) for c in range(256)])
    inside = np.zeros(len(text), bool)
    inside[7::8] = True
    assert np.exp(model.log_probability(text, inside)).sum() == pytest.approx(1)


def test_character_probabilities_equal_plain_counting():
    urls = [b"http://a.org/x", b"http://a.com/xx", b"", b"ab" * 30]
    followers = defaultdict(Counter)
    for url in urls:
        row = bytes(url_filter.LONGEST_CONTEXT) + url + b"\x03"
        for i, order in itertools.product(range(url_filter.LONGEST_CONTEXT, len(row)), range(url_filter.LONGEST_CONTEXT + 1)):
            followers[row[i - order:i]][row[i]] += 1

    def plain(url: bytes) -> float:
        row, total = bytes(url_filter.LONGEST_CONTEXT) + url + b"\x03", 0.0
        for i in range(url_filter.LONGEST_CONTEXT, len(row)):
            chance = 1 / 256
            for order in range(url_filter.LONGEST_CONTEXT + 1):
                seen = followers.get(row[i - order:i])
                if seen:
                    chance = (seen[row[i]] + len(seen) * chance) / (seen.total() + len(seen))
            total += math.log(chance)
        return total / (len(url) + 1)

    asked = [b"http://a.org/x", b"xyz", b"", "é".encode() * 3]
    model = url_filter.UrlModel(url_filter.CharacterModel(pa.array([u.decode() for u in urls])),
                                url_filter.CharacterModel(pa.array([], pa.string())))
    got = model.difference(pa.array([u.decode() for u in asked]))
    assert got == pytest.approx([plain(u) - math.log(1 / 256) for u in asked])


def test_threads_follow_nested_quotes(spark):
    messages = [
        (1, 0, "Shall we meet?\nOn Monday."),
        (1, 1, "> Shall we  MEET?\n> On Monday.\n\nYes."),
        (1, 2, ">> Shall we meet?\n>> On Monday.\n> Yes.\nWhere?"),
        (1, 3, "> Shall we meet?\n> On Monday.\nNo."),
        (1, 4, "> never said\nHello"),
        (2, 0, None), (2, 1, ""), (2, None, "> Yes."), (None, 1, "Yes."), (2, 2, "> Yes.\nstrange"),
    ]
    found = quotations.link_quotations(spark.createDataFrame(messages, "conv_id int, turn int, text string")).collect()
    assert len(found) == len(messages)
    first = {r["turn"]: (r["reply_to"], r["thread"], r["depth"], r["position"], r["n_quotes"], r["n_linked"], r["text"])
             for r in found if r["conv_id"] == 1}
    assert first == {
        0: (None, 0, 0, 1, 0, 0, "Shall we meet?\nOn Monday."),
        1: (0, 0, 1, 2, 1, 1, "Yes."),
        2: (1, 0, 2, 3, 2, 2, "Where?"),
        3: (0, 0, 1, 4, 1, 1, "No."),
        4: (None, 4, 0, 1, 1, 0, "Hello"),
    }
    assert all(r["reply_to"] is None for r in found if r["conv_id"] != 1)


def test_trimmed_quotes_are_linked(spark):
    messages = [(1, 0, "First line\nsecond line\nthird line"), (1, 1, "Other"), (1, 2, "> second line\nAbout that"),
                (1, 3, "> Second line\n> third line\nAnd that"), (1, 4, "> second line\n> other\nBoth")]
    found = quotations.link_quotations(spark.createDataFrame(messages, "conv_id int, turn int, text string")).collect()
    assert {r["turn"]: (r["reply_to"], r["n_quotes"], r["n_linked"]) for r in found} == {
        0: (None, 0, 0), 1: (None, 0, 0), 2: (0, 1, 1), 3: (0, 1, 1), 4: (1, 1, 1)}


def test_a_long_chain_of_replies(spark):
    chain = [(1, i, (f"> word{i - 1}\n" if i else "") + f"word{i}") for i in range(40)]
    found = quotations.link_quotations(spark.createDataFrame(chain, "conv_id int, turn int, text string")).collect()
    assert {(r["turn"], r["thread"], r["depth"], r["position"]) for r in found} == {(i, 0, i, i + 1) for i in range(40)}
