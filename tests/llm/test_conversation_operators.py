"""Openings shared by conversations and repair of their structure, against plain Python versions.

All messages are made up for the tests; some are damaged on purpose.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tablewright.llm import conversation_trie, turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, cost int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(messages):
    """Role and text of every conversation's messages, in order."""
    found = {}
    for conv, turn, role, text in messages:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [said[2:] for said in sorted(rows)] for conv, rows in found.items()}


def brute_trie(conversations):
    members = {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    below = lambda node: [other for other in members if other[:len(node)] == node]
    children = lambda node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node]
    return {(min(convs), len(node)): (
        min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
        sum(not children(other) for other in below(node)),
        sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below(node) if other),
        sha(",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(node))))
        for node, convs in members.items()}


@pytest.mark.parametrize("cells", [1, 40, 1 << 18])
def test_trie_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(conversation_trie, "BLOCK_CELLS", cells)
    rng = random.Random(cells)
    texts = ["a", "bb", "été", "", None]
    messages = [(conv - 5, turn, rng.choice(["user", None]), rng.choice(texts[:2] if turn < 3 else texts))
                for conv in range(60) for turn in range(rng.randint(1, 6))]
    messages += [(200 + i, turn, "user", "copy") for i in range(30) for turn in range(3)]
    messages += [(300, None, "user", "first"), (300, 5, "user", "z"), (300, 5, "user", "y"), (None, 1, "user", "lost")]
    messages += [(400, turn, "user", f"long {turn}") for turn in range(90)]
    table = spark.createDataFrame([(*row, "clash", 0) for row in messages], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(500,), (200,), (501,), (None,)], "conv_id bigint")
    want = brute_trie(in_order(messages) | {500: [], 501: []})
    rows = conversation_trie.prefix_trie(table, ids).collect()
    assert len(rows) == len(want)
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows} == want


def test_trie_of_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_repair(said):
    """Cheapest repair by trying all edits: cost, audit and repaired messages."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    seen, best = set(), {"": (0, "", [])}

    def keep_better(found, state, option):
        if state not in found or option[:2] < found[state][:2]:
            found[state] = option

    def insert(found):
        for _ in range(4):
            for state, (cost, audit, out) in list(found.items()):
                added = "a" if state == "u" else "u"
                keep_better(found, added, (cost + 2, audit + "I", out + [(names[added], "")]))

    for role, text in said:
        insert(best)
        bare = text.strip(" \t\n\v\f\r")
        unwanted, broken = not bare or (role, text) in seen, int(bool(bare) and bare[-1] not in ".!?")
        seen.add((role, text))
        after = {}
        for state, (cost, audit, out) in best.items():
            keep_better(after, state, (cost + 3, audit + "D", out))
            if not unwanted:
                if role[:1] and role[:1] in follows[state]:
                    keep_better(after, role[:1], (cost + broken, audit + "K", out + [(role, text)]))
                new = "a" if state == "u" else "u"
                keep_better(after, new, (cost + 2 + broken, audit + "R", out + [(names[new], text)]))
        best = after
    insert(best)
    return min((best[state] for state in ("", "a") if state in best), key=lambda option: option[:2])


def test_repairs_equal_brute_force(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", " \t", "", None, "Why?  \n", "être", "Go!"]
    messages = [(conv, rng.choice([turn, turn, None]), rng.choice(roles[:3] if conv % 2 else roles),
                 rng.choice(texts) if rng.random() < 0.4 else f"{turn} said{rng.choice('.!?x')}")
                for conv in range(150) for turn in range(rng.randint(1, 14))]
    messages += [(900, turn, rng.choice(roles[:3]), f"{turn}.") for turn in range(700)]
    table = spark.createDataFrame([(*row, "clash", 0) for row in messages], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(999,), (1,)], "conv_id bigint")
    rows = {r["conv_id"]: r for r in turn_repair.repair_report(table, ids).collect()}
    said = in_order(messages) | {999: []}
    assert set(rows) == set(said)
    for conv, messages_of in said.items():
        cost, audit, out = brute_repair(messages_of)
        row = rows[conv]
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert row["repaired_sha256"] == sha("\n".join(f"{role}:{text}" for role, text in out))


def test_faults_are_counted_once(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "user", " "), (1, 4, "assistant", "so"), (1, 9, "system", "so")]
    plan = turn_repair.plan_repairs(spark.createDataFrame([(*row, "", 0) for row in rows], SCHEMA)).first()
    assert tuple(plan) == (1, 6, 1, 1, 2, 3, 10, "KDDKD")


def test_block_tables_equal_single_steps():
    steps = turn_repair.Steps()
    for vector in range(len(steps.costs)):
        for symbols in ([0, 3, 9, 8], [4, 6, 5, 7], [2, 2, 2, 2], [1, 8, 4, 6]):
            at, added = vector, 0
            for symbol in reversed(symbols):
                _, plus, *_ = steps._symbol(tuple(steps.costs[at]), symbol, {tuple(c): i for i, c in enumerate(steps.costs)}, {})
                added, at = added + plus, steps.one[at, symbol]
            code = int(np.dot(symbols, [1000, 100, 10, 1]))
            assert (steps.before[vector, code], steps.added[vector, code]) == (at, added)
