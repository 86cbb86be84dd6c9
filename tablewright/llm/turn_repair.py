"""Cheapest repair of damaged conversations into alternating turns.

A good conversation is empty, or an optional system message followed by pairs of user and assistant
messages. Finding the cheapest edits is a shortest path over four states (nothing yet, after the
system message, after the user, after the assistant). What a rest of a conversation costs from each
state, less the least of the four, takes few different values, so the step over any ``BLOCK``
messages is computed once and looked up from then on (the Four Russians method).
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; the last is that of a kept message that breaks off
NOTHING = hashlib.sha256(b"").hexdigest()

START, SYSTEM, USER, ASSISTANT = range(4)
OTHER = 0  # among roles, any role that fits nowhere
_WANTED = [USER, USER, ASSISTANT, USER]  # the role that an added or relabelled message takes after each state
# Symbols: 2 * role + (1 if it breaks off), then these two.
UNWANTED, PADDING = 8, 9
SYMBOLS = 10

_RUNS_DDL = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


class Steps:
    """Look-up tables over the possible cost vectors, symbols and blocks of symbols.

    ``costs`` are the vectors. ``before`` and ``added`` give, for the vector after a block, the one
    before it and what the block adds to all its costs. ``edits`` numbers an entry of ``words``, the
    edits that lead past a message, by vector after it, symbol and state; ``reached`` is the next state.
    """

    def __init__(self):
        known = {self._with_insertions([0, np.inf, np.inf, 0]): 0}
        step, words = [], {}
        for after in known_so_far(known):
            step.append([self._symbol(after, symbol, known, words) for symbol in range(SYMBOLS)])
        self.costs = np.array(list(known))
        table = lambda part: np.array([[symbol[part] for symbol in row] for row in step])
        one, plus, self.edits, self.reached = table(0), table(1), table(2), table(3)
        self.words = np.array(list(words), object)
        self.one, self.before, self.added = one, one, plus
        for _ in range(BLOCK - 1):  # put one more message in front of the block
            self.added = plus[self.before] + self.added[..., None]
            self.before = one[self.before]
        # The last message of a block is the first index so far; make it the last digit.
        turned = (0, *range(BLOCK, 0, -1))
        self.before = self.before.transpose(turned).reshape(len(known), -1)
        self.added = self.added.transpose(turned).reshape(len(known), -1)
        self.tail = ["", "II", "I", ""]

    @staticmethod
    def _with_insertions(costs) -> tuple[float, ...]:
        costs = list(costs)
        for _ in range(3):
            costs = [min(cost, INSERT + costs[wanted]) for cost, wanted in zip(costs, _WANTED)]
        return tuple(costs)

    def _symbol(self, after, symbol, known, words):
        if symbol == PADDING:
            return known[after], 0, [words.setdefault("", len(words))] * 4, list(range(4))
        role, broken = divmod(symbol, 2)

        def choices(state):
            """Edits of the message itself, in the order of their letters: letter, cost, next state."""
            yield "D", DELETE + after[state], state
            if symbol != UNWANTED:
                if role == _WANTED[state] or (role == SYSTEM and state == START):
                    yield "K", CUT_OFF * broken + after[role], role
                yield "R", RELABEL + CUT_OFF * broken + after[_WANTED[state]], _WANTED[state]

        costs = self._with_insertions(min(cost for _, cost, _ in choices(state)) for state in range(4))
        edits, reached = [], []
        for state in range(4):
            word = ""
            while True:
                best = [(letter, to) for letter, cost, to in choices(state) if cost == costs[state]]
                if costs[state] == INSERT + costs[_WANTED[state]]:
                    best.append(("I", None))
                letter, to = min(best, key=lambda choice: choice[0])
                word += letter
                if to is not None:
                    break
                state = _WANTED[state]
            edits.append(words.setdefault(word, len(words)))
            reached.append(to)
        least = min(costs)
        vector = tuple(cost - least for cost in costs)
        return known.setdefault(vector, len(known)), int(least), edits, reached


def known_so_far(known: dict) -> Iterator[tuple]:
    """The keys of ``known`` in order, with those that are added on the way."""
    at = 0
    while at < len(known):
        yield next(itertools.islice(known, at, None))
        at += 1


def cheapest_edits(symbols: np.ndarray, length: np.ndarray, steps: Steps) -> tuple[np.ndarray, list[str]]:
    """Cost and edits for conversations whose ``symbols`` stand one after another.

    Of equally cheap edits, those whose letters come first in ASCII order are taken.
    """
    blocks = -(-length // BLOCK)
    first = np.cumsum(blocks) - blocks
    row = np.repeat(np.arange(len(length)), length)
    within = np.arange(len(symbols)) - np.repeat(np.cumsum(length) - length, length)
    padded = np.full(int(blocks.sum()) * BLOCK, PADDING)
    padded[first[row] * BLOCK + within] = symbols
    padded = padded.reshape(-1, BLOCK)
    code = padded @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)

    # From the last block to the first: the cost vector after each block, by look-up.
    by_size = np.argsort(-blocks, kind="stable")
    active = np.searchsorted(-blocks[by_size], -np.arange(1, int(blocks.max(initial=0)) + 1), "right")
    vector, cost = np.zeros(len(length), int), np.zeros(len(length), np.int64)
    after = np.zeros((len(padded), BLOCK), int)
    for nth, count in enumerate(active):
        conv = by_size[:count]
        at = first[conv] + blocks[conv] - 1 - nth
        after[at, -1] = vector[conv]
        cost[conv] += steps.added[vector[conv], code[at]]
        vector[conv] = steps.before[vector[conv], code[at]]
    cost += steps.costs[vector, START].astype(np.int64)

    # Expand all blocks backward: the vector after each message, then where each state leads.
    for place in range(BLOCK - 1, 0, -1):
        after[:, place - 1] = steps.one[after[:, place], padded[:, place]]
    leads = np.tile(np.arange(4), (len(padded), 1))
    for place in range(BLOCK):
        leads = steps.reached[after[:, place, None], padded[:, place, None], leads]
    state, entered = np.zeros(len(length), int), np.zeros(len(padded), int)
    for nth, count in enumerate(active):
        at = first[by_size[:count]] + nth
        entered[at] = state[by_size[:count]]
        state[by_size[:count]] = leads[at, entered[at]]
    words = np.empty((len(padded), BLOCK), object)
    for place in range(BLOCK):
        words[:, place] = steps.words[steps.edits[after[:, place], padded[:, place], entered]]
        entered = steps.reached[after[:, place], padded[:, place], entered]
    joined = ["".join(words[a:a + n].ravel()) for a, n in zip(first, blocks)]
    return cost, [edits + steps.tail[end] for edits, end in zip(joined, state)]


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = Steps()
    for batch in batches:
        marks = np.frombuffer("".join(batch.column("marks").to_pylist()).encode(), np.uint8) - ord("a")
        length = np.array([len(m) for m in batch.column("marks").to_pylist()], np.int64)
        conv = np.repeat(np.arange(len(length)), length)
        ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint64).reshape(-1, 2)
        role, text = np.divmod(marks, 3)
        order = np.lexsort((np.arange(len(conv)), ids[:, 0], ids[:, 1], conv))
        seen = np.zeros(len(conv), bool)
        seen[order[1:]] = (conv[order[1:]] == conv[order[:-1]]) & (ids[order[1:]] == ids[order[:-1]]).all(axis=1)
        blank, duplicate, broken = text == 2, (text != 2) & seen, (text == 1) & ~seen
        symbols = np.where(blank | duplicate, UNWANTED, 2 * role.astype(int) + broken)
        cost, audit = cheapest_edits(symbols, length, steps)
        follows = (conv[1:] == conv[:-1]) & ~(((role[:-1] != USER) & (role[:-1] != OTHER) & (role[1:] == USER))
                                              | ((role[:-1] == USER) & (role[1:] == ASSISTANT)))
        per_conv = lambda flags, owner=conv: np.bincount(owner[flags], minlength=len(length))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"),
             *[pa.array(x, pa.int64()) for x in (per_conv(blank), per_conv(duplicate), per_conv(broken),
                                                 per_conv(follows, conv[1:]), cost)], pa.array(audit, pa.string())],
            names=[field.split()[0] for field in _RUNS_DDL.split(", ")])


def _order(text: Column) -> list[Column]:
    """What puts the messages of a conversation in order, without whole texts."""
    whole = F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), text).cast("binary")
    return [F.col("turn"), F.col("role"), F.left(text, F.lit(32)).alias("opening"), F.md5(whole).alias("id")]


def _clean(messages: DataFrame) -> DataFrame:
    return messages.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def plan_repairs(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that mend its structure.

    ``messages`` has the columns ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; they are
    in order of ``turn``, NULL first, then of role and text. A NULL role or text is empty; messages
    without a conversation are left out. ``conversations`` may name ids that have no messages.

    Returns one row per conversation: ``gaps`` (missing turn numbers between the first and the last),
    the numbers of ``blank`` messages, of ``duplicate`` ones (role and text came before) and of
    ``truncated`` ones (no full stop at the end), each message under the first that fits; ``illegal``
    neighbours by role; and ``cost`` and ``audit`` of the repair. The audit has a letter per edit:
    K keeps a message, R relabels it as user or assistant, D deletes it and I inserts an empty one.
    Blank and duplicate messages are always deleted.

    A task holds a few bytes per message of a conversation, as the audit does, but never its texts.
    """
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    ink = r"[^\x20\x09-\x0D]"
    text = F.when(~F.col("text").rlike(ink), 2).when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 0).otherwise(1)
    turns = _clean(messages).select("conv_id", F.struct(
        *_order(F.col("text")), F.substring(F.lit("abcdefghijkl"), role * 3 + text + 1, F.lit(1)).alias("mark")).alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).alias("turn")))
    # collect_list leaves out the NULL that only says that a conversation exists.
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    numbers = F.filter("turns.turn", lambda turn: turn.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    return ordered.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), F.array_join("turns.mark", "").alias("marks"),
        F.unhex(F.array_join("turns.id", "")).alias("ids")).mapInArrow(_plan, _RUNS_DDL)


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                       ("role", pa.string()), ("text", pa.string())])


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit, which comes before its messages."""
    conv, audit, at, last, position = None, "", 0, "", 0
    out = []

    def add(edit, role, text):
        nonlocal last, position
        last = role[:1]
        out.append((conv, position, edit, role, text))
        position += 1

    def insert():
        nonlocal at
        while audit[at:at + 1] == "I":
            add("I", "assistant" if last == "u" else "user", "")
            at += 1

    for batch in batches:
        for next_conv, plan, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if plan is not None:
                insert()
                conv, audit, at, last, position = next_conv, plan, 0, "", 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit == "R":
                role = "assistant" if last == "u" else "user"
            if edit != "D":
                add(edit, role, text)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _REPAIRED)], schema=_REPAIRED)
            out.clear()
    insert()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _REPAIRED)], schema=_REPAIRED)


def apply_repairs(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired messages under ``plans`` (from ``plan_repairs``): what was kept, relabelled or inserted.

    Returns ``conv_id``, ``position`` (from 0), ``edit``, ``role`` and ``text``. The rows of a
    conversation follow each other in one partition, in order. Messages pass one by one, so a long
    conversation takes time but no memory.
    """
    clean = _clean(messages)
    said = clean.select("conv_id", F.lit(None).cast("string").alias("audit"), *_order(F.col("text")), "text")
    rows = plans.select("conv_id", "audit").unionByName(said, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "opening", "id").select(
        "conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id bigint, position bigint, edit string, role string, text string")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    result = lambda: pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()),
                                                 "repaired_sha256": pa.array([digest.hexdigest()])})
    for batch in batches:
        for next_conv, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
            line = f"{role}:{text}".encode()
            if next_conv == conv:
                digest.update(b"\n" + line)
            else:
                if conv is not None:
                    yield result()
                conv, digest = next_conv, hashlib.sha256(line)
    if conv is not None:
        yield result()


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, a digest of the repaired ``role:text`` lines."""
    plans = plan_repairs(messages, conversations)
    digests = apply_repairs(messages, plans).mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
    return plans.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.lit(NOTHING)))
