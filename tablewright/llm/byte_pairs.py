"""Encoding texts with a byte-level BPE vocabulary, and decoding them again.

Merging byte pairs in order is slow, and mostly not needed: the longest known token at each place is
usually the right one. So every new word gets a proposal by longest match, all neighbouring tokens
of all proposals are checked at once, and only words with a failing pair are merged step by step. The
check is exact: tokens are right if no merge across the border between two of them would have come
before the merges that made them.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tablewright.llm.words import blocks

# How the vocabulary's authors split texts into words: contractions, letters, digits and other signs,
# each with the space before it, and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 64  # bytes from which on a word is merged by itself
NEVER = np.iinfo(np.int64).max


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file's JSON text.

    Only byte-level BPE without normalisation, prefixes or dropout is accepted.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, splitting = parts["model"], parts["pre_tokenizer"] or {}
        plain = not any(model.get(key) for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                   "ignore_merges", "byte_fallback"))
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        if (model["type"] != "BPE" or not plain or parts["normalizer"] or splitting.get("type") != "ByteLevel"
                or splitting["add_prefix_space"] or not splitting.get("use_regex", True)
                or any(token[flag] for token in parts["added_tokens"] for flag in ("lstrip", "rstrip", "single_word"))):
            raise ValueError("not a plain byte-level BPE tokenizer")
        signs = _byte_signs()
        as_bytes = lambda text: bytes(signs[sign] for sign in text)
        self.special = special
        self.ids = {as_bytes(text): number for text, number in model["vocab"].items() if text not in special}
        self.size = max([*self.ids.values(), *special.values()]) + 1
        self.spelled: list[bytes] = [b""] * self.size
        for text, number in [*self.ids.items(), *((text.encode(), number) for text, number in special.items())]:
            self.spelled[number] = text
        self._build_trie()

        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left = np.array([self.ids[as_bytes(a)] for a, _ in merges])
        right = np.array([self.ids[as_bytes(b)] for _, b in merges])
        made = np.array([self.ids[as_bytes(a + b)] for a, b in merges])
        pairs = left * self.size + right
        self.rank = {pair: rank for rank, pair in reversed(list(enumerate(pairs.tolist())))}
        self.made = made
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.pair_ranks = pairs[order], order
        # When and from what each token is made; single bytes are there from the start.
        self.born = np.full(self.size, -1)
        self.head, self.rear = np.arange(self.size), np.arange(self.size)
        for number, values in ((self.born, np.arange(len(made))), (self.head, left), (self.rear, right)):
            number[made[::-1]] = values[::-1]
        self.single = np.ones(self.size, bool)  # tokens that merging their own bytes gives back
        again = np.bincount(made, minlength=self.size) > 1
        bad = again.copy()
        bad[made] |= ~self.compatible(left, right, inside=True)
        for token in made.tolist():  # parts come before the tokens made of them
            self.single[token] = not (bad[token] or not self.single[self.head[token]] or not self.single[self.rear[token]])

    def _build_trie(self) -> None:
        """All tokens byte by byte: ``edges`` holds node * 256 + byte, ``leads_to`` the next node."""
        edges: dict[int, int] = {}
        ends = {}
        for spelling, number in self.ids.items():
            node = 0
            for byte in spelling:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            ends[node] = number
        self.edges, self.leads_to = np.array(sorted(edges.items())).T
        self.token_at = np.full(len(edges) + 1, -1)
        self.token_at[list(ends)] = list(ends.values())

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of tokens merges; ``NEVER`` if it does not."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, inside: bool = False) -> np.ndarray:
        """Whether tokens next to each other stay apart when their bytes are merged together.

        Merging is followed backward from the two tokens: at any time, one part ends at the border and
        one begins there, and a merge of the two spoils the pair if it comes before either is used
        up. Of equal merges, the one further left comes first. With ``inside``, the merge of the two
        whole tokens is allowed.
        """
        good = np.ones(len(left), bool)
        at = np.arange(len(left))
        left_until, right_until = np.full(len(left), NEVER), np.full(len(left), NEVER)
        first = inside
        while len(at):
            rank = self.merge_ranks(left, right)
            spoilt = (rank < left_until) & (rank <= right_until) & (rank != NEVER)
            if first:
                left_until = right_until = rank  # whatever else crosses the border must come earlier
                spoilt, first = np.zeros(len(at), bool), False
            good[at[spoilt]] = False
            undo_left = self.born[left] > self.born[right]
            left_until = np.where(undo_left, self.born[left], left_until)
            right_until = np.where(undo_left, right_until, self.born[right])
            left, right, done = (np.where(undo_left, self.rear[left], left), np.where(undo_left, right, self.head[right]),
                                 ~undo_left & (self.born[right] < 0))
            stay = ~(spoilt | done)
            at, left, right = at[stay], left[stay], right[stay]
            left_until, right_until = left_until[stay], right_until[stay]
        return good


def propose(data: np.ndarray, start: np.ndarray, end: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The longest token at each place of every word, from its start: word numbers and tokens.

    All words walk down the trie together, a byte at a time, and go back to where their last token ended.
    """
    word, at, end = np.arange(len(start)), start.copy(), end.copy()
    node, token, token_end = (np.zeros(len(start), np.int64) for _ in range(3))
    owners, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(word):
        step = node * 256 + data[np.minimum(at, len(data) - 1)]
        edge = np.minimum(np.searchsorted(vocabulary.edges, step), len(vocabulary.edges) - 1)
        goes_on = (at < end) & (vocabulary.edges[edge] == step)
        at = at + 1
        node = np.where(goes_on, vocabulary.leads_to[edge], 0)
        found = vocabulary.token_at[node]
        longer = found >= 0
        token, token_end = np.where(longer, found, token), np.where(longer, at, token_end)
        stuck = np.flatnonzero(~goes_on)
        owners.append(word[stuck])
        tokens.append(token[stuck])
        at[stuck] = token_end[stuck]
        left = goes_on | (at < end)
        word, at, end, node, token, token_end = (x[left] for x in (word, at, end, node, token, token_end))
    owner, token = np.concatenate(owners), np.concatenate(tokens)
    order = np.argsort(owner, kind="stable")
    return owner[order], token[order]


def merge(owner: np.ndarray, tokens: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the pairs of every word in order of rank, equal ones from the left.

    Takes and returns word numbers (ascending) and tokens. Each round makes one merge in every word
    that has one left.
    """
    done_owner, done_tokens, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], tokens.copy()
    rank = np.full(len(tokens), NEVER)  # of the pair that starts here
    near = np.flatnonzero(owner[1:] == owner[:-1])
    rank[near] = vocabulary.merge_ranks(tokens[near], tokens[near + 1])
    while len(tokens):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        least = np.minimum.reduceat(rank, first)
        sizes = np.diff(np.append(first, len(tokens)))
        least_here = np.repeat(least, sizes)
        open_words = least_here != NEVER
        done_owner.append(owner[~open_words])
        done_tokens.append(tokens[~open_words])
        at = np.flatnonzero((rank == least_here) & open_words)
        at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])] if len(at) else at
        tokens[at] = vocabulary.made[rank[at]]
        keep = open_words.copy()
        keep[at + 1] = False
        # The merged token takes over whether anything follows in its word.
        rank[at] = np.where(rank[at + 1] == NEVER, NEVER, 0)
        moved = (np.cumsum(keep) - 1)[at]
        owner, tokens, rank = owner[keep], tokens[keep], rank[keep]
        for pair in (moved, moved - 1):
            pair = pair[(pair >= 0) & (pair + 1 < len(owner))]
            inside = owner[pair] == owner[pair + 1]
            rank[pair[~inside]] = NEVER
            rank[pair[inside]] = vocabulary.merge_ranks(tokens[pair[inside]], tokens[pair[inside] + 1])
    owner, tokens = np.concatenate(done_owner), np.concatenate(done_tokens)
    order = np.argsort(owner, kind="stable")
    return owner[order], tokens[order]


def merge_long(tokens: list[int], vocabulary: Vocabulary) -> list[int]:
    """``merge`` for one long word: its pairs wait in a heap, so the time hardly outgrows its length."""
    tokens, count = list(tokens), len(tokens)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    waiting = []

    def look(at: int) -> None:
        rank = vocabulary.rank.get(tokens[at] * vocabulary.size + tokens[after[at]])
        if rank is not None:
            heapq.heappush(waiting, (rank, at, tokens[at], tokens[after[at]]))

    for at in range(count - 1):
        look(at)
    while waiting:
        rank, at, left, right = heapq.heappop(waiting)
        following = after[at]
        if tokens[at] != left or following >= count or tokens[following] != right:
            continue  # one of the two has been merged since
        tokens[at], tokens[following] = int(vocabulary.made[rank]), -1
        after[at] = after[following]
        if after[at] < count:
            before[after[at]] = at
            look(at)
        if before[at] >= 0:
            look(before[at])
    return [token for token in tokens if token >= 0]


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words (a BINARY array), as offsets and tokens."""
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data or b"\0", np.uint8)
    owner, tokens = propose(data, bounds[:-1], bounds[1:], vocabulary)
    failed = np.zeros(len(words), bool)
    failed[owner[~vocabulary.single[tokens]]] = True
    near = np.flatnonzero(owner[1:] == owner[:-1])
    failed[owner[near[~vocabulary.compatible(tokens[near], tokens[near + 1])]]] = True

    size = np.diff(bounds)
    again = np.flatnonzero(failed & (size <= LONG_WORD))
    single_bytes = np.repeat(again, size[again])
    at = np.arange(len(single_bytes)) - np.repeat(np.cumsum(size[again]) - size[again], size[again])
    parts = [(owner[~failed[owner]], tokens[~failed[owner]]),
             merge(single_bytes, vocabulary.of_byte[data[bounds[single_bytes] + at]], vocabulary)]
    for long in np.flatnonzero(failed & (size > LONG_WORD)):
        merged = merge_long(vocabulary.of_byte[data[bounds[long]:bounds[long + 1]]].tolist(), vocabulary)
        parts.append((np.full(len(merged), long), np.array(merged)))
    owner, tokens = (np.concatenate(part) for part in zip(*parts))
    return np.searchsorted(np.sort(owner), np.arange(len(words) + 1)), tokens[np.argsort(owner, kind="stable")]


class Encoder:
    """Splits texts into words and encodes each distinct word of a block once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        names = "|".join(regex.escape(name) for name in sorted(vocabulary.special, key=len, reverse=True))
        self.special = regex.compile(f"({names})") if names else None
        # Letters and digits that Unicode gained after the version the vocabulary's splitter knows.
        every = "".join(chr(c) for c in range(0x80, 0x110000) if not 0xD800 <= c < 0xE000)
        recent = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
        self.recent = frozenset(recent)
        self.as_sign = dict.fromkeys(map(ord, recent), "\N{SECTION SIGN}")

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens are words of their own."""
        words = []
        for nth, piece in enumerate(self.special.split(text) if self.special else [text]):
            if nth % 2:
                words.append(piece)
            elif not piece.isascii() and not self.recent.isdisjoint(piece):
                words += [piece[slice(*m.span())] for m in self.words.finditer(piece.translate(self.as_sign))]
            else:
                words += self.words.findall(piece)
        return words

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed tokens of every text."""
        split = [self.split(text) if text else [] for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, split)])
        coded = pa.array([word for words in split for word in words], pa.string()).dictionary_encode()
        offsets, tokens = encode_words(coded.dictionary.cast(pa.binary()), self.vocabulary)
        start, length = offsets[:-1].copy(), np.diff(offsets)
        for name, number in self.vocabulary.special.items():
            at = pc.index(coded.dictionary, name).as_py()
            if at >= 0:
                start[at], length[at] = len(tokens), 1
                tokens = np.append(tokens, number)
        codes = coded.indices.to_numpy()
        sizes = length[codes]
        place = np.cumsum(sizes) - sizes
        packed = tokens[np.repeat(start[codes] - place, sizes) + np.arange(int(sizes.sum()))].astype("<u4")
        bounds = np.append(place, len(packed))[ends] * 4
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(packed.tobytes())])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the tokens of each text, as the column ``tokens``, in place of the texts.

    Tokens are packed as little-endian unsigned 32-bit integers; a NULL text has none. Special tokens
    that are spelled out in a text become these tokens.
    """
    kept = [column for column in docs.columns if column not in (text, tokens)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for block in blocks(batches, text):
            yield pa.RecordBatch.from_arrays([*map(block.column, kept), encoder.encode(block.column(text))],
                                             names=[*kept, tokens])

    schema = StructType([*(docs.schema[column] for column in kept), StructField(tokens, BinaryType())])
    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(tokens: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of packed tokens, special ones included; bytes that are no UTF-8 are replaced."""
    spelled = vocabulary.spelled

    @F.arrow_udf("string")
    def run(packed: pa.Array) -> pa.Array:
        return pa.array([b"".join([spelled[t] for t in np.frombuffer(row.as_buffer(), "<u4").tolist()])
                         .decode("utf-8", "replace") if row.is_valid else None for row in packed], pa.string())

    return run(tokens)
