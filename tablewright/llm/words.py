"""Splitting whole texts into words inside Arrow batches.

All functions work on the UTF-8 bytes of a block of texts at once. A block holds at most
``BLOCK_BYTES`` of text (one text if that alone is longer), so memory does not follow the size of a
partition or of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20


def _table(is_word) -> bytes:
    lowered = bytes(range(256)).lower()
    return bytes(lowered[b] if is_word(lowered[b]) else 32 for b in range(256))


# Byte maps: A-Z to a-z, and every byte outside a word to a space.
BETWEEN_SPACES = _table(lambda b: b != 32 and not 9 <= b <= 13)
ALPHANUMERIC = _table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
LETTERS = _table(lambda b: 97 <= b <= 122 or b >= 128)


def blocks(batches: Iterable[pa.RecordBatch], text: str,
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold at most ``limit`` bytes together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def by_blocks(texts: pa.Array, score: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``score`` to a column of texts block by block and put the results together."""
    whole = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [score(block.column("text")) for block in blocks([whole], "text")]
    return pa.concat_arrays(parts) if parts else score(texts)


def split_words(texts: pa.Array, table: bytes = BETWEEN_SPACES) -> tuple[np.ndarray, pa.Array]:
    """The words of each text under a byte map: row offsets and all words in order.

    Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``. A NULL or empty text has none.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(len(texts) + 1, np.int64), pa.array([], pa.string())
    mapped = data.slice(int(bounds[0]), int(bounds[-1] - bounds[0])).to_pybytes().translate(table)
    clean = pa.Array.from_buffers(texts.type, len(texts), [
        None, pa.py_buffer((bounds - bounds[0]).astype(width).tobytes()), pa.py_buffer(mapped)])
    pieces = pc.ascii_split_whitespace(clean)
    words = pieces.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    count = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return count[pieces.offsets.to_numpy()], words.filter(filled)


def joined(words: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words joined by single spaces, with the start and end byte of each."""
    if not len(words):
        return b"", np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")
    return text[0].as_buffer().to_pybytes(), starts, ends


def hashed_vocabulary(words: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Each word's index into the block's distinct words, those words, and their 64-bit hashes."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    return coded.indices.to_numpy(), distinct, hashes
