"""Whole Arrow text columns as flat numpy arrays: bytes, words, hashes.

The Python side of the text operators works on the UTF-8 bytes of many
documents at once instead of on one Python string per word. Every function
here takes the bytes of a chunk of documents and the offsets of the documents
in it, so the memory of a task follows the chunk size, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry lookup that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_set(WHITE_SPACE)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, data, offsets)`` slices of about ``max_bytes``.

    ``data`` holds the UTF-8 bytes of the rows and ``offsets`` the start of
    each row in it plus the end. A NULL counts as an empty text. A text longer
    than ``max_bytes`` is a slice of its own; texts are never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def split_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes in the lookup ``members``, none across documents.

    Returns the byte start and end of each word, and the index of the first
    word of each document plus the number of words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = members[data]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    opens = inside[1:-1] & ~inside[:-2]
    opens[cuts] = inside[cuts + 1]
    closes = inside[1:-1] & ~inside[2:]
    closes[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0]]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, the same wherever the run lies."""
    global _powers
    if len(_powers[0]) <= len(values):
        _powers = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(values) + 1, step, np.uint64)]), dtype=np.uint64)
            for step in (_STEP, _STEP_INVERSE)
        )
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span lies."""
    return hash_runs(_BYTE_VALUES[data], starts, ends)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges ``starts[i] .. starts[i] + lengths[i]``, one after the other."""
    lengths = np.asarray(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, np.int64) - before, lengths) + np.arange(int(lengths.sum()))


class KeyTable:
    """Numbers 64-bit keys in the order they are added; looks up many at once."""

    def __init__(self, bits: int = 16):
        self.bits, self.count = bits, 0
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys not in the table."""
        out = np.full(len(keys), -1, np.int32)
        slot = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            number = self.numbers[slot]
            same = self.keys[slot] == keys[left]
            out[left[same]] = number[same]
            on = ~same & (number >= 0)
            left, slot = left[on], (slot[on] + 1) & (len(self.keys) - 1)
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number distinct keys that are not in the table yet."""
        while (self.count + len(keys)) * 2 > len(self.keys):
            held = self.numbers >= 0
            old, numbers = self.keys[held], self.numbers[held]
            self.bits += 1
            self.keys, self.numbers = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)
            self._place(old, numbers)
        self._place(keys, np.arange(self.count, self.count + len(keys), dtype=np.int32))
        self.count += len(keys)

    def _place(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        slot = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        while len(keys):
            free = self.numbers[slot] < 0
            self.numbers[slot[free]] = numbers[free]
            won = free & (self.numbers[slot] == numbers)
            self.keys[slot[won]] = keys[won]
            keys, numbers, slot = keys[~won], numbers[~won], (slot[~won] + 1) & (len(self.keys) - 1)
