"""Vectorised word and shingle hashing over Arrow text columns.

Words are maximal runs of bytes other than space and \\x09-\\x0D, after lower-casing
A-Z. All functions work on whole texts; nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 4_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = np.uint64(_MULTIPLIER)
_STEP_INVERSE = np.uint64(pow(_MULTIPLIER, -1, 1 << 64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling-hash multiplier and of its inverse, at least ``length`` of each."""
    if len(_powers["up"]) < length:
        size = max(length, CHUNK_BYTES + 1)
        for name, base in (("up", _STEP), ("down", _STEP_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class RollingHash:
    """Hashes of any substring of ``data`` from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64, out=self._prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._prefix[end] - self._prefix[start]) * self._down[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each substring of ``length`` bytes, by start."""
        count = len(self._prefix) - length
        return mix((self._prefix[length:] - self._prefix[:count]) * self._down[:count])


@dataclass
class TextBlock:
    """Some consecutive texts of a column as one byte array; text i is data[offsets[i]:offsets[i+1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``limit`` bytes, never inside a text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in order, and the number of words of each text."""
    data = _LOWER[block.data]
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[block.offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[block.offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    counts = np.diff(np.searchsorted(starts, block.offsets))
    return RollingHash(data).of(starts, ends), counts


def shingle_sets(block: TextBlock, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct word shingles as 64-bit hashes.

    A text of fewer than ``width`` words, but not none, has its whole word sequence as
    its only shingle. A text without words has an empty set.
    """
    words, counts = word_hashes(block)
    ends = np.cumsum(counts)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = mix(rolled + words[i : i + len(rolled)])
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
        start = end - count
        if count >= width:
            sets.append(np.unique(rolled[start : end - width + 1]))
        elif count:
            short = np.full(1, count, np.uint64)
            for word in words[start:end]:
                short = mix(short + word)
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
