"""Words of whole texts as arrays: positions, hashes and word windows of an Arrow batch, without a loop over words."""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_KIND = np.zeros(256, np.uint8)  # 1: ASCII letter, 2: ASCII mark
_KIND[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in "'|"]] = 2
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_PLAIN = np.arange(256, dtype=np.uint64)


@dataclass
class Words:
    """The words of a batch of texts, in order: their hashes, first and past-the-last byte, and each text's share."""

    data: np.ndarray  # bytes of all texts
    texts: np.ndarray  # where each text starts in data, and the end of the last
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of all words
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts) - 1), self.counts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = n + n // 8
        made = []
        for base in (_BASE, _INVERSE):
            x = np.full(size, base, np.uint64)
            x[0] = 1
            made.append(np.multiply.accumulate(x))
        _powers = (made[0], made[1])
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array of texts, and where each starts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((_LOWER if lower else _PLAIN)[data] + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def words_of(texts: pa.Array, lower: bool = False, part_marks: bool = False) -> Words:
    """Words are runs of anything but ASCII white space; with lower, A-Z hash as a-z.

    With ``part_marks`` a word also ends where an ASCII letter and an ASCII mark
    (any but the apostrophe and the bar, which words and special tokens need) meet.
    """
    data, offsets = text_bytes(texts)
    word = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=word[:-1])
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[offsets] = word[offsets]
    ends = word[:-1] & (~word[1:])
    if part_marks and len(data):
        kind = _KIND[data]
        parts = np.flatnonzero(kind[1:] * kind[:-1] == 2)
        begins[parts + 1] = True
        ends[parts] = True
    cuts = offsets[(offsets > 0)] - 1
    ends[cuts] = word[cuts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hashes(data, start, end, lower))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n neighbouring words of a batch, by the first of them; windows may reach into the next text."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : len(hashes) - n + 1 + i]
    return mix(total)


def slices(table: pa.Table | pa.RecordBatch, column: str, most_bytes: int = 1 << 20):
    """Cut a batch into runs of rows with about that many bytes of text each, so that arrays per byte stay small."""
    lengths = np.diff(text_bytes(table.column(column))[1])
    group = np.cumsum(lengths) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield table.slice(a, b - a)
    return_memory()


def return_memory() -> None:
    """Give freed memory back to the system: Python workers live on between tasks, beside the executor's heap."""
    global _powers
    _powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
