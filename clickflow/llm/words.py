"""Words and word shingles of Arrow text columns, computed on whole byte buffers.

A task reads its texts in slices of a megabyte. Word borders, lower-casing
of A-Z and word hashes come from numpy operations over a slice's bytes, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(separators: Iterable[int]) -> np.ndarray:
    """A table of 256 flags: True where a byte belongs to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words are runs of anything but a space, a tab or a line break.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("base", ())) < n:
        size = max(n, SLICE_BYTES)
        for key, value in (("base", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, value, dtype=np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["base"][:n], _powers["inverse"]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of at most ``limit`` text bytes, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text begins; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts. Words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def word_starts(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> np.ndarray:
    """Byte positions where words begin; a text's border ends a word."""
    inside = word_bytes[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begin[borders] = inside[borders]
    return np.flatnonzero(begin)


def find_words(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Find the words of every text and hash them, with A-Z lower-cased unless ``lower`` is false."""
    data, offsets = text_bytes(column)
    starts = word_starts(data, offsets, word_bytes)
    if not len(starts):
        return Words(np.zeros(len(offsets), np.int64), starts, np.zeros(0, np.uint64))
    power, inverse = _power_table(len(data))
    values = np.where(word_bytes, _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES, _U(0))
    sums = np.add.reduceat(values[data] * power, starts)
    return Words(np.searchsorted(starts, offsets), starts, mix(sums * inverse[starts]))


def word_bytes_at(data: bytes, offsets: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The words that begin at ``starts`` in texts that lie end to end in ``data``."""
    words = []
    ends = offsets[np.searchsorted(offsets, starts, side="right")] if len(starts) else starts
    for start, end in zip(starts.tolist(), ends.tolist()):
        word = data[start:min(end, start + 200)].split(None, 1)[0]
        words.append(word if len(word) < 200 else data[start:end].split(None, 1)[0])
    return words


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= _U(_BASE)
        total += hashes[i:n + i]
    return mix(total)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per text: its distinct ``size``-word shingles as sorted hashes. A text with
    fewer words gives one shingle of all its words; one without words, none."""
    words = find_words(column)
    windows = window_hashes(words.hashes, size)
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= size:
            yield np.unique(windows[first:last - size + 1])
        elif last > first:
            yield window_hashes(words.hashes[first:last], last - first) + _U(last - first)
        else:
            yield np.zeros(0, np.uint64)


class Memo:
    """Results by 64-bit key, one for each slot of a table of fixed size.

    A key that was found again keeps its slot when the next other key comes, so common keys stay.
    """

    def __init__(self, bits: int, width: int, kind: np.typing.DTypeLike = np.float32):
        self._shift = _U(64 - bits)
        self._keys = np.full(1 << bits, ~_U(0))
        self._found = np.zeros(1 << bits, bool)
        self._values = np.zeros((1 << bits, width), kind)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values by key, and the places of the keys whose values are not known."""
        slot = mix(keys) >> self._shift
        known = self._keys[slot] == keys
        self._found[slot[known]] = True
        return self._values[slot], np.flatnonzero(~known)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        slot = mix(keys) >> self._shift
        # Of keys that share a slot the last one gets both.
        slot, last = np.unique(slot[::-1], return_index=True)
        free = ~self._found[slot]
        self._found[slot] = False
        slot, last = slot[free], last[free]
        self._keys[slot], self._values[slot] = keys[::-1][last], values[::-1][last]
