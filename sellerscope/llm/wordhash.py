"""Hashes of all words of many texts at once, with array operations over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows of about ``size`` bytes; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, positions, data = column.buffers()
    offsets = np.frombuffer(positions, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class WordHasher:
    """Splits texts at separator bytes and hashes each word, by default without regard to ASCII case."""

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = True):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            steps = np.full(max(size, SLICE_BYTES + 1), _BASE, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            self.inverses = np.multiply.accumulate(steps)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end bytes of all words; no word crosses a row."""
        inside = self.inside[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each word, word offsets of the rows)."""
        self._grow(len(data) + 1)
        starts, ends = self.spans(data, offsets)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts]), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has one hash, of its whole sequence; a row without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= size:
            found = np.sort(runs[first : last - size + 1])
            fresh = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=fresh[1:])
            yield found[fresh]
        elif last > first:
            yield mix(np.atleast_1d((words[first:last] * factors[: last - first]).sum(dtype=np.uint64)))
        else:
            yield words[:0]
