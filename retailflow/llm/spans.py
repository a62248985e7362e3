"""Words, lines and their 64-bit hashes, found for a whole Arrow column at once with numpy.

Positions are byte offsets into the column's UTF-8 data. A null text has no bytes.
Hashes are polynomial (Rabin-Karp) sums taken from prefix sums, so the hash of any
span costs the same whatever its length. They are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LENGTH = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}

#: Bytes of a text that one call works on; a longer text is worked on alone.
SLICE_BYTES = 1 << 20

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def span_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any run of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` values from ``starts``, wherever they stand."""
    return (sums[starts + size] - sums[starts]) * _power(_INVERSE, len(sums))[starts]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def repeated(first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier item of their text, and which equal any other item of it.

    ``first[i]`` is the index of text i's first item; one more entry ends the last text.
    """
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = hashes ^ mix(owner + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within one text, and the index of each run's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = span_sums(hashes)
    runs = mix((sums[n:] - sums[:-n]) * _power(_INVERSE, len(hashes) - n + 1))
    end = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(n, len(hashes) + 1) <= end[: len(runs)])
    return runs[at], at


def covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of n words from one of ``starts``."""
    steps = np.bincount(starts, minlength=total + 1) - np.bincount(starts + n, minlength=total + 1)
    return np.cumsum(steps[:-1]) > 0


class Texts:
    """The texts of an Arrow string column; ``fold`` lower-cases A-Z before hashing."""

    def __init__(self, column: pa.Array, fold: bool = False) -> None:
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and data.size else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        if fold:
            self.data = _LOWER[self.data]
        self._hash_sums: np.ndarray | None = None
        self._characters: np.ndarray | None = None

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are in the table ``wanted``."""
        return np.diff(self._running(wanted)[self.bounds])

    def _running(self, wanted: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(wanted[self.data], out=out[1:])
        return out

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Code points of each span."""
        if self._characters is None:
            self._characters = self._running((np.arange(256) & 0xC0) != 0x80)
        return self._characters[ends] - self._characters[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        if self._hash_sums is None:
            self._hash_sums = span_sums(_BYTE_VALUES[self.data])
        inverse = _power(_INVERSE, len(self.data) + 1)
        sums = (self._hash_sums[ends] - self._hash_sums[starts]) * inverse[starts]
        return mix(sums + (ends - starts).astype(np.uint64) * _LENGTH)

    def words(self, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the index of each text's first word (one more ends the last)."""
        inside = ~separators[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines, and the index of each text's first line; an empty text has one."""
        breaks = np.flatnonzero(self.data == 10)
        first = np.searchsorted(breaks, self.bounds) + np.arange(len(self.bounds))
        opens = np.zeros(first[-1], bool)
        opens[first[:-1]] = True
        starts, ends = np.empty(len(opens), np.int64), np.empty(len(opens), np.int64)
        starts[opens], starts[~opens] = self.bounds[:-1], breaks + 1
        closes = np.roll(opens, -1)
        ends[closes], ends[~closes] = self.bounds[1:], breaks
        return starts, ends, first

    def line_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all lines without white space at both ends: hash, code points, words; and each text's first line."""
        starts, ends, first = self.lines()
        word_starts, word_ends, _ = self.words()
        low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
        some = high > low
        begin, end = starts.copy(), starts.copy()
        begin[some], end[some] = word_starts[low[some]], word_ends[high[some] - 1]
        return self.hashes(begin, end), self.characters(begin, end), high - low, first
