"""Texts of an Arrow batch as one array of bytes, with word and window hashes over it.

Hashes come from running sums, so their cost does not depend on the length of
words or windows.  Equal strings have equal hashes everywhere; different ones
agree by chance only, about once in 2^64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; the working arrays take about 100 times as much.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers: dict[np.uint64, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(ranges: str) -> np.ndarray:
    """Which of the 256 bytes are in ``ranges``, given as pairs of first and last character."""
    table = np.zeros(256, bool)
    for first, last in zip(ranges[::2], ranges[1::2], strict=True):
        table[ord(first):ord(last) + 1] = True
    return table


#: Letters, digits and everything beyond ASCII, after lower-casing.
ALPHANUMERIC = byte_class("09az\x80\xff")
#: Everything but ASCII white space.
NOT_SPACE = ~byte_class("  \t\r")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= SLICE_BYTES * 4:
            _powers[base] = known
    return known[:n]


@dataclass
class Texts:
    """``data``: the bytes of all rows; row i is ``data[starts[i]:starts[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """NULL counts as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(raw[starts[0]:starts[-1]], starts - starts[0])

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Running sums from which ``hashed`` takes the hash of any range."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[table[self.data]] * _power(_BASE, len(self.data)), out=out[1:])
        return out

    def words(self, inside: np.ndarray) -> Words:
        """Runs of bytes of the class ``inside``, lower-cased, in row order."""
        flags = inside[LOWER[self.data]]
        first, last = flags.copy(), flags.copy()
        first[1:] &= ~flags[:-1]
        last[:-1] &= ~flags[1:]
        rows = self.starts[:-1][np.diff(self.starts) > 0]
        first[rows] = flags[rows]
        last[rows[1:] - 1] = flags[rows[1:] - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        row = np.searchsorted(self.starts, starts, "right") - 1
        return Words(starts, ends, row, hashed(self.sums(LOWER), starts, ends), len(self.starts) - 1)


def hashed(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges from ``starts`` to ``ends``."""
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


@dataclass
class Words:
    """Place, row and hash of each word; ``rows`` counts the rows, empty ones included."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def windows(self, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of all ``size`` consecutive words of a row; ``short``: a row with fewer is one window."""
        n = len(self.hash)
        total = np.zeros(max(0, n - size + 1), np.uint64)
        for k in range(size if len(total) else 0):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.hash[k:k + len(total)]
        at = np.flatnonzero(self.row[size - 1:] == self.row[:len(total)]) if len(total) else np.zeros(0, np.int64)
        found = mixed(total[at] + np.uint64(size))
        if short:
            counts = self.counts()
            few = np.flatnonzero((counts > 0) & (counts < size))
            begin = (np.cumsum(counts) - counts)[few]
            extra = np.zeros(len(few), np.uint64)
            for k in range(size - 1):
                more = k < counts[few]
                extra[more] = extra[more] * np.uint64(0xD6E8FEB86659FD93) + self.hash[begin[more] + k]
            at, found = np.concatenate([at, begin]), np.concatenate([found, mixed(extra + counts[few].astype(np.uint64))])
            order = np.argsort(at, kind="stable")
            at, found = at[order], found[order]
        return at, found


def slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the named text columns of each piece hold about ``SLICE_BYTES``, and one row at least.

    ``outer.inner`` names a field of a struct column.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        found = [batch.column(outer).field(inner) if inner else batch.column(outer) for outer, _, inner in (c.partition(".") for c in columns)]
        sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in found)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = min(max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right"))), at + SLICE_ROWS)
            yield batch.slice(at, to - at)
            at = to
