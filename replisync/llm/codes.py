"""Short codes for vectors: one codebook per part of the vector, in whole numbers throughout.

The nearest entry of a codebook is found by slicing and intersecting.  For every
dimension the entries' coordinates are sorted, and each place in that order has a
bit mask of the entries before it.  A radius around a vector cuts a range out of
every dimension; two masks give the entries in the range, and the intersection over
all dimensions holds every entry within the radius.  The radius starts as the
distance to an entry that is close in one dimension, so the nearest entry is always
inside and only the few in the intersection are measured.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from replisync.llm.frames import packed, stored, unpacked

#: Rows measured at a time.
ROWS = 8192
LONGEST = (1 << 63) - 1


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]``: the codebook of part ``p``, one entry per row, in multiples of 1 / ``scale``."""

    entries: list[np.ndarray]
    scale: int
    width: int


def _narrow(values: np.ndarray) -> np.ndarray:
    """As 64-bit numbers if squared distances between such values fit, else as Python's."""
    small = not values.size or max(abs(values.min()), abs(values.max())) * math.sqrt(values.shape[-1]) < 1 << 30
    return values.astype(np.int64 if small else object)


def _whole(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``, exact for every size of ``x``."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    if np.abs(x).max(initial=0) * scale < 1 << 62:
        return _narrow(np.floor(x * scale).astype(np.int64))
    return np.array([int(v) * scale if abs(v) >= 1 << 53 else math.floor(v * scale) for v in x.ravel().tolist()], object).reshape(x.shape)


def _radius(squared: np.ndarray) -> np.ndarray:
    """A whole number that is no less than the root."""
    if squared.dtype == object:
        return np.array([math.isqrt(v) + 1 for v in squared], object)
    return np.sqrt(squared).astype(np.int64) + 1


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` its nearest entry, the first of equally near ones, and the squared distance."""
    size, width = entries.shape
    order = np.argsort(entries, axis=0, kind="stable")
    coordinates = np.take_along_axis(entries, order, 0)
    number = np.arange(size)
    bit = np.zeros((size, -(-size // 64)), "<u8")
    bit[number, number // 64] = np.uint64(1) << (number % 64).astype(np.uint64)

    spread = coordinates[-1] - coordinates[0]
    lead = int(np.argmax(spread))
    close = order[np.minimum(np.searchsorted(coordinates[:, lead], x[:, lead]), size - 1), lead]
    radius = _radius(((x - entries[close]) ** 2).sum(axis=1))

    inside = np.full((len(x), bit.shape[1]), ~np.uint64(0), "<u8")
    for j in range(width):
        before = np.concatenate([np.zeros_like(bit[:1]), np.bitwise_or.accumulate(bit[order[:, j]])])
        low = np.searchsorted(coordinates[:, j], x[:, j] - radius, "left")
        high = np.searchsorted(coordinates[:, j], x[:, j] + radius, "right")
        inside &= before[high] ^ before[low]

    row, entry = np.nonzero(np.unpackbits(inside.view(np.uint8), axis=1, bitorder="little"))
    squared = ((x[row] - entries[entry]) ** 2).sum(axis=1)
    least = np.minimum.reduceat(squared, np.searchsorted(row, np.arange(len(x))))
    best = np.flatnonzero(squared == least[row])
    return entry[best[np.unique(row[best], return_index=True)[1]]], least


def _assigned(column: pa.Array, books: Codebooks) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per part: its number, the vectors' pieces, their nearest entries and the squared distances."""
    x = _whole(column, books.width, books.scale)
    for part, (piece, entries) in enumerate(zip(np.split(x, len(books.entries), axis=1), books.entries, strict=True)):
        yield part, piece, *nearest(piece, entries)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _sums(books: Codebooks):
    """Number and sum of the pieces assigned to each entry, one row per entry in use for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = [np.zeros(len(e), np.int64) for e in books.entries]
        total = [np.zeros(e.shape, object) for e in books.entries]
        for batch in _pieces(batches):
            for part, piece, entry, _ in _assigned(batch.column("vector"), books):
                count[part] += np.bincount(entry, minlength=len(count[part]))
                added = np.zeros(total[part].shape, piece.dtype)
                np.add.at(added, entry, piece)
                total[part] += added.astype(object)
        used = [(part, int(entry)) for part, n in enumerate(count) for entry in np.flatnonzero(n)]
        yield pa.RecordBatch.from_arrays([
            pa.array([part for part, _ in used], pa.int32()), pa.array([entry for _, entry in used], pa.int32()), pa.array([int(count[p][e]) for p, e in used], pa.int64()),
            pa.array([[str(v) for v in total[p][e]] for p, e in used], pa.list_(pa.string()))], ["part", "entry", "n", "total"])

    return run


def _means(group: pa.Table) -> pa.Table:
    """The mean of one entry's pieces, rounded down.  Sums travel as text, since they may exceed 64 bits."""
    total = [sum(int(v) for v in values) for values in zip(*group.column("total").to_pylist(), strict=True)]
    n = sum(group.column("n").to_pylist())
    return pa.table({"part": group.column("part")[:1], "entry": group.column("entry")[:1], "mean": pa.array([[str(v // n) for v in total]], pa.list_(pa.string()))})


def _usable(vector: Column, parts: int) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0), F.lit(False))


def train_codebooks(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks | None:
    """Fit one codebook of ``size`` entries for each of ``parts`` equal parts of the vectors (``vec_id``, ``embedding``).

    Codebooks start as the vectors with the smallest ids.  Each round reads all
    vectors, assigns every part to its nearest entry and moves the entry to the mean
    of its parts, rounded down; an unused entry stays.  Only sums per entry leave the
    tasks.  With fewer vectors than ``size``, there are as many entries as vectors.

    Vectors that :func:`encode` gives no code take no part.  None without any other.
    """
    good = stored(vectors.where(_usable(F.col("embedding"), parts)).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), "vectors")
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = good.orderBy(*order).select(F.size("vector")).first()
    if first is None:
        return None
    good = good.where(F.size("vector") == first[0])
    start = _whole(good.orderBy(*order).limit(size).toArrow().column("vector").combine_chunks(), first[0], scale)
    books = Codebooks([_narrow(e) for e in np.split(start, parts, axis=1)], scale, first[0])
    for _ in range(rounds):
        sums = good.select("vector").mapInArrow(_sums(books), "part int, entry int, n bigint, total array<string>")
        entries = [e.astype(object) for e in books.entries]
        for part, entry, mean in sums.groupBy("part", "entry").applyInArrow(_means, "part int, entry int, mean array<string>").collect():
            entries[part][entry] = [int(v) for v in mean]
        books = Codebooks([_narrow(e) for e in entries], scale, first[0])
    return books


def encode(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """Add ``code``, the index of the nearest entry for each part, and ``error``, the squared distances summed.

    ``error`` is in squared multiples of 1 / ``scale``, and 2^63 - 1 at most.  Both are
    NULL for a vector that is NULL or empty, holds a NULL or non-finite component, or
    has another length than the codebooks; without codebooks that is every vector.
    """
    if books is None:
        return unpacked(packed(vectors), code=F.lit(None).cast("array<int>"), error=F.lit(None).cast("long"))
    usable = _usable(F.col("embedding"), len(books.entries)) & (F.size("embedding") == books.width)
    rows = packed(vectors, usable=F.coalesce(usable, F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            some = np.flatnonzero(batch.column("usable").to_numpy(zero_copy_only=False))
            code, error = np.zeros((len(some), len(books.entries)), np.int32), np.zeros(len(some), object)
            if len(some):
                for part, _, entry, squared in _assigned(batch.column("row").field("embedding").take(pa.array(some)), books):
                    code[:, part] = entry
                    error += squared.astype(object)
            place = np.full(batch.num_rows, -1)
            place[some] = np.arange(len(some))
            place = pa.array(place, mask=place < 0)
            codes = pa.FixedSizeListArray.from_arrays(pa.array(code.reshape(-1)), code.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), codes.take(place), pa.array([min(int(e), LONGEST) for e in error], pa.int64()).take(place)],
                                             ["row", "code", "error"])

    schema = StructType([rows.schema["row"]]).add("code", ArrayType(IntegerType())).add("error", LongType())
    return unpacked(rows.mapInArrow(run, schema), code=F.col("code"), error=F.col("error"))


def decode(code: list[int], books: Codebooks) -> list[float]:
    """The vector that a code stands for."""
    return [int(v) / books.scale for entries, entry in zip(books.entries, code, strict=True) for v in entries[entry]]
