"""Find passages of evaluation benchmarks in training texts, and remove them.

The benchmark's word windows are hashed and sent to every executor.  Training
texts are scanned in place: no text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from replisync.llm.flat import ALPHANUMERIC, LOWER, Texts, Words, slices
from replisync.llm.frames import keeping, packed, stored, unpacked, without

#: Benchmark windows sent to the executors at once (about 100 MB); a larger benchmark takes several scans.
WINDOWS_PER_SCAN = 1_000_000

FOUND = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())),
                    StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])))])


def _passage(texts: Texts, words: Words, first: int, size: int) -> bytes:
    return b" ".join(LOWER[texts.data[a:b]].tobytes() for a, b in zip(words.starts[first:first + size], words.ends[first:first + size], strict=True))


def _item_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts.of(batch.column("text"))
            words = texts.words(ALPHANUMERIC)
            at, found = words.windows(size, short=True)
            rows = words.row[at]
            sizes = np.minimum(words.counts()[rows], size)
            yield pa.RecordBatch.from_arrays([
                batch.column("item").take(pa.array(rows)), pa.array(sizes.astype(np.int32)), pa.array(found.view(np.int64)),
                pa.array([_passage(texts, words, a, n) for a, n in zip(at, sizes, strict=True)], pa.binary())], ["item", "size", "hash", "words"])

    return run


class _Index:
    """Benchmark windows by hash, for each window size."""

    def __init__(self, rows: list) -> None:
        self.passages: dict[tuple[int, int], dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, size, found, words in rows:
            self.passages[size, found][bytes(words)].update([] if item is None else [item])
        by_size = defaultdict(list)
        for size, found in self.passages:
            by_size[size].append(found)
        self.hashes = {size: np.sort(np.array(found, np.int64).view(np.uint64)) for size, found in by_size.items()}
        self.passages = {k: dict(v) for k, v in self.passages.items()}

    def hits(self, texts: Texts, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, number of words and items of each window that occurs, after comparing the words themselves."""
        for size, known in self.hashes.items():
            at, found = words.windows(size)
            maybe = np.zeros(1 << 16, bool)
            maybe[known >> np.uint64(48)] = True
            some = np.flatnonzero(maybe[found >> np.uint64(48)])
            place = np.minimum(np.searchsorted(known, found[some]), len(known) - 1)
            for k in some[known[place] == found[some]]:
                items = self.passages[size, int(found[k].view(np.int64))].get(_passage(texts, words, at[k], size))
                if items is not None:
                    yield int(at[k]), size, items


def _scan(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "row.text"):
            texts = Texts.of(batch.column("row").field("text"))
            words = texts.words(ALPHANUMERIC)
            n, edges, items = batch.num_rows, np.zeros(len(words.hash) + 1, np.int64), defaultdict(set)
            for first, size, names in index.value.hits(texts, words):
                edges[first] += 1
                edges[first + size] -= 1
                items[int(words.row[first])] |= names
            if "spans" in batch.schema.names:  # of earlier scans
                for row, (runs, names) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)):
                    items[row].update(names)
                    for run in runs:
                        edges[np.searchsorted(words.starts, texts.starts[row] + run["start"])] += 1
                        edges[np.searchsorted(words.starts, texts.starts[row] + run["end"])] -= 1
            hit = np.cumsum(edges[:-1]) > 0
            spans = defaultdict(list)
            for k in np.flatnonzero(hit):
                row = int(words.row[k])
                start, end = (int(x[k] - texts.starts[row]) for x in (words.starts, words.ends))
                if spans[row] and hit[k - 1]:
                    spans[row][-1]["end"] = end
                else:
                    spans[row].append({"start": start, "end": end})
            counts = words.counts(), np.bincount(words.row[hit], minlength=n)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), *[pa.array(x.astype(np.int64)) for x in counts],
                pa.array([sorted(items.get(i, ())) for i in range(n)], pa.list_(pa.string())),
                pa.array([spans.get(i, []) for i in range(n)], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["row", *FOUND.names])

    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark where texts repeat ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``).

    Words are letters and digits, A-Z lower-cased; anything else separates
    them.  An item with fewer words than ``window`` is one window.  Returns the
    input columns plus ``n_words``, ``n_hit`` (words inside such a window),
    ``items`` (their ids as sorted strings) and ``spans`` (UTF-8 byte ranges of
    runs of hit words, end exclusive).

    NULL and empty texts have no words, in ``docs`` and in ``benchmark``.  An
    item without an id is found too, but not listed.  An empty benchmark hits
    nothing.  Repeated rows are treated alike.
    """
    spark = docs.sparkSession
    windows = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
                     .mapInArrow(_item_windows(window), "item string, size int, hash bigint, words binary").distinct(), "benchmark")
    scans = max(1, -(-windows.count() // WINDOWS_PER_SCAN))
    found = packed(docs)
    schema = StructType([found.schema["row"], *FOUND.fields])
    for part in range(scans):
        index = spark.sparkContext.broadcast(_Index(windows.where(F.pmod("hash", F.lit(scans)) == part).collect()))
        found = (stored(found, "benchmark-scan") if part else found).mapInArrow(_scan(index), schema)
    return unpacked(found, **{name: F.col(name) for name in FOUND.names})


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, remove: str = "documents") -> DataFrame:
    """Remove documents that ``find_benchmark`` hits, or with ``remove="spans"`` only the hit passages.

    Returns the input columns.  Rows without a hit stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")

    def step(rows: DataFrame) -> DataFrame:
        found, clean = find_benchmark(rows, benchmark, window), F.col("n_hit") == 0
        if remove == "documents":
            return found.where(clean)
        rest = without(F.col("text").cast("binary"), F.col("spans")).cast("string")
        return found.withColumn("text", F.when(clean, F.col("text")).otherwise(rest))

    return keeping(docs, FOUND.names, step)
