"""Remove byte passages that occur in an earlier document, of any wording and at any offset.

Equal strings are found as a suffix array finds them, by bucket-pointer
refinement: suffixes start in buckets of equal q-grams, and a bucket is refined
by sorting its members on the bucket identifiers of later offsets, which earlier
refinements have already made longer.  Two or three rounds tell strings of
``LENGTH`` bytes apart.

To spread the work, every string of ``LENGTH`` bytes belongs to the smallest
q-gram in it, by hash.  Neighbouring strings mostly share it and travel as one
run of bytes.  A first exchange sends only the q-grams, and returns which of
them several documents hold; only runs of those are sent and refined.

The runs at the edges of a passage hold the text next to it, so they differ from
document to document.  Where a q-gram has very many runs, they are not brought
together: hashes of their single strings find the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from replisync.llm.flat import Texts, hashed, mixed, slices
from replisync.llm.frames import packed, stored, unpacked

LENGTH = 50
GRAM = 16
#: Text that one task gathers before it sends anything; equal content in it is sent once.
GATHERED_BYTES = 4 << 20
#: Text per bucket of the first and of the second exchange.
GRAM_BUCKET, RUN_BUCKET = 16 << 20, 1 << 20
#: Runs of one q-gram that are refined together at most.
GRAM_RUNS = 1 << 13

RESULT = StructType([StructField("n_bytes", LongType()), StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
                     StructField("remaining", BinaryType())])

STRINGS = ["hash", "doc", "key", "start", "end"]
#: What the exchanges send of runs; each sends some of it.
SENT = {"doc": np.int64, "key": np.int64, "run": np.int32, "start": np.int64, "size": np.int64, "gram": np.uint32, "n": np.int32, "bytes": np.uint8}
MESSAGE = f"bucket bigint, payload struct<{', '.join(f'{name}: binary' for name in SENT)}>"

_SAME = np.arange(256, dtype=np.uint8)


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings that share their smallest q-gram: row, first byte, byte after the last, q-gram hash."""
    n, none = len(texts.data), np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, none.astype(np.uint64)
    sums = texts.sums(_SAME)
    at = np.arange(n - GRAM + 1)
    least = hashed(sums, at, at + GRAM)
    span, width = LENGTH - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(n + 1, np.int32)  # strings that end in their own row
    long = np.flatnonzero(np.diff(texts.starts) >= LENGTH)
    inside[texts.starts[long]] += 1
    inside[texts.starts[long + 1] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:len(least)]) > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    first[texts.starts[long]] = True
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + LENGTH
    return np.searchsorted(texts.starts, starts, "right") - 1, starts, ends, least[starts]


def _shared(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which members are in a group that several documents hold."""
    _, at = np.unique(group, return_inverse=True)
    low, high = np.full(at.max(initial=-1) + 1, np.iinfo(np.int64).max), np.full(at.max(initial=-1) + 1, np.iinfo(np.int64).min)
    np.minimum.at(low, at, doc)
    np.maximum.at(high, at, doc)
    return low[at] != high[at]


def _first(group: np.ndarray) -> np.ndarray:
    """Which members are the first of their group."""
    out = np.zeros(len(group), bool)
    out[np.unique(group, return_index=True)[1]] = True
    return out


def _opened(payloads: pa.ChunkedArray) -> pa.Table:
    """One row per run in the payloads that :func:`_sent` made."""
    together = payloads.combine_chunks()
    values = {name: Texts.of(together.field(name)).data.view(kind) for name, kind in SENT.items()}
    data, ends = values.pop("bytes"), np.cumsum(values["size"])
    found = pa.table({name: v for name, v in values.items() if len(v) == len(values["key"])})
    if not len(ends) or len(data) != ends[-1]:
        return found
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return found.append_column("bytes", pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))


def _joined(found: list[tuple]) -> list[np.ndarray | pa.Array]:
    """The columns of several results, each freed as soon as it is joined."""
    columns = [list(parts) for parts in zip(*found, strict=True)]
    found.clear()
    for k, parts in enumerate(columns):
        columns[k] = pa.concat_arrays(parts) if isinstance(parts[0], pa.Array) else np.concatenate(parts)
        parts.clear()
    return columns


def _gathered(batches: Iterator[pa.RecordBatch], read) -> Iterator[list]:
    """Results of ``read`` for slices that hold ``GATHERED_BYTES`` of text together."""
    found, size = [], 0
    for batch in slices(batches, "row.text"):
        texts = Texts.of(batch.column("row").field("text"))
        found.append(read(batch, texts))
        size += len(texts.data)
        if size >= GATHERED_BYTES:
            yield found
            found, size = [], 0
    if found:
        yield found


def _doc(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("row").field("doc_id").cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()


def _sent(bucket: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row per bucket.  Each field holds the bytes of all its values there, so a row costs little however few they are.

    With more text there are more buckets, and each gets less of what a task has gathered.
    """
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    begins = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
    cuts, fields = np.append(begins, len(bucket)), []
    for name, kind in SENT.items():
        if name not in columns:
            fields.append(pa.nulls(len(begins), pa.binary()))
            continue
        values = columns[name]
        if isinstance(values, pa.Array):
            texts = Texts.of(values.take(pa.array(order)))
            data, at = texts.data, texts.starts[cuts]
        else:
            data, at = values[order].astype(kind), cuts * np.dtype(kind).itemsize
        fields.append(pa.BinaryArray.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)]))
    return pa.RecordBatch.from_arrays([pa.array(bucket[begins]), pa.StructArray.from_arrays(fields, list(SENT))], ["bucket", "payload"])


def _settled(**columns: np.ndarray) -> pa.RecordBatch:
    """Results that need no exchange, under a bucket number of their own below 0."""
    own = -1 - int(columns["key"][:1].sum()) % (1 << 40)
    return _sent(np.full(len(columns["key"]), own), **columns)


def _gram_id(gram: np.ndarray, buckets: int) -> np.ndarray:
    """What the first exchange knows of a q-gram: its bucket and 32 bits of its hash."""
    return ((gram % np.uint64(buckets)).astype(np.int64) << 32) | (gram >> np.uint64(32)).astype(np.int64)


def _send_grams(buckets: int):
    """Every run's q-gram, as number ``run`` of its document.  What is shared within the gathered text is settled at once.

    One run then stands for all ``n`` of its q-gram there.

    32 bits of the hash are enough beside the bucket: a false match only lets a run go on to the second exchange.
    """

    def read(batch: pa.RecordBatch, texts: Texts):
        row, _, _, gram = _runs(texts)
        counts = np.bincount(row, minlength=batch.num_rows)
        run = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        return _doc(batch)[row], batch.column("key").to_numpy()[row], run.astype(np.int32), gram

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _gathered(batches, read):
            doc, key, run, gram = _joined(found)
            known = _shared(gram, doc)
            _, at, counts = np.unique(gram, return_inverse=True, return_counts=True)
            n = np.where(known, counts[at], 1).astype(np.int32)
            yield _settled(key=key[known], run=run[known])
            some = np.flatnonzero(~known | _first(gram))
            out = _sent((gram[some] % np.uint64(buckets)).astype(np.int64),
                        doc=doc[some], key=key[some], run=run[some], gram=gram[some] >> np.uint64(32), n=n[some])
            del doc, key, run, gram, known, at, counts, n, some
            yield out

    return send


def _find_grams(most: int):
    """Runs whose q-gram several documents hold; and as ``frequent`` the q-grams with more than ``most`` runs."""

    def find(group: pa.Table) -> pa.Table:
        found, bucket = _opened(group.column("payload")), group.column("bucket")[0].as_py()
        frequent = np.zeros(0, np.int64)
        if bucket >= 0:
            doc, gram, n = (found.column(c).to_numpy() for c in ("doc", "gram", "n"))
            _, at = np.unique(gram, return_inverse=True)
            some = _shared(gram, doc) | (np.bincount(at, n > 1) > 0)[at]
            frequent = np.unique(gram[some & (np.bincount(at, n) > most)[at]]).astype(np.int64) | (bucket << 32)
            found = found.filter(pa.array(some))
        none = pa.nulls(len(frequent))
        return pa.concat_tables([found.select(["key", "run"]).append_column("frequent", pa.nulls(found.num_rows, pa.int64())),
                                 pa.table({"key": none.cast(pa.int64()), "run": none.cast(pa.int32()), "frequent": frequent})])

    return find


def _send_runs(buckets: int, gram_buckets: int, frequent: np.ndarray):
    """The bytes of the runs numbered in ``runs``, but for ``frequent`` q-grams.  Of equal ones in the gathered text only those of the first document are sent."""

    def read(batch: pa.RecordBatch, texts: Texts):
        row, start, end, gram = _runs(texts)
        counts = np.bincount(row, minlength=batch.num_rows)
        before = np.cumsum(counts) - counts
        runs = batch.column("runs")
        at = np.repeat(before, runs.value_lengths().to_numpy()) + runs.flatten().to_numpy()
        at = at[~np.isin(_gram_id(gram[at], gram_buckets), frequent)]
        row, start, end, gram = (x[at] for x in (row, start, end, gram))
        size = end - start
        index = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        strings = pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[index])])
        doc, key = _doc(batch)[row], batch.column("key").to_numpy()[row]
        return doc, key, start - texts.starts[row], size, gram, hashed(texts.sums(_SAME), start, end), strings

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _gathered(batches, read):
            doc, key, start, size, gram, whole, strings = _joined(found)
            later = _later(whole, doc)
            yield _settled(key=key[later], start=start[later], size=size[later])
            some = np.flatnonzero(~later)
            out = _sent((gram[some] % np.uint64(buckets)).astype(np.int64), doc=doc[some], key=key[some], start=start[some], size=size[some],
                        gram=gram[some] >> np.uint64(32), bytes=strings.take(pa.array(some)))
            del doc, key, start, size, gram, whole, strings, later, some
            yield out

    return send


def _send_strings(gram_buckets: int, frequent: np.ndarray):
    """The single strings in runs of ``frequent`` q-grams, by hash.  Those also in an earlier document of the same batch need no ``hash``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "row.text"):
            texts = Texts.of(batch.column("row").field("text"))
            row, start, end, gram = _runs(texts)
            some = np.isin(_gram_id(gram, gram_buckets), frequent)
            row, start, size = row[some], start[some], (end - start)[some] - LENGTH + 1
            place = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
            row = np.repeat(row, size)
            string, doc, key = hashed(texts.sums(_SAME), place, place + LENGTH), _doc(batch)[row], batch.column("key").to_numpy()[row]
            later, place = _later(string, doc), place - texts.starts[row]
            first = np.flatnonzero(~later)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (string.view(np.int64)[first], doc[first], key[first], place[first], place[first] + LENGTH)], STRINGS)
            place, key = place[later], key[later]
            begins = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(key, prepend=key[:1]) != 0))
            stops = np.append(begins[1:], len(place))[:len(begins)] - 1
            none = pa.nulls(len(begins), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array(key[begins]), pa.array(place[begins]), pa.array(place[stops] + LENGTH)], STRINGS)

    return send


def _refined(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a string of ``LENGTH`` bytes begins that occurs more than once, and the bucket of each.

    ``ends``: for each place, where its run of bytes ends.
    """
    texts = Texts(data, np.array([0, len(data)]))
    places = np.flatnonzero(np.arange(len(data)) + GRAM <= ends)
    bucket = np.full(len(data), -1)
    bucket[places] = np.unique(hashed(texts.sums(_SAME), places, places + GRAM), return_inverse=True)[1]
    known = GRAM
    while known < LENGTH:
        longer = min(2 * known, LENGTH)
        step = longer - known
        places = places[places + longer <= ends[places]]
        # a bucket of one is settled, and so is every string that begins like it
        often = np.bincount(bucket[places], minlength=bucket.max(initial=0) + 1) > 1
        places = places[often[bucket[places]]]
        places = places[bucket[places + step] >= 0]
        pointers = bucket[places] * len(data) + bucket[places + step]
        bucket = np.full(len(data), -1)
        bucket[places] = np.unique(pointers, return_inverse=True)[1]
        known = longer
    return places, bucket[places]


def _later(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which members come after the first document of their group."""
    _, at = np.unique(group, return_inverse=True)
    first = np.full(at.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, at, doc)
    return doc > first[at]


def _find_runs(group: pa.Table) -> pa.Table:
    """Byte ranges covered by strings that also begin in an earlier document."""
    found = _opened(group.column("payload"))
    key, start, size = (found.column(c).to_numpy() for c in ("key", "start", "size"))
    if group.column("bucket")[0].as_py() < 0:
        return pa.table({"key": key, "start": start, "end": start + size})
    # a run that an earlier document holds as a whole is covered; one whose q-gram no other run has is new
    texts = Texts.of(found.column("bytes").combine_chunks())
    whole = hashed(texts.sums(_SAME), texts.starts[:-1], texts.starts[1:])
    known = _later(whole, found.column("doc").to_numpy())
    open_ = np.flatnonzero(~known)
    open_ = open_[_shared(found.column("gram").to_numpy()[open_], whole[open_].view(np.int64))]
    done = pa.table({"key": key[known], "start": start[known], "end": (start + size)[known]})

    found = found.take(pa.array(open_)).combine_chunks()
    doc, key, start = (found.column(c).to_numpy() for c in ("doc", "key", "start"))
    texts = Texts.of(found.column("bytes").combine_chunks())
    places, bucket = _refined(texts.data, np.repeat(texts.starts[1:], np.diff(texts.starts)))
    member = np.searchsorted(texts.starts, places, "right") - 1
    later = _later(bucket, doc[member])
    places, member = places[later], member[later]
    begins = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(member, prepend=-1) != 0))
    stops = np.append(begins[1:], len(places))[:len(begins)] - 1
    row = member[begins]
    offset = start[row] - texts.starts[row]
    return pa.concat_tables([done, pa.table({"key": key[row], "start": places[begins] + offset, "end": places[stops] + offset + LENGTH})])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each row to spans and take them out of its text."""
    for batch in slices(batches, "row.text"):
        sizes, spans, remaining = [], [], []
        for text, ranges in zip(batch.column("row").field("text").cast(pa.binary()), batch.column("ranges").to_pylist(), strict=True):
            raw, joined = text.as_py() or b"", []
            for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                if joined and start <= joined[-1]["end"]:
                    joined[-1]["end"] = max(end, joined[-1]["end"])
                else:
                    joined.append({"start": start, "end": end})
            edges = [0, *(x for span in joined for x in (span["start"], span["end"])), len(raw)]
            sizes.append(len(raw))
            spans.append(joined)
            remaining.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(remaining, pa.binary())], ["row", *RESULT.names])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find every byte covered by a string of 50 bytes that also begins in a document with a smaller ``doc_id``.

    Returns the input columns plus ``n_bytes``, ``spans`` (removed UTF-8 byte
    ranges, end exclusive) and ``remaining`` (the other bytes).  Strings are
    looked up in the texts as given, not in what remains of them, and never
    across documents.

    A NULL text counts as empty; texts under 50 bytes lose nothing.  Repeated
    ids are one document as far as order goes, so their rows lose nothing to
    each other.  A NULL ``doc_id`` counts as larger than any other.
    """
    # both joins below take the same columns of `rows`, so Spark shuffles the texts once
    rows = packed(docs, key=F.xxhash64("doc_id", "text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def exchanged(sent: DataFrame, send, find, schema: str) -> DataFrame:
        return sent.mapInArrow(send, MESSAGE).groupBy("bucket").applyInArrow(find, schema)

    gram_buckets = 1 + total // GRAM_BUCKET
    shared = exchanged(rows, _send_grams(gram_buckets), _find_grams(GRAM_RUNS), "key bigint, run int, frequent bigint")
    runs = stored(shared.groupBy("key", "frequent").agg(F.collect_set("run").alias("runs")), "shared-runs")
    frequent = runs.where("frequent is not null").select("frequent").toArrow().column(0).to_numpy()
    found = exchanged(rows.join(runs.where("frequent is null").select("key", "runs"), "key"), _send_runs(1 + total // RUN_BUCKET, gram_buckets, frequent), _find_runs,
                      "key bigint, start bigint, end bigint")
    if len(frequent):
        strings = stored(rows.mapInArrow(_send_strings(gram_buckets, frequent), ", ".join(f"{c} bigint" for c in STRINGS)), "frequent-strings")
        firsts = strings.where("hash is not null").groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
        repeated = strings.join(firsts, "hash").where("doc > first").unionByName(strings.where("hash is null"), allowMissingColumns=True)
        found = found.unionByName(repeated.select("key", "start", "end"))
    ranges = found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    cut = rows.join(ranges, "key", "left").select("row", "ranges").mapInArrow(_cut, StructType([rows.schema["row"], *RESULT.fields]))
    return unpacked(cut, **{name: F.col(name) for name in RESULT.names})
