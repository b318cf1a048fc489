"""Near-duplicate documents by min-max hashing.

Every permutation of the word shingles gives two signature values, its minimum
and its maximum, so 128 hash evaluations make 256 values.  Bands of up to eight
values, fewer for a lower threshold, bring similar documents into common buckets.
Whether two documents are linked is always decided on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.llm.components import connected_components
from replisync.llm.flat import NOT_SPACE, Texts, mixed, slices
from replisync.llm.frames import packed, stored, unpacked

SHINGLE = 5
PERMUTATIONS = 128
#: Values per band at most, bands at least, and how many of the pairs just at the threshold may share no bucket.
BAND, BANDS, MISSED = 8, 32, 1 / 20_000
#: Documents of a bucket that are compared with each other at once.
BLOCK = 128
#: How far below the threshold an estimate may lie before the full sets are compared; over four standard deviations.
MARGIN = 0.1

_random = np.random.default_rng(6)
_FACTORS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row as sorted numbers, row number first; and how many each row has."""
    words = Texts.of(column).words(NOT_SPACE)
    at, found = words.windows(SHINGLE, short=True)
    keys = (words.row[at].astype(np.uint64) << np.uint64(52)) | (found >> np.uint64(12))
    keys.sort()
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return keys, np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(column))


def _banding(percent: int) -> tuple[int, int]:
    """Values per band and number of bands: the longest bands, and no more than needed, that miss at most ``MISSED``."""
    for size in range(BAND, 1, -1):
        for count in range(BANDS, 2 * PERMUTATIONS // size + 1):
            if (1 - (percent / 100) ** size) ** count <= MISSED:
                return size, count
    return 1, 2 * PERMUTATIONS


def _signatures(percent: int):
    size, count = _banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, counts = _shingles(batch.column("text"))
            some = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[some]
            spread = mixed(keys << np.uint64(12))
            values = np.zeros((batch.num_rows, 2 * PERMUTATIONS), np.uint32)
            short = (spread >> np.uint64(32)).astype(np.uint32)
            for k in range(PERMUTATIONS if len(some) else 0):
                image = (short ^ _SHIFTS[k]) * _FACTORS[k]
                values[some, 2 * k] = np.minimum.reduceat(image, starts)
                values[some, 2 * k + 1] = np.maximum.reduceat(image, starts)
            whole = np.zeros((2, batch.num_rows), np.uint64)
            if len(some):
                whole[0, some], whole[1, some] = np.add.reduceat(spread, starts), np.bitwise_xor.reduceat(mixed(spread), starts)
            bands = np.zeros((batch.num_rows, count), np.uint64)
            for k in range(size):
                bands = mixed(bands + values[:, k:size * count:size])
            bands += np.arange(bands.shape[1], dtype=np.uint64)
            sketch = (values >> np.uint32(9)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column("uid"), pa.array(counts.astype(np.int64)), *[pa.array(x.view(np.int64)) for x in whole],
                pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), bands.shape[1]).cast(pa.list_(pa.int64())),
                pa.array([x.tobytes() for x in sketch], pa.binary())], ["uid", "n", "set1", "set2", "bands", "sketch"])

    return run


def _verified(percent: int):
    """Keep the pairs whose full sets share ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", "text_b"):
            (a, n_a), (b, n_b) = _shingles(batch.column("text_a")), _shingles(batch.column("text_b"))
            both = np.concatenate([a, b])
            both.sort()
            common = both[1:][both[1:] == both[:-1]]
            shared = np.bincount((common >> np.uint64(52)).astype(np.int64), minlength=batch.num_rows)
            good = pa.array(100 * shared >= percent * (n_a + n_b - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(good), batch.column("b").filter(good)], ["a", "b"])

    return run


def _new_links(percent: int):
    """Links between members of a group that are in different components, enough to connect what is similar.

    Pairs whose sketches are far apart are passed over; the others are decided on
    their full sets, each in the smallest of the buckets that they share.
    """

    def run(group: pa.Table) -> pa.Table:
        uid, component, side = (group.column(c).to_numpy() for c in ("uid", "component", "side"))
        bucket = group.column("bucket")[0].as_py()
        bands = group.column("bands").combine_chunks().flatten().to_numpy().reshape(len(uid), -1)
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(uid), -1)
        sets = []
        for part in slices(group.to_batches(), "text"):
            keys, counts = _shingles(part.column("text"))
            sets += np.split(keys & np.uint64((1 << 52) - 1), np.cumsum(counts)[:-1])
        component, found = component.copy(), []
        for i in np.flatnonzero(side < 2):
            others = np.flatnonzero((component != component[i]) & (side == 2 if side[i] else uid > uid[i]))
            others = others[(sketch[others] == sketch[i]).mean(axis=1) >= percent / 100 - MARGIN]
            others = others[np.where(bands[others] == bands[i], bands[i], np.iinfo(np.int64).max).min(axis=1) == bucket]
            for j in others:
                if component[i] != component[j]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        found.append((uid[i], uid[j]))
                        component[component == component[j]] = component[i]
        links = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return run


def _verify(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar enough by the full texts."""
    sides = (pairs.join(texts.select(F.col("uid").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("uid").alias("b"), F.col("text").alias("text_b")), "b"))
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(_verified(percent), "a bigint, b bigint")


def _with_component(members: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links).withColumnRenamed("node", "uid")
    return members.join(roots, "uid", "left").withColumn("component", F.coalesce("root", "uid")).drop("root")


def _missing_links(members: DataFrame, signed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that connect similar members of one bucket that are still in different components.

    A large component of a bucket is dealt into blocks of its own, the small
    ones share blocks.  Blocks meet in pairs, but never two of one component, so
    a large group of copies that is already connected is not compared with itself.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    small = F.when(F.col("size") < BLOCK, F.col("size"))
    open_buckets = sizes.groupBy("bucket").agg(F.count(F.lit(1)).alias("components"), F.coalesce(F.sum(small), F.lit(0)).alias("pooled")).where("components > 1")
    own = F.pmod(F.xxhash64("uid"), F.ceil(F.col("size") / BLOCK))
    shared = F.pmod(F.xxhash64("component"), F.greatest(F.lit(1), F.ceil(F.col("pooled") / BLOCK)))
    part = F.when(small.isNull(), F.struct(F.col("component").alias("of"), own.alias("no"))).otherwise(F.struct(F.lit(-1).cast("long").alias("of"), shared.alias("no")))
    dealt = members.join(sizes, ["bucket", "component"]).join(open_buckets, "bucket").select("bucket", "uid", "component", part.alias("part"))
    parts = dealt.select("bucket", "part").distinct()
    meetings = (parts.withColumnRenamed("part", "p").join(parts.withColumnRenamed("part", "q"), "bucket")
                .where("p <= q and (p.of <> q.of or p.of = -1)"))
    columns = ["bucket", "p", "q", "uid", "component", "side"]
    left = (dealt.withColumnRenamed("part", "p").join(meetings, ["bucket", "p"])
            .withColumn("side", F.when(F.col("p") == F.col("q"), 0).otherwise(1)).select(columns))
    right = dealt.withColumnRenamed("part", "q").join(meetings.where("p <> q"), ["bucket", "q"]).withColumn("side", F.lit(2)).select(columns)
    groups = left.unionByName(right).join(signed.select("uid", "sketch", "bands"), "uid").join(texts, "uid")
    return groups.groupBy("bucket", "p", "q").applyInArrow(_new_links(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles share ``percent`` of their union, directly or over others.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer than five words is one shingle.  Returns the input columns plus
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and
    ``kept``, true for one row of each group: the one with that ``doc_id``.

    NULL texts and texts without words have no shingles and are groups of their
    own.  Repeated rows are one group of which one row is kept.  A NULL
    ``doc_id`` counts as larger than any other.
    """
    rows = stored(packed(docs, uid=F.monotonically_increasing_id(), id=F.col("doc_id")), "near-duplicates")
    texts = rows.select("uid", F.col("row.text").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(percent), "uid bigint, n bigint, set1 bigint, set2 bigint, bands array<bigint>, sketch binary"), "signatures")

    # documents with equal sets are one node
    same = ["n", "set1", "set2"]
    nodes = stored(signed.where("n > 0").groupBy(*same).agg(F.min("uid").alias("uid")), "nodes")
    placed = signed.select("uid", "bands").join(nodes.select("uid"), "uid", "left_semi").select("uid", F.explode("bands").alias("bucket"))
    buckets = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("uid").alias("hub"), F.bit_xor(F.xxhash64("uid")).alias("all"))
               .where("members > 1").groupBy("members", "hub", "all").agg(F.min("bucket").alias("bucket")))
    members = stored(placed.join(buckets, "bucket").select("bucket", "members", "hub", "uid"), "buckets")

    # each document against the first of its buckets, then against all that it is not connected with yet
    links = stored(_verify(members.where("uid <> hub").select(F.col("hub").alias("a"), F.col("uid").alias("b")).distinct(), texts, percent), "links")
    unsettled = _with_component(members.where("members > 2").select("bucket", "uid"), links)
    more = _missing_links(unsettled, signed, texts, percent)
    roots = connected_components(links.unionByName(more)).withColumnRenamed("node", "uid")

    node_of = nodes.join(roots, "uid", "left").select(*same, F.coalesce("root", "uid").alias("component"))
    grouped = signed.select("uid", *same).join(node_of, same, "left").select("uid", "n", F.coalesce("component", "uid").alias("component"))
    grouped = grouped.join(rows.select("uid", "id"), "uid")
    first = F.min(F.struct(F.col("id").isNull(), "id", "uid"))
    chosen = grouped.groupBy("component").agg(first.alias("first")).select("component", F.col("first.id").alias("component_id"), F.col("first.uid").alias("first_uid"))
    decided = grouped.join(chosen, "component").select("uid", "n", "component_id", (F.col("uid") == F.col("first_uid")).alias("kept"))
    return unpacked(rows.join(decided, "uid"), n_shingles=F.col("n"), component_id=F.col("component_id"), kept=F.col("kept"))
