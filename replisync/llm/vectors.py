"""Near-duplicate vectors: every pair above a cosine threshold, compared in tiles.

Vectors are turned so that the directions of largest variance come first.  A
tile of pairs adds up the leading dimensions and bounds the rest by the lengths
of what is left of both vectors.  Only pairs that can still reach the threshold
are carried on, so most pairs cost a quarter of their dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.llm.components import connected_components
from replisync.llm.frames import packed, stored, unpacked

#: Vectors of a tile's side.
TILE = 4096
#: Vectors that the directions are fitted on.  They set the order of the work, not the result.
SAMPLE = 4000
#: Pairs carried on at once.
PAIRS = 1 << 18


def _unit(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` with a product of ``least`` or more."""
    width = a.shape[1]
    lead = max(1, width // 4)
    # what the other dimensions can add at most is the product of their lengths, here one more dimension
    rest = [np.hstack([x[:, :lead], np.linalg.norm(x[:, lead:], axis=1, keepdims=True)]) for x in (a, b)]
    found = []
    for top in range(0, len(a), 512):
        i, j = np.nonzero(rest[0][top:top + 512] @ rest[1].T >= least - 1e-9)
        for at in range(0, len(i), PAIRS):
            p, q = i[at:at + PAIRS] + top, j[at:at + PAIRS]
            total, done = np.einsum("ij,ij->i", a[p, :lead], b[q, :lead]), lead
            while done < width:
                to = min(width, done * 2)
                total += np.einsum("ij,ij->i", a[p, done:to], b[q, done:to])
                bound = np.linalg.norm(a[p, to:], axis=1) * np.linalg.norm(b[q, to:], axis=1) if to < width else 0.0
                open_ = total + bound >= least - (1e-9 if to < width else 0.0)
                p, q, total, done = p[open_], q[open_], total[open_], to
            found.append((p, q))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def _compare(least: float, axes: np.ndarray):
    """Of a tile: each vector with links, the number of vectors it is linked with, and the smallest one it is connected with here."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("uid")
        uid, copies, side = (tile.column(c).to_numpy() for c in ("uid", "copies", "side"))
        x = _unit(tile.column("vector"), len(uid)) @ axes
        left, right = np.flatnonzero(side < 2), np.flatnonzero(side != 1)
        p, q = _links(x[left], x[right], least)
        p, q = left[p], right[q]
        one = p < q if len(left) == len(right) and side[0] == 0 else np.ones(len(p), bool)
        p, q = p[one], q[one]
        count = np.bincount(p, copies[q], len(uid)) + np.bincount(q, copies[p], len(uid))
        root, before = np.arange(len(uid)), None
        while before is None or (root != before).any():
            before = root.copy()
            low = np.minimum(root[p], root[q])
            np.minimum.at(root, p, low)
            np.minimum.at(root, q, low)
            root = root[root]
        some = np.flatnonzero(count)
        return pa.table({"uid": uid[some], "links": count[some].astype(np.int64), "root": uid[root[some]]})

    return run


def _same_width(nodes: DataFrame, least: float, width: int) -> DataFrame:
    """Links of all vectors with ``width`` dimensions, tile by tile."""
    spark = nodes.sparkSession
    nodes = nodes.where(F.size("vector") == width)
    sample = nodes.select("vector").orderBy(F.xxhash64("uid")).limit(SAMPLE).toArrow()
    x = _unit(sample.column("vector"), sample.num_rows)
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1].copy()
    tiles = max(1, -(-nodes.count() // TILE))
    numbers = spark.range(tiles).select(F.col("id").alias("tile"))
    dealt = nodes.withColumn("tile", F.pmod(F.xxhash64("uid"), F.lit(tiles)))
    # the tile itself, and every pair of tiles once
    meetings = numbers.select("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("other"))
    meetings = meetings.select("tile", F.least("tile", "other").alias("p"), F.greatest("tile", "other").alias("q"),
                               F.when(F.col("tile") == F.col("other"), 0).when(F.col("tile") < F.col("other"), 1).otherwise(2).alias("side"))
    return dealt.join(meetings, "tile").groupBy("p", "q").applyInArrow(_compare(least, axes), "uid bigint, links bigint, root bigint")


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Group vectors (``vec_id``, ``embedding``) by cosine similarity of ``least`` or more, directly or over others.

    Returns the input columns plus ``n_links`` (other rows linked directly) and
    ``component_id`` (the smallest ``vec_id`` of the group).  All pairs of equal
    dimension are compared, in double precision.

    A vector that is NULL, empty or zero, or has a NULL or non-finite component,
    is linked with nothing.  Equal vectors are compared once and linked with each
    other.  Repeated ids are separate rows.
    """
    rows = stored(packed(vectors, uid=F.monotonically_increasing_id(), id=F.col("vec_id"), vector=F.col("embedding")), "vectors")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = rows.where(finite & F.exists("vector", lambda v: v != 0))
    nodes = stored(good.groupBy("vector").agg(F.min("uid").alias("uid"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("id")), "vector-nodes")
    found = None
    for width, in nodes.select(F.size("vector")).distinct().collect():
        part = _same_width(nodes, least, width)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return unpacked(rows, n_links=F.lit(0).cast("long"), component_id=F.col("id"))
    found = stored(found, "vector-links")
    roots = connected_components(found.select(F.col("uid").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "uid")
    linked = (nodes.join(found.groupBy("uid").agg(F.sum("links").alias("links")), "uid", "left").join(roots, "uid", "left")
              .withColumn("root", F.coalesce("root", "uid")))
    smallest = linked.groupBy("root").agg(F.min("id").alias("component_id"))
    decided = linked.join(smallest, "root").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return unpacked(rows.join(decided, "vector", "left"), n_links=F.coalesce("n_links", F.lit(0).cast("long")), component_id=F.coalesce("component_id", "id"))
