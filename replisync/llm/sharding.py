"""Deal documents into shards that all hold the same mixture of sources.

Within each source the rows are put in a seeded random order and ranked.  A
row's fractional rank is its place within its source, from 0 to 1.  Sorted by
fractional rank, the sources interleave in proportion, so any cut of that order
has the mixture of the whole.  Each source starts a little later than 0, by a
fraction of its own, so that many small sources do not share a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replisync.llm.frames import packed, stored, uniform, unpacked


def _ranked(rows: DataFrame, stratum: str, key: str, buckets: int) -> DataFrame:
    """Add ``rank`` (0, 1, ... by ``key`` within ``stratum``) and ``of`` (rows of the stratum).

    ``key`` is spread evenly over [0, 1), so equal ranges of it hold similar
    numbers of rows.  Rows are ranked within a range, and the ranges' counts,
    one row each, give where a range starts.  No task sees a whole stratum.
    """
    ranged = rows.withColumn("range", F.least(F.floor(F.col(key) * buckets), F.lit(buckets - 1)))
    before = Window.partitionBy(stratum).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(stratum, "range").agg(F.count(F.lit(1)).alias("n"))
              .select(stratum, "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                      F.sum("n").over(Window.partitionBy(stratum)).alias("of")))
    within = F.row_number().over(Window.partitionBy(stratum, "range").orderBy(key, "uid"))
    return (ranged.withColumn("within", within).join(starts, [stratum, "range"])
            .withColumn("rank", F.col("start") + F.col("within") - 1).drop("range", "start", "within"))


def shard_documents(docs: DataFrame, shards: int, seed: int = 0, rows_per_range: int = 10_000) -> DataFrame:
    """Return the input columns plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards differ by one row at most, and each holds every source in its share
    of the whole, give or take a row or two.  ``slot`` follows the interleaved
    order.  ``rows_per_range`` bounds what one ranking step sorts at once.

    A NULL source is a source of its own; repeated rows are dealt like
    different ones; NULL and empty texts are rows like others.  With fewer rows
    than shards some shards stay empty; an empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    stratum = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    rows = stored(packed(docs, stratum=stratum, uid=F.monotonically_increasing_id()), "sharding")
    keys = rows.select("uid", "stratum", uniform(seed, F.col("uid")).alias("shuffled"))
    total = keys.count()
    buckets = max(1, total // rows_per_range)
    ranked = _ranked(keys, "stratum", "shuffled", buckets)
    fraction = ranked.select("uid", F.lit(0).alias("all"), ((F.col("rank") + uniform(seed, F.col("stratum"))) / F.col("of")).alias("fraction"))
    placed = _ranked(fraction, "all", "fraction", buckets).withColumn("shard", F.floor(F.col("rank") * shards / F.lit(max(total, 1))))
    first = F.ceil(F.col("shard") * F.lit(total) / F.lit(shards))
    placed = placed.select("uid", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).cast("long").alias("slot"))
    return unpacked(rows.join(placed, "uid"), shard=F.col("shard"), slot=F.col("slot"))
