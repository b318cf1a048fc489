"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its source's
target repetition rate.  The number comes from inverting the Poisson
distribution at a hash of the document, so a run can be repeated, and no count
of rows has to be agreed between tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replisync.llm.frames import packed, stored, uniform, unpacked

#: A Poisson number with a large mean is the sum of independent ones with means up to this.
MEAN_PER_DRAW = 16.0
#: Values of the distribution that are tabulated; above 16 + 20 standard deviations nothing is left in double precision.
VALUES = 100


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 2.0,
                 size: float = 1.0) -> DataFrame:
    """Per source: its documents, its target share and the mean number of copies that gives this share.

    ``weights`` names target weights by source; a source that it does not name
    gets none.  Without ``weights`` the target is the source's own share to the
    power 1/``temperature``, which lifts small sources.  ``size`` is the
    expected number of output rows relative to the input.
    """
    counts = docs.groupBy(F.col("source").alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow(F.col("documents").cast("double"), F.lit(1.0 / temperature)))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights must not be negative")
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = (counts.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
                    .withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    totals = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("documents").alias("all_documents"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(F.lit(0.0))
    return (weighted.join(F.broadcast(totals)).withColumn("share", share)  # totals is one row
            .select("source", "documents", "share",
                    (F.col("share") * F.lit(float(size)) * F.col("all_documents") / F.col("documents")).alias("rate")))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("all"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        total = state["total"] + p
        return F.struct(p.alias("p"), total.alias("total"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(VALUES)), start, step, lambda state: state["all"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 2.0,
                size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat each document by its source's rate and shuffle all copies together.

    Returns the input columns plus ``copy`` (0, 1, ... per document).  The
    order is random over the whole result: each copy goes to a random partition
    and to a random place in it.  See ``source_rates`` for the target.

    A NULL source is a source of its own.  NULL or empty texts are documents
    like others.  Rows that agree in ``doc_id`` and ``text`` get the same number
    of copies.  An empty table gives an empty result.
    """
    rates = source_rates(docs, weights, temperature, size)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN_PER_DRAW).cast("int"))
    table = stored(rates.select(F.col("source").alias("name"), draws.alias("draws"),
                                _cumulative(F.col("rate") / draws).alias("cumulative")), "mixing-rates")
    rows = packed(docs, source=F.col("source"), key=F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")))
    counted = rows.join(table, F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda total, draw: total + F.size(F.filter("cumulative", lambda p: p <= uniform(F.col("key"), draw)))))
    copies = (counted.where("copies > 0")
              .select("row", "key", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit("place"), F.col("key"), F.col("copy"))))
    return unpacked(copies.repartition(F.col("place")).sortWithinPartitions("place"), copy=F.col("copy"))
