"""Repair of replicas whose rows lost their key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.functions.columns import col
from replisync.operators.align import align_to_schema
from replisync.operators.diff import comparable, expand_counts, restore_maps
from replisync.operators.merge import check_keys

_CONTENT = "__content"


def restore_lost_keys(replica: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Give replica rows without a key that of the source row with the same content.

    Rows whose key columns are all NULL are grouped by all other columns.  Where
    exactly one source row has that content and a key, the group becomes one row
    with the key, or is dropped if the replica holds the key already.  Where none or
    several source rows have it, the group stays as it is, copies included.  All
    other rows stay unchanged, so a second repair changes nothing.

    Only source rows whose content hash some keyless row has are compared in full,
    and rows are shuffled by that hash once.
    """
    keys = check_keys(replica, keys)
    values = [c for c in replica.columns if c not in keys]
    lost = F.lit(True)
    for k in keys:
        lost &= col(k).isNull()
    keyed = ~lost

    def by_content(df: DataFrame) -> DataFrame:
        df = comparable(df)
        return df.withColumn(_CONTENT, F.xxhash64(F.lit(0), *[col(c) for c in values]))

    keyless = by_content(replica.filter(lost))
    candidates = by_content(align_to_schema(source, replica.schema)).join(keyless.select(_CONTENT).distinct(), _CONTENT, "left_semi")
    key = F.struct(*[col(k) for k in keys])
    both = (keyless.select(_CONTENT, *[col(c) for c in values], F.lit(1).alias("__copies"), F.lit(0).alias("__found"), key.alias("__key"))
            .unionByName(candidates.select(_CONTENT, *[col(c) for c in values], F.lit(0).alias("__copies"), F.lit(1).alias("__found"), key.alias("__key"))))
    groups = (both.groupBy(_CONTENT, *[col(c) for c in values])
              .agg(F.sum("__copies").alias("__copies"), F.sum("__found").alias("__found"), F.max(F.when(F.col("__found") == 1, F.col("__key"))).alias("__key"))
              .filter(F.col("__copies") > 0)
              .select(*[col(c) for c in values], "__copies", "__found", *[F.col("__key").getField(k).alias(k) for k in keys]))
    unique = (F.col("__found") == 1) & keyed
    held = replica.filter(keyed).select([col(k) for k in keys])
    restored = groups.filter(unique).join(held, keys, "left_anti").drop("__found", "__copies")
    unknown = groups.filter(~unique).withColumns({k: F.lit(None).cast(replica.schema[k].dataType) for k in keys}).drop("__found")
    order = [col(c) for c in replica.columns]
    repaired = restored.select(order).unionByName(expand_counts(unknown, "__copies").select(order))
    return replica.filter(keyed).unionByName(restore_maps(repaired, replica))
