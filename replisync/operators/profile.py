"""Profiles, spelling variants, estimates and checksums for comparing tables cheaply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replisync.functions.columns import all_not_null, col, strip_ws
from replisync.operators.align import SchemaMismatchError, same_types
from replisync.operators.diff import LEFT, RIGHT, signed_counts


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, non-null count and exact distinct non-null count.

    All columns are profiled in one aggregation over one scan: Spark expands
    each row once per distinct count, keeping one column's value in each
    copy, and combines repeated values map-side before the shuffle, so the
    shuffle carries each task's distinct values per column.  (One
    aggregation per column, unioned, reads each column separately but costs a
    stage pair per column; measured slower.)
    """
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count(col(c)).alias(f"nn{i}"))
        aggs.append(F.count_distinct(col(c)).alias(f"nd{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                              F.col(f"nn{i}").cast("bigint").alias("non_null"),
                              F.col(f"nd{i}").cast("bigint").alias("distinct"))
                     for i, c in enumerate(df.columns)])
    return wide.select(F.inline(rows))


def column_profile_compare(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Source and replica profiles side by side, one row per source column."""
    source, r, _ = same_types(source, replica)
    s = column_profile(source).select("ordinal", "column_name", F.col("non_null").alias("source_non_null"),
                                      F.col("distinct").alias("source_distinct"))
    t = column_profile(r).select("column_name", F.col("non_null").alias("replica_non_null"),
                                 F.col("distinct").alias("replica_distinct"))
    matches = ((F.col("source_non_null") == F.col("replica_non_null"))
               & (F.col("source_distinct") == F.col("replica_distinct")))
    return (s.join(t, "column_name").orderBy("ordinal")
            .select("column_name", "source_non_null", "replica_non_null", "source_distinct",
                    "replica_distinct", matches.alias("matches")))


def file_number_normal_form(value: Column) -> Column:
    """Trimmed; an all-digit number loses its leading zeros (all zeros give ``0``);
    empty after trimming is not a file number (NULL)."""
    t = strip_ws(value)
    digits = t.rlike("^[0-9]+$")
    return (F.when(t == "", F.lit(None))
            .when(digits, F.regexp_replace(t, "^0+(?=.)", ""))
            .otherwise(t))


def name_normal_form(value: Column) -> Column:
    """Trimmed of surrounding white space, then lower-cased."""
    return F.lower(strip_ws(value))


def spelling_variants(df: DataFrame, column: str, normal: Column) -> DataFrame:
    """Normal forms with two or more distinct stored spellings.

    Returns ``normal``, ``spellings`` (distinct stored values, ascending by code
    point) and ``n`` (rows with any of them).  Spellings per value are few, and
    ``collect_set`` combines map-side, so a hot value stays small.
    """
    return (df.select(col(column).alias("__v"))
            .filter(F.col("__v").isNotNull())
            .select("__v", normal.alias("normal"))
            .filter(F.col("normal").isNotNull())
            .groupBy("normal")
            .agg(F.array_sort(F.collect_set("__v")).alias("spellings"),
                 F.count(F.lit(1)).cast("bigint").alias("n"))
            .filter(F.size("spellings") >= 2))


def approx_distinct_by(df: DataFrame, group: str, column: str, rsd: float = 0.01,
                       name: str = "approx_files") -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-null values per group."""
    return (df.groupBy(col(group))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.approx_count_distinct(col(column), rsd).cast("bigint").alias(name)))


def approx_quantiles_by(df: DataFrame, group: str, column: str,
                        quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                        accuracy: int = 10000) -> DataFrame:
    """Per group: exact count of non-null, non-NaN values and approximate
    quantiles (each an actual value of the group, rank error about n/accuracy)."""
    v = col(column).cast("double")
    vals = df.select(col(group), v.alias("__v")).filter(F.col("__v").isNotNull() & ~F.isnan("__v"))
    q = F.percentile_approx("__v", list(quantiles), accuracy)
    out = vals.groupBy(col(group)).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("__q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(col(group), "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def _same_shape(source: DataFrame, replica: DataFrame) -> tuple[DataFrame, DataFrame]:
    source, replica, fits = same_types(source, replica)
    if not fits:
        raise SchemaMismatchError("the replica has other columns than its source, or types that cannot be compared")
    return source, replica


def key_sample(keys: list[str], fraction: float, seed: int) -> Column:
    """A sample of key values chosen by hash, so both sides pick the same keys."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(*[col(k) for k in keys], F.lit(seed)), F.lit(buckets))
    return h < F.lit(int(round(fraction * buckets)))


def sampled_diff_estimate(source: DataFrame, replica: DataFrame, keys: list[str],
                          fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Estimate the row counts of both multiset differences from a key sample.

    Keys are sampled by hash with probability ``fraction`` on both sides; rows
    with a NULL key are compared in full.  Sampled differences are scaled by
    ``1 / fraction``.  Only the sampled rows reach the shuffle.
    """
    source, replica = _same_shape(source, replica)
    keyed = all_not_null(keys)
    pick = key_sample(keys, fraction, seed)
    s = source.filter(~keyed | pick)
    r = replica.filter(~keyed | pick)
    g = signed_counts(s, r)
    surplus = F.col(LEFT) - F.col(RIGHT)
    is_keyed = all_not_null(keys)
    scale = 1.0 / fraction
    agg = g.agg(
        F.sum(F.when(is_keyed, F.greatest(surplus, F.lit(0))).otherwise(0)).alias("__ms"),
        F.sum(F.when(~is_keyed, F.greatest(surplus, F.lit(0))).otherwise(0)).alias("__mn"),
        F.sum(F.when(is_keyed, F.greatest(-surplus, F.lit(0))).otherwise(0)).alias("__es"),
        F.sum(F.when(~is_keyed, F.greatest(-surplus, F.lit(0))).otherwise(0)).alias("__en"),
        F.count_distinct(F.when(is_keyed, F.struct(*[col(k) for k in keys]))).alias("sampled_ids"))
    z = F.lit(0)
    return agg.select(
        F.round(F.coalesce("__ms", z) * scale + F.coalesce("__mn", z)).cast("bigint").alias("estimated_missing"),
        F.round(F.coalesce("__es", z) * scale + F.coalesce("__en", z)).cast("bigint").alias("estimated_extra"),
        F.col("sampled_ids").cast("bigint"))


def row_checksum(columns: list[str]) -> Column:
    """64-bit hash of a whole row.  A null flag per column keeps ``(a, NULL)`` and
    ``(NULL, a)`` apart, which a plain multi-column hash does not."""
    parts = []
    for c in columns:
        parts.extend([col(c), col(c).isNull()])
    return F.xxhash64(*parts)


def bucket_checksums(df: DataFrame, key: str, splits: list[float], columns: list[str]) -> DataFrame:
    """Per key range (``splits`` are the range bounds): rows, key bounds and an
    order-free checksum (sum of row hashes as an exact decimal).  Rows with a
    NULL key form bucket NULL."""
    from pyspark.ml.feature import Bucketizer
    h = row_checksum(columns).cast("decimal(38,0)")
    keyed = df.select(col(key).cast("double").alias("__kd"), col(key).cast("bigint").alias("__k"), h.alias("__h"))
    if len(splits) > 2:
        ranged = Bucketizer(splits=splits, inputCol="__kd", outputCol="__b", handleInvalid="keep").transform(
            keyed.fillna(float("nan"), subset=["__kd"]))
    else:  # one range
        ranged = keyed.withColumn("__b", F.lit(0))
    bucket = F.when(F.col("__k").isNotNull(), F.col("__b").cast("int"))
    return (ranged.select(bucket.alias("bucket"), "__k", "__h")
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("__k").alias("key_min"),
                 F.max("__k").alias("key_max"), F.sum("__h").alias("checksum")))


def bucket_checksum_compare(source: DataFrame, replica: DataFrame, key: str,
                            buckets: int = 256, relative_error: float = 0.001) -> DataFrame:
    """Compare per-key-range row counts and checksums of a source and its replica.

    Range bounds are approximate quantiles of the source key (one pass over
    that column), so ranges hold similar row counts however the keys are
    spread.  Each side collapses to one row per range before anything is
    shuffled, so the comparison costs two scans and a tiny join.  Returns
    every range present on either side with ``matches``; a mismatching range
    is where a full row comparison is worth running.  The key must be numeric.
    """
    source, r = _same_shape(source, replica)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({float(x) for x in source.select(col(key).cast("double").alias("k"))
                   .approxQuantile("k", probs, relative_error)})
    splits = [float("-inf")] + cuts + [float("inf")]
    cols = source.columns
    s = bucket_checksums(source, key, splits, cols).select(
        "bucket", F.col("rows").alias("source_rows"), F.col("key_min").alias("s_min"),
        F.col("key_max").alias("s_max"), F.col("checksum").alias("source_checksum"))
    t = bucket_checksums(r, key, splits, cols).select(
        "bucket", F.col("rows").alias("replica_rows"), F.col("key_min").alias("r_min"),
        F.col("key_max").alias("r_max"), F.col("checksum").alias("replica_checksum"))
    j = s.join(t, s["bucket"].eqNullSafe(t["bucket"]), "full_outer")
    b = F.coalesce(s["bucket"], t["bucket"])
    bounds = F.array(*[F.lit(x) for x in splits])
    z = F.lit(0).cast("bigint")
    src_rows, rep_rows = F.coalesce("source_rows", z), F.coalesce("replica_rows", z)
    same_sum = F.coalesce(F.col("source_checksum") == F.col("replica_checksum"),
                          F.col("source_checksum").isNull() & F.col("replica_checksum").isNull())
    return j.select(
        b.alias("bucket"),
        F.when(b.isNotNull(), F.element_at(bounds, b + 1)).alias("range_from"),
        F.when(b.isNotNull(), F.element_at(bounds, b + 2)).alias("range_to"),
        F.least("s_min", "r_min").alias("key_min"), F.greatest("s_max", "r_max").alias("key_max"),
        src_rows.alias("source_rows"), rep_rows.alias("replica_rows"),
        F.col("source_checksum"), F.col("replica_checksum"), ((src_rows == rep_rows) & same_sum).alias("matches"))
