"""Multiset comparison of two tables over all columns.

Rows are compared by column name, NULL equal to NULL (and NaN to NaN, 0.0 to
-0.0, as Spark's grouping normalises them), text exactly.  One signed
aggregation answers every question at once: each distinct row gets its count
on the left and on the right.  Identical rows combine map-side before the
shuffle, so a row repeated a billion times costs one shuffled record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replisync.functions.columns import all_not_null, col, differs, digest
from replisync.operators.align import align_to_schema, same_types

LEFT = "__left"
RIGHT = "__right"
SHAPE = "__shape"


def _map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def comparable(df: DataFrame) -> DataFrame:
    """Replace map columns (which cannot be grouped) by their sorted entries."""
    maps = set(_map_columns(df))
    if not maps:
        return df
    return df.select([F.array_sort(F.map_entries(col(c))).alias(c) if c in maps else col(c)
                      for c in df.columns])


def restore_maps(df: DataFrame, template: DataFrame) -> DataFrame:
    """Undo :func:`comparable`: maps where ``template`` has them."""
    maps = set(_map_columns(template))
    if not maps:
        return df
    return df.select([F.map_from_entries(col(c)).alias(c) if c in maps else col(c)
                      for c in df.columns])


def _tagged(left: DataFrame, right: DataFrame) -> DataFrame:
    """The rows of both sides in common types, with 1 in the column of their side and 0 in the other."""
    cols = left.columns
    one, other, fits = same_types(left, right)
    side = [F.lit(None if fits else name).cast("string").alias(SHAPE) for name in ("left", "right")]
    return (comparable(one).select(*[col(c) for c in cols], side[0], F.lit(1).alias(LEFT), F.lit(0).alias(RIGHT))
            .unionByName(comparable(other).select(*[col(c) for c in cols], side[1], F.lit(0).alias(LEFT), F.lit(1).alias(RIGHT))))


def _side_counts() -> list[Column]:
    return [F.sum(side).cast("bigint").alias(side) for side in (LEFT, RIGHT)]


def signed_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every distinct row of either side with its multiplicity on each side.

    Columns are matched by name and compared in a type that holds both sides
    exactly, so ``1`` and ``1.7`` differ and INT and BIGINT can agree.  When one
    side lacks a column or its types have nothing in common, no row matches.
    """
    cols = left.columns
    counts = _tagged(left, right).groupBy(*[col(c) for c in cols], SHAPE).agg(*_side_counts())
    original = {f.name: f.dataType for f in comparable(left).schema.fields}
    return counts.select(*[col(c).try_cast(original[c]).alias(c) if original[c] != counts.schema[c].dataType else col(c) for c in cols], LEFT, RIGHT)


def expand_counts(df: DataFrame, count: str, chunk_rows: int = 1_000_000) -> DataFrame:
    """Emit each row ``count`` times (the inverse of grouping with a count).

    A row with a huge count is first cut into chunks of at most
    ``chunk_rows`` copies, and the chunks are spread over tasks by hash before
    they are expanded, so a row repeated a billion times is not written by
    one task.  The ``count`` column is dropped.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count)
    chunks = (df.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                            ((n - 1) / F.lit(chunk_rows)).cast("bigint"))))
              .withColumn("__size", F.least(F.lit(chunk_rows).cast("bigint"), n - F.col("__chunk") * chunk_rows)))
    spread = chunks.repartition(F.col("__chunk"), *[col(c) for c in cols])
    return (spread.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__size"))))
            .select([col(c) for c in cols]))


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` minus ``right`` as multisets: a row held a times on the left and
    b times on the right appears max(a - b, 0) times.  Columns keep ``left``'s
    order and types.  Built on :func:`signed_counts`, and the surplus copies
    are expanded with :func:`expand_counts`."""
    g = signed_counts(left, right)
    surplus = (g.filter(F.col(LEFT) > F.col(RIGHT))
               .withColumn("__surplus", F.col(LEFT) - F.col(RIGHT)).drop(LEFT, RIGHT))
    return restore_maps(expand_counts(surplus, "__surplus"), left)


def surplus_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows that differ, with their side (``left``/``right``) and surplus ``n``."""
    g = signed_counts(left, right)
    cols = left.columns
    out = (g.filter(F.col(LEFT) != F.col(RIGHT))
           .select(*[col(c) for c in cols],
                   F.when(F.col(LEFT) > F.col(RIGHT), F.lit("left")).otherwise(F.lit("right")).alias("side"),
                   F.abs(F.col(LEFT) - F.col(RIGHT)).alias("n")))
    return restore_maps(out, left)


def multiset_report(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``source_rows``, ``target_rows``, ``missing_rows`` (left rows the
    right lacks) and ``extra_rows`` (right rows the left lacks); empty inputs give 0.

    Only counts are asked for, so rows are grouped by their :func:`digest`."""
    rows = _tagged(left, right)
    g = rows.groupBy(*[d.alias(f"__digest_{i}") for i, d in enumerate(digest(rows, left.columns))], SHAPE).agg(*_side_counts())
    surplus = F.col(LEFT) - F.col(RIGHT)
    return g.agg(
        F.coalesce(F.sum(LEFT), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum(RIGHT), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.sum(F.greatest(surplus, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(-surplus, F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"))


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Total row counts of a source and its replica in one pass, and whether
    they agree.  Only row counts are read (no columns), and empty tables count 0."""
    counts = (source.select(F.lit(1).alias("__s"), F.lit(0).alias("__t"))
              .unionByName(target.select(F.lit(0).alias("__s"), F.lit(1).alias("__t")))
              .agg(F.coalesce(F.sum("__s"), F.lit(0)).cast("bigint").alias("source_rows"),
                   F.coalesce(F.sum("__t"), F.lit(0)).cast("bigint").alias("target_rows")))
    return counts.withColumn("count_ok", F.col("source_rows") == F.col("target_rows"))


REPORT_SCHEMA = ("name string, source_rows bigint, target_rows bigint, missing_rows bigint, "
                 "extra_rows bigint, count_ok boolean, scan_ok boolean, passed boolean")


def validate_pair(name: str, source: DataFrame, replica: DataFrame) -> DataFrame:
    """Count check and full-row check for one source and its replica, in one pass.

    A replica that lacks a column, has one more, or holds one in a type that
    cannot be compared fails the row check, even when both sides are empty.
    """
    rep = multiset_report(source, replica)
    count_ok = F.col("source_rows") == F.col("target_rows")
    scan_ok = (F.col("missing_rows") == 0) & F.lit(same_types(source, replica)[2])
    return rep.select(F.lit(name).alias("name"), "*", count_ok.alias("count_ok"),
                      scan_ok.alias("scan_ok"), (count_ok & scan_ok).alias("passed"))


def validate_replicas(spark: SparkSession, pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Reconcile many replicas at once; one report row per ``(name, source, replica)``.

    A failed check is a report row, never an exception.  The per-pair plans
    are independent stages of one job, so the scheduler runs them concurrently.
    """
    if not pairs:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = None
    for name, source, replica in pairs:
        one = validate_pair(name, source, replica)
        out = one if out is None else out.unionByName(one)
    return out


def notification(ok: Column) -> tuple[Column, Column]:
    """``subject`` and ``body`` of the message that tells success or failure."""
    return (F.when(ok, F.lit("Data Replication Success Notification"))
            .otherwise(F.lit("Data Replication Error Notification")).alias("subject"),
            F.when(ok, F.lit("This is to inform you that Data replication has been successful."))
            .otherwise(F.lit(":(")).alias("body"))


def run_summary(report: DataFrame) -> DataFrame:
    """Fold a validation report into one notification row.

    ``tables`` checked, ``failed`` (rows not passed), ``success`` (no failure;
    true for an empty report), and the notification ``subject`` and ``body``.
    """
    agg = report.agg(F.count(F.lit(1)).cast("bigint").alias("tables"),
                     F.count_if(~F.coalesce(F.col("passed"), F.lit(False))).cast("bigint").alias("failed"))
    ok = F.col("failed") == 0
    return agg.select("tables", "failed", ok.alias("success"), *notification(ok))


def changed_columns_by_key(source: DataFrame, replica: DataFrame, keys: list[str]) -> DataFrame:
    """For replica rows whose key also occurs in the source, the names of the
    columns whose values differ (in table column order); equal pairs drop out."""
    order, (source, r, _) = source.columns, same_types(source, replica)
    value_cols = [c for c in order if c not in keys]
    s = source.filter(all_not_null(keys)).select(*[col(k) for k in keys],
                                                 *[col(c).alias(f"__s_{i}") for i, c in enumerate(value_cols)])
    t = r.filter(all_not_null(keys)).select(*[col(k) for k in keys],
                                            *[col(c).alias(f"__t_{i}") for i, c in enumerate(value_cols)])
    names = F.array(*[F.when(differs(F.col(f"__t_{i}"), F.col(f"__s_{i}")), F.lit(c))
                      for i, c in enumerate(value_cols)])
    changed = F.filter(names, lambda x: x.isNotNull())
    return (t.join(s, keys, "inner").select(*[col(k) for k in keys], changed.alias("changed"))
            .filter(F.size("changed") > 0))


def key_presence(source: DataFrame, replica: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-null keys only in the source, only in the replica, in both,
    and the NULL-key row count on each side, in one row."""
    kc = [col(k) for k in keys]
    keyed = all_not_null(keys)
    s = source.select(kc).filter(keyed).distinct().withColumn("__s", F.lit(True))
    r = replica.select(kc).filter(keyed).distinct().withColumn("__r", F.lit(True))
    j = s.join(r, keys, "full_outer").select(
        F.when(F.col("__r").isNull(), 1).otherwise(0).alias("only_source"),
        F.when(F.col("__s").isNull(), 1).otherwise(0).alias("only_replica"),
        F.when(F.col("__s") & F.col("__r"), 1).otherwise(0).alias("both"),
        F.lit(0).alias("null_source"), F.lit(0).alias("null_replica"))
    z = F.lit(0)
    ns = source.select(kc).filter(~keyed).select(z.alias("only_source"), z.alias("only_replica"), z.alias("both"),
                                                 F.lit(1).alias("null_source"), z.alias("null_replica"))
    nr = replica.select(kc).filter(~keyed).select(z.alias("only_source"), z.alias("only_replica"), z.alias("both"),
                                                  z.alias("null_source"), F.lit(1).alias("null_replica"))
    names = ["only_source", "only_replica", "both", "null_source", "null_replica"]
    return (j.unionByName(ns).unionByName(nr)
            .agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]))


def deleted_source_keys(source: DataFrame, replica: DataFrame, keys: list[str]) -> DataFrame:
    """Replica rows with a non-null key that the source no longer holds."""
    kc = [col(k) for k in keys]
    src_keys = source.select(kc).filter(all_not_null(keys)).distinct()
    return replica.filter(all_not_null(keys)).join(src_keys, keys, "left_anti").select([col(c) for c in replica.columns])


def null_key_rows(replica: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a NULL key grouped by all other columns, with their ``copies``."""
    others = [c for c in replica.columns if c not in keys]
    return (comparable(replica.filter(~all_not_null(keys)).select([col(c) for c in others]))
            .groupBy([col(c) for c in others]).agg(F.count(F.lit(1)).cast("bigint").alias("copies")))


def snapshot_change_set(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed change set from an older snapshot to a newer one.

    ``insert`` (key only in new, new values), ``delete`` (key only in old, one
    row per old row with its values), ``update`` (key in both and some old row
    differs, one row with the new values).  Old rows with a NULL key are not
    keyed and take no part.  Built from one inner join and two anti joins,
    all of which adaptive execution can split when a key is hot.
    """
    o = align_to_schema(old, new.schema).filter(all_not_null(keys))
    n = new.filter(all_not_null(keys))
    value_cols = [c for c in new.columns if c not in keys]
    kc = [col(k) for k in keys]
    os_ = o.select(*kc, *[col(c).alias(f"__o_{i}") for i, c in enumerate(value_cols)])
    changed = F.lit(False)
    for i, c in enumerate(value_cols):
        changed = changed | differs(F.col(f"__o_{i}"), col(c))
    updated_keys = (n.join(os_, keys, "inner").filter(changed).select(*kc).distinct())
    order = new.columns
    inserts = n.join(o.select(*kc), keys, "left_anti").withColumn("change", F.lit("insert"))
    deletes = o.join(n.select(*kc), keys, "left_anti").withColumn("change", F.lit("delete"))
    updates = n.join(updated_keys, keys, "left_semi").withColumn("change", F.lit("update"))
    return (inserts.unionByName(deletes).unionByName(updates)
            .select(*[col(c) for c in order], "change"))


def grouped_drift(source: DataFrame, replica: DataFrame, by: str) -> DataFrame:
    """Rows missing from and extra in the replica, counted per value of ``by``."""
    g = signed_counts(source, replica)
    surplus = F.col(LEFT) - F.col(RIGHT)
    return (g.filter(surplus != 0).groupBy(col(by))
            .agg(F.sum(F.greatest(surplus, F.lit(0))).cast("bigint").alias("missing_rows"),
                 F.sum(F.greatest(-surplus, F.lit(0))).cast("bigint").alias("extra_rows")))
