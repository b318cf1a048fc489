"""Helpers shared by the operators: rows carried whole, and tables written once."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replisync.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This fixes what was computed (a lost executor re-reads it instead of
    computing it again, perhaps in another order), and gives Spark the true
    size, so that it broadcasts the table only if it is below
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **keys: Column) -> DataFrame:
    """The whole input row as one column ``row`` beside the working columns ``keys``.

    Input columns can then have any name without clashing with working columns.
    """
    fields = [F.col(_quoted(c)).cast("string").alias(c) if kind == "void" else F.col(_quoted(c)) for c, kind in df.dtypes]
    return df.select(F.struct(*fields).alias("row"), *[value.alias(name) for name, value in keys.items()])


def unpacked(df: DataFrame, **new: Column) -> DataFrame:
    """The input columns of ``packed`` rows plus ``new`` ones, which replace inputs of the same name."""
    taken = {name.lower() for name in new}
    kept = [c for c in df.schema["row"].dataType.names if c.lower() not in taken]
    return df.select(*[F.col("row").getField(c).alias(c) for c in kept], *[value.alias(name) for name, value in new.items()])


def keeping(docs: DataFrame, made: Iterable[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``step``, which filters or changes rows with the help of new columns ``made``.

    Input columns of such a name are set aside meanwhile.
    """
    names = {name.lower() for name in made}
    aside = {c: f"aside {i}" for i, c in enumerate(docs.columns) if c.lower() in names}
    found = step(docs.withColumnsRenamed(aside))
    return found.select(*[F.col(_quoted(aside.get(c, c))).alias(c) for c in docs.columns])


def without(raw: Column, spans: Column) -> Column:
    """The bytes of ``raw`` outside ``spans``, an array of sorted ``start``, ``end`` that do not overlap."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(raw).cast("long")))
    parts = F.zip_with(starts, ends, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")))
    return F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part))


def uniform(*keys: Column | int) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.pmod(F.xxhash64(*[F.lit(k) if isinstance(k, int) else k for k in keys]), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
