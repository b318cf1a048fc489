"""Schema alignment by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replisync.functions.columns import col


class SchemaMismatchError(ValueError):
    """A target column has no counterpart in the source."""


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, refusing a rename that would collide with another column.

    Names absent from ``df`` are ignored, as Spark does.
    """
    present = {k: v for k, v in mapping.items() if k in df.columns}
    after = [present.get(c, c) for c in df.columns]
    if len(set(after)) != len(after):
        raise SchemaMismatchError(f"renaming {present} gives duplicate columns {after}")
    return df.withColumnsRenamed(present) if present else df


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by exact name, in order, cast to its types.

    Extra source columns are dropped.  A missing column raises
    :class:`SchemaMismatchError`.  A non-NULL value that cannot be converted
    fails the job, whatever the session's ANSI setting, and so does a text that
    a whole number would not print back, such as ``06010``.
    """
    fields = {f.name: f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in fields]
    if missing:
        raise SchemaMismatchError(f"source lacks target columns {missing}")
    cols = []
    for f in schema.fields:
        c = col(f.name)
        if fields[f.name].dataType != f.dataType:
            converted = c.try_cast(f.dataType)
            lost = c.isNotNull() & converted.isNull()
            if isinstance(fields[f.name].dataType, T.StringType) and isinstance(f.dataType, T.IntegralType):
                lost = c.isNotNull() & ~converted.cast("string").eqNullSafe(c)
            c = F.when(lost, F.raise_error(
                F.concat(F.lit(f"cannot convert column {f.name} to {f.dataType.simpleString()}: "),
                         c.cast("string")))).otherwise(converted)
        cols.append(c.alias(f.name))
    return df.select(cols)


def with_new_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` and behind its own columns those that only ``schema`` has, with their types, as NULLs."""
    new = [f for f in schema.fields if f.name not in df.columns]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in new])


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """A type that holds every value of both types exactly, or None.

    Text holds whole numbers as they print.  Doubles hold 15 decimal digits.
    """
    whole = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
    digits = {id(t): (whole[type(t)], 0) if type(t) in whole else (t.precision, t.scale) if isinstance(t, T.DecimalType) else None
              for t in (a, b)}
    if a == b:
        return a
    if digits[id(a)] and digits[id(b)]:
        if type(a) in whole and type(b) in whole:
            return max(a, b, key=lambda t: whole[type(t)])
        scale = max(digits[id(a)][1], digits[id(b)][1])
        precision = max(p - s for p, s in digits.values()) + scale
        return T.DecimalType(precision, scale) if precision <= 38 else None
    floating = (T.FloatType, T.DoubleType)
    for one, other in ((a, b), (b, a)):
        if isinstance(one, floating):
            exact = isinstance(other, floating) or (digits[id(other)] and digits[id(other)][0] <= 15)
            return T.DoubleType() if exact else None
        if isinstance(one, T.StringType):
            return one if type(other) in whole else None
    return None


def same_types(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """Both sides with ``left``'s columns in common types, and whether they have the same shape.

    The shape differs when a column is missing on one side or its types have
    nothing in common; then no row of one side can equal one of the other.  Such
    a column is NULL on the right.
    """
    types = {f.name: f.dataType for f in right.schema.fields}
    common = {f.name: common_type(f.dataType, types[f.name]) for f in left.schema.fields if f.name in types}
    fits = set(types) == set(left.columns) and None not in common.values()
    wanted = {f.name: common.get(f.name) or f.dataType for f in left.schema.fields}
    return (left.select([col(c).cast(t).alias(c) for c, t in wanted.items()]),
            right.select([(col(c) if common.get(c) else F.lit(None)).cast(t).alias(c) for c, t in wanted.items()]), fits)


def by_value(left: DataFrame, right: DataFrame, untyped: bool = False) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``left``'s columns in equal types, so that rows are equal when all their values are.

    Numbers agree by value whatever their types, and NULL with NULL.  Text equals
    no number, unless the left side is ``untyped``: then its text counts as what it
    says in the right side's type.  Both sides must have the same columns.
    """
    types, pairs = {f.name: f.dataType for f in right.schema.fields}, []
    for f in left.schema.fields:
        a, b, c = f.dataType, types[f.name], col(f.name)
        common = None if T.StringType() in (a, b) and a != b else common_type(a, b)
        if common:
            pairs.append((c.cast(common).alias(f.name), c.cast(common).alias(f.name)))
            continue
        # one side is converted where no value changes; its other values stand apart
        turned = isinstance(b, (T.FloatType, T.DoubleType)) and not isinstance(a, T.StringType)
        own, other = (b, a) if turned else (a, b)
        same, converted = F.lit(False), F.lit(None).cast(other)
        if isinstance(own, T.NumericType) and isinstance(other, T.NumericType):
            converted = c.try_cast(other)
            same = converted.try_cast(own).eqNullSafe(c)
        elif untyped and isinstance(a, T.StringType) and isinstance(b, T.AtomicType):
            converted = c.try_cast(other)
            same = converted.cast("string").eqNullSafe(c) if isinstance(b, T.IntegralType) else converted.isNotNull()
        shape = T.StructType().add("same", other).add("own", own)
        sides = [F.struct(F.when(same, converted), F.when(~same, c)).cast(shape).alias(f.name),
                 F.struct(c, F.lit(None).cast(own)).cast(shape).alias(f.name)]
        pairs.append(tuple(reversed(sides)) if turned else tuple(sides))
    return left.select([p[0] for p in pairs]), right.select([p[1] for p in pairs])


def sql_type_name(dt: T.DataType) -> str:
    """Spark SQL name of a type, as ``DESCRIBE`` prints it upper-cased (``DECIMAL(12,2)``)."""
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{sql_type_name(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{sql_type_name(dt.keyType)}, {sql_type_name(dt.valueType)}>"
    if isinstance(dt, T.StructType):
        inner = ", ".join(f"{f.name}: {sql_type_name(f.dataType)}" for f in dt.fields)
        return f"STRUCT<{inner}>"
    return dt.simpleString().upper()


def schema_compare(spark: SparkSession, left: T.StructType, right: T.StructType) -> DataFrame:
    """Compare two schemas column by column (names compared exactly).

    One row per column name in either schema, left columns first in their
    order, then right-only columns: ``left_type``, ``right_type`` (NULL when
    absent) and ``status`` (``same``, ``type_differs``, ``only_left``,
    ``only_right``).  Schemas are metadata, so this is built on the driver.
    """
    lt = {f.name: sql_type_name(f.dataType) for f in left.fields}
    rt = {f.name: sql_type_name(f.dataType) for f in right.fields}
    names = list(lt) + [n for n in rt if n not in lt]
    rows = []
    for n in names:
        a, b = lt.get(n), rt.get(n)
        status = ("only_right" if a is None else "only_left" if b is None
                  else "same" if a == b else "type_differs")
        rows.append((n, a, b, status))
    schema = "column_name string, left_type string, right_type string, status string"
    return spark.createDataFrame(rows, schema)
