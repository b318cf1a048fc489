"""Small column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Back-quote a column name so that dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that treats ``name`` literally (``File No.`` stays one name)."""
    return F.col(quote(name))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def all_not_null(names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & col(n).isNotNull()
    return cond


def any_null(names: list[str]) -> Column:
    return ~all_not_null(names)


def differs(left: Column, right: Column) -> Column:
    """True when two values differ, with NULL equal to NULL."""
    return ~left.eqNullSafe(right)


def digest(df: DataFrame, names: list[str]) -> list[Column]:
    """Columns that agree for two rows when the rows agree in all of ``names``, NULL with NULL.

    Plain values are folded into 128 bits, so that a shuffle need not carry them; two
    different rows share those bits about once in 10^38 pairs.  Nested values and
    text with a collation stay columns of their own.
    """
    fields = [df.schema[n] for n in names]
    plain = [f.name for f in fields if isinstance(f.dataType, T.AtomicType) and (not isinstance(f.dataType, T.StringType) or f.dataType == T.StringType())]
    # a hash passes over NULLs, so each value is preceded by whether it is one
    parts = [part for n in plain for part in (col(n).isNull(), col(n))]
    return [F.xxhash64(F.lit(seed), *parts) for seed in (0, 1)] + [col(n) for n in names if n not in plain]
