"""Selections of related tables that leave no reference without its row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.functions.columns import col


class Reference(NamedTuple):
    """``table.column`` names the row of ``parent`` with that ``key``; NULL names none."""

    table: str
    column: str
    parent: str
    key: str


def naming(rows: DataFrame, column: str, named: DataFrame, key: str) -> DataFrame:
    """The rows whose ``column`` equals a ``key`` among ``named``, whole and as often as they occur."""
    keys = named.select(col(key).alias("__key")).where("__key is not null").distinct()
    return rows.join(keys, col(column) == F.col("__key"), "left_semi")


def _order(tables: set[str], references: Sequence[Reference]) -> list[str]:
    """Tables after all that refer to them."""
    out: list[str] = []
    while len(out) < len(tables):
        ready = sorted(t for t in tables.difference(out) if not any(r.parent == t and r.table in tables.difference(out) for r in references))
        if not ready:
            raise ValueError(f"references go round in a circle among {sorted(tables.difference(out))}")
        out += ready
    return out


def related_rows(tables: Mapping[str, DataFrame], references: Sequence[Reference], start: str, selected: DataFrame,
                 belonging: Sequence[str], keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """``selected`` rows of the table ``start`` with all that belongs to them and all that these rows name.

    ``belonging``: tables whose rows go with the row they name, each after the one
    it refers to (orders with their customer, then lines with their order).  Of
    all other tables, those rows are taken that a row taken before names, once each.

    ``keep`` stores a table's rows and returns them as stored.  Later tables start
    from what it returns, so nothing is worked out twice.
    """
    taken = {start: keep(start, selected)}
    for table in belonging:
        owners = [r for r in references if r.table == table and r.parent in taken]
        if len(owners) != 1:
            raise ValueError(f"{table} must refer to exactly one of {sorted(taken)} to belong to it")
        taken[table] = keep(table, naming(tables[table], owners[0].column, taken[owners[0].parent], owners[0].key))
    for table in _order(set(tables) - set(taken), references):
        names = [(taken[r.table].select(col(r.column).alias("named")), r.key) for r in references if r.parent == table and r.table in taken]
        keys = {key for _, key in names}
        if len(keys) > 1:
            raise ValueError(f"references to {table} use different keys: {sorted(keys)}")
        rows = naming(tables[table], keys.pop(), reduce(DataFrame.union, [n for n, _ in names]), "named") if names else tables[table].limit(0)
        taken[table] = keep(table, rows)
    return taken


def lost_references(tables: Mapping[str, DataFrame], taken: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """References that find their row in ``tables`` but not in ``taken``: ``table``, ``column``, and how many different values."""
    counts = []
    for r in references:
        named = taken[r.table].select(col(r.column).alias("named")).where("named is not null").distinct()
        lost = naming(named.join(taken[r.parent].select(col(r.key).alias("held")), F.col("named") == F.col("held"), "left_anti"),
                      "named", tables[r.parent], r.key)
        counts.append(lost.agg(F.count(F.lit(1)).alias("lost")).select(F.lit(r.table).alias("table"), F.lit(r.column).alias("column"), "lost"))
    return reduce(DataFrame.union, counts).where("lost > 0")
