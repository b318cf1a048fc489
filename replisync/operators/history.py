"""Rows with the time they held, where an upsert would overwrite them.

A history holds one row per different source row and unbroken stretch of runs
that found it: ``valid_from`` is the time of the stretch's first run,
``valid_to`` that of the first run that no longer found the row, or NULL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replisync.functions.columns import col
from replisync.operators.diff import comparable, restore_maps

FROM, TO = "valid_from", "valid_to"
FOUND = "__found"


def timestamp(at: datetime) -> Column:
    if at.tzinfo:
        raise ValueError("history times carry no time zone; give a naive time, UTC by convention")
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def with_run(history: DataFrame | None, source: DataFrame, at: datetime) -> DataFrame:
    """The history after a run at time ``at`` that found the rows of ``source``.

    Rows are compared in all columns, as grouping does: NULL equals NULL, text is
    exact, copies count once.  A source that did not change leaves the history as
    it is.  A run at the time of the last one takes its place, so a repeated run
    does no harm; ``at`` must not lie before the last run that changed something.

    Stretches that ended pass through.  Open ones and the source's rows meet in
    one aggregation, which combines copies before it shuffles.
    """
    if clash := {FROM, TO, FOUND}.intersection(name.lower() for name in source.columns):
        raise ValueError(f"the source has columns that a history adds: {sorted(clash)}")
    now, never = timestamp(at), F.lit(None).cast("timestamp_ntz")
    found = comparable(source).select("*", never.alias(FROM), F.lit(True).alias(FOUND))
    if history is None:
        return restore_maps(found.drop(FROM, FOUND).distinct().select("*", now.alias(FROM), never.alias(TO)), source)
    if set(history.columns) != {*source.columns, FROM, TO} or dict(history.drop(FROM, TO).dtypes) != dict(source.dtypes):
        raise ValueError("the source's columns or types are not those of its history")

    before = comparable(history).where(F.col(FROM) < now).withColumn(TO, F.when(F.col(TO) < now, F.col(TO)))
    still_open = before.where(F.col(TO).isNull()).drop(TO).withColumn(FOUND, F.lit(False))
    rows = (still_open.unionByName(found).groupBy([col(c) for c in source.columns])
            .agg(F.max(FROM).alias(FROM), F.max(FOUND).alias(FOUND)))
    current = rows.select(*[col(c) for c in source.columns], F.coalesce(FROM, now).alias(FROM), F.when(~F.col(FOUND), now).alias(TO))
    return restore_maps(before.where(F.col(TO).isNotNull()).unionByName(current).select(current.columns), source)


def last_change(history: DataFrame) -> datetime | None:
    """Time of the last run that changed the history."""
    return history.agg(F.max(F.greatest(FROM, TO))).first()[0]


def as_of(history: DataFrame, at: datetime) -> DataFrame:
    """The different rows that the source held at ``at``."""
    now = timestamp(at)
    return history.where((F.col(FROM) <= now) & (F.col(TO).isNull() | (F.col(TO) > now))).drop(FROM, TO)
