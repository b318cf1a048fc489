"""Replicas that keep history, and replicas of a selection of related tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.operators.history import last_change, with_run
from replisync.operators.subset import Reference, lost_references, related_rows
from replisync.sinks.replica_store import ReplicaStore, WriteResult


def replicate_with_history(store: ReplicaStore, kind: str, name: str, source: DataFrame, at: datetime) -> WriteResult:
    """Add a run at time ``at`` to a replica that keeps every earlier row, as a new version; see :func:`with_run`.

    The version before stays readable while this one is written, and after a failed run.
    """
    history = store.read(kind, name) if store.exists(kind, name) else None
    last = last_change(history) if history else None
    if last and at < last:
        raise ValueError(f"a run at {at} comes before the last one in the history of {kind}/{name}, {last}")
    return store.write(with_run(history, source, at), kind, name)


def replicate_selection(store: ReplicaStore, kind: str, tables: Mapping[str, DataFrame], references: Sequence[Reference],
                        start: str, selected: DataFrame, belonging: Sequence[str]) -> DataFrame:
    """Write one replica per table with the rows of :func:`related_rows`, and check the references between them.

    Returns one row per table, also where nothing is selected: ``name``,
    ``source_rows`` and the ``rows`` of its replica.  A reference that lost its row
    raises ``ValueError``; the replicas written stay for inspection.
    """
    def keep(table: str, rows: DataFrame) -> DataFrame:
        store.write(rows, kind, table)
        return store.read(kind, table)

    taken = related_rows(tables, references, start, selected, belonging, keep)
    if lost := lost_references(tables, taken, references).collect():  # a row per reference at most
        raise ValueError("references without their row: " + ", ".join(f"{r['table']}.{r['column']} ({r['lost']})" for r in lost))
    counted = [tables[t].agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(taken[t].agg(F.count(F.lit(1)).alias("rows")))
               .select(F.lit(t).alias("name"), "source_rows", "rows") for t in tables]  # one row each
    return reduce(DataFrame.union, counted)
