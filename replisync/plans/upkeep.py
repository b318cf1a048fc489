"""Upkeep of stored replicas: compaction with a check that nothing changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.operators.diff import multiset_report
from replisync.sinks.replica_store import ReplicaStore
from replisync.sources import paths


def compact_replica(store: ReplicaStore, kind: str, name: str, target_file_bytes: int = 134217728) -> DataFrame:
    """Write a replica's current version again in one file per ``target_file_bytes``, as a new version.

    The old version stays as it was.  One row: ``name``, ``size_bytes`` of the old
    data files, ``target_files``, ``files_before`` and ``files_after``, the new
    version's ``rows``, and by comparison of both ``missing_rows`` and ``extra_rows``.
    """
    before = store.read(kind, name)
    files = paths.data_files(store.spark, store.current(kind, name))
    size = sum(f.size for f in files)
    target = max(1, -(-size // target_file_bytes))
    written = store.write(before, kind, name, num_files=target)
    after = store.spark.read.format(store.fmt).load(written.path)
    counts = [F.lit(value).cast("bigint").alias(column) for column, value in (
        ("size_bytes", size), ("target_files", target), ("files_before", len(files)), ("files_after", len(paths.data_files(store.spark, written.path))))]
    return multiset_report(before, after).select(F.lit(name).alias("name"), *counts, F.col("target_rows").alias("rows"), "missing_rows", "extra_rows")
