"""Stored tables: by path, by catalog name, and replica versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replisync.functions.columns import col
from replisync.sources import paths


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current snapshot stored at ``path``.

    A replica location (``v<N>`` version folders) resolves to its newest
    finished version; any other location is read as it is.
    """
    from replisync.sinks.replica_store import current_version_path
    current = current_version_path(spark, path)
    return spark.read.format(fmt).load(current or path)


def preview_table(spark: SparkSession, name: str, n: int = 10,
                  order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a catalog table, in ``order_by`` order when given.

    With an order Spark plans a distributed top-k (``TakeOrderedAndProject``):
    each task keeps its ``n`` best rows and only those are merged.
    """
    df = spark.table(name)
    if order_by:
        df = df.orderBy(*[col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def table_file_count(spark: SparkSession, name_or_path: str, by_path: bool = False) -> int:
    """Number of data files behind a catalog table or a table folder."""
    if by_path:
        return len(paths.data_files(spark, name_or_path))
    return len(spark.table(name_or_path).inputFiles())
