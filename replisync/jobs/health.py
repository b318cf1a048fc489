"""Replica health jobs over ``storage_listing`` and ``run_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replisync.plans import health
from replisync.session import read_table


def replica_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current every replica is, and which are failing or half-written."""
    return health.replica_freshness(read_table(spark, data_dir, "storage_listing"),
                                    read_table(spark, data_dir, "run_events"))


def load_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration percentiles of loads and merges per kind and action."""
    return health.load_durations(read_table(spark, data_dir, "run_events"))
