"""Copy jobs: full loads, catalog overwrites and CSV round trips of complaints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replisync.operators.diff import expand_counts, surplus_rows
from replisync.session import read_table, work_dir
from replisync.sinks.writes import full_load as load, table_overwrite as overwrite
from replisync.sources.csv import csv_scan, write_csv


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy complaints to a new replica location and read it back.

    A second load to the same location is refused and the first copy stays
    readable; the job checks that before returning.
    """
    src = read_table(spark, data_dir, "complaints")
    path = work_dir(spark, "full-load")
    load(src, path)
    try:
        load(src, path)
    except Exception as exc:  # the refusal is the expected outcome
        if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError(f"a second full load to {path} was not refused")
    return spark.read.parquet(path)


FULL_LOAD_SQL = "SELECT * FROM complaints"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table from the replica, then replace all its rows with complaints."""
    name = f"complaints_copy_{uuid.uuid4().hex[:10]}"
    path = work_dir(spark, "catalog-table")
    overwrite(read_table(spark, data_dir, "replica_complaints"), name, path=path)
    overwrite(read_table(spark, data_dir, "complaints"), name, path=path)
    return spark.table(name)


TABLE_OVERWRITE_SQL = "SELECT * FROM complaints"


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export complaints as CSV, read it back under its own schema and report
    rows that did not survive (``side`` ``lost`` or ``gained``)."""
    src = read_table(spark, data_dir, "complaints")
    path = work_dir(spark, "csv-round-trip")
    write_csv(src, path)
    back = csv_scan(spark, path, schema=src.schema)
    out = surplus_rows(back, src).withColumn(
        "side", F.when(F.col("side") == "left", "gained").otherwise("lost"))
    return expand_counts(out, "n")


CSV_ROUND_TRIP_SQL = "SELECT *, 'lost' AS side FROM complaints WHERE false"
