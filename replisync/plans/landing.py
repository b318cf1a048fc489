"""Load the files of the landing area into one table, each file once."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replisync.operators.align import align_to_schema, rename_columns
from replisync.plans.storage import joined_parts, landing_candidates
from replisync.sinks.replica_store import versions, write_version
from replisync.sources import paths
from replisync.sources.csv import csv_scan
from replisync.sources.listing import list_files

FILE, KEY = "file", "id"


def landed_rows(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """All rows loaded so far: ``schema``'s columns, the name of the ``file`` and the ``id``."""
    full = T.StructType([*schema.fields, T.StructField(FILE, T.StringType()), T.StructField(KEY, T.LongType())])
    finished = [path for _, done, path in versions(spark, location) if done]
    return spark.read.schema(full).parquet(*finished) if finished else spark.createDataFrame([], full)


def load_landing_files(spark: SparkSession, landing: str, location: str, schema: T.StructType,
                       renames: dict[str, str] | None = None, **options: str) -> DataFrame:
    """Add the CSV files in ``landing`` that the table at ``location`` lacks, and return the whole table.

    Columns are matched by header, after ``renames``, and take the types of
    ``schema`` whatever a file holds; a missing column or a value that does not
    convert fails the run.  Every run writes its files as one new version, which
    counts only once it is finished: a run that stops midway has loaded nothing,
    and the next one takes the same files again.  The column ``file`` records what
    is loaded, so a file that changes later under the same name is not read again.
    Rows keep their ``id``; new ones get higher ones.

    The header of each new file is read on its own; files with equal headers are
    then read together.  A folder ``<name>.csv`` of headed part files is one file,
    and should be complete when it appears.
    """
    if {FILE, KEY} & {f.name.lower() for f in schema.fields}:
        raise ValueError(f"the columns {FILE} and {KEY} are made here")
    loaded = landed_rows(spark, location, schema)
    root = paths.qualify(spark, landing).rstrip("/") + "/"
    found = landing_candidates(joined_parts(list_files(spark, landing), root), root).withColumn(FILE, F.element_at(F.split("path", "/"), -1))
    new = found.join(loaded.select(FILE).distinct(), FILE, "left_anti").select("path").collect()
    by_header = defaultdict(list)
    for path in sorted(r["path"] for r in new):
        by_header[tuple(csv_scan(spark, path, infer=False, **options).columns)].append(path)
    if not by_header:
        return loaded
    wanted = T.StructType([*schema.fields, T.StructField(FILE, T.StringType())])
    inside = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))  # the listing has it unescaped
    name = F.element_at(F.split(F.regexp_replace(inside, r"(?i)(\.csv)/[^/]+$", "$1"), "/"), -1)
    parts = [csv_scan(spark, files, infer=False, **options).withColumn(FILE, name) for files in by_header.values()]
    rows = reduce(DataFrame.unionByName, [align_to_schema(rename_columns(part, renames or {}), wanted) for part in parts])
    last = loaded.agg(F.max(KEY)).first()[0]
    write_version(rows.withColumn(KEY, F.monotonically_increasing_id() + (0 if last is None else last + 1)), location)
    return landed_rows(spark, location, schema)
