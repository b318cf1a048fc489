"""An exactly-once ``foreachBatch`` sink that writes table versions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replisync.functions.columns import col
from replisync.sinks.replica_store import current_version_path, next_version_path, versions, write_version
from replisync.sources import paths

Combine = Callable[[DataFrame | None, DataFrame], DataFrame]


class VersionedSink:
    """Writes each micro-batch as one version of the table at ``location``.

    ``combine(current, batch)`` returns the table's next contents (``current``
    is None before the first version).  Without ``combine`` a version holds its
    batch alone, so the work follows the batch and not the table; read such a
    table with :func:`latest_rows`.

    ``_commits/<batch_id>`` names the version that the batch makes and is
    written before it.  A batch sent again after a restart is skipped if that
    version is finished, and made anew if not, so no batch is applied twice.
    """

    def __init__(self, location: str, combine: Combine | None = None, fmt: str = "parquet"):
        self.location = location.rstrip("/")
        self.combine = combine
        self.fmt = fmt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, marker = batch.sparkSession, f"{self.location}/_commits/{batch_id}"
        if paths.exists(spark, marker) and paths.exists(spark, f"{paths.read_text(spark, marker)}/_SUCCESS"):
            return
        paths.touch(spark, marker, next_version_path(spark, self.location))
        write_version(self.combine(self.read(spark), batch) if self.combine else batch, self.location, self.fmt)

    def read(self, spark: SparkSession) -> DataFrame | None:
        path = current_version_path(spark, self.location)
        return spark.read.format(self.fmt).load(path) if path else None

    def initialise(self, df: DataFrame) -> None:
        """Store ``df`` as the first version, before any batch arrives."""
        if current_version_path(df.sparkSession, self.location) is None:
            write_version(df, self.location, self.fmt)


def latest_rows(spark: SparkSession, location: str, keys: list[str], fmt: str = "parquet") -> DataFrame:
    """The newest row of each key over all finished versions; NULL keys count as equal."""
    finished = [path for _, done, path in versions(spark, location) if done]
    if not finished:
        raise FileNotFoundError(f"no finished version at {location}")
    rows = spark.read.format(fmt).load(finished)
    version = F.regexp_extract(F.col("_metadata.file_path"), "/v([0-9]+)/[^/]*$", 1).cast("int")
    newest = rows.groupBy(*[col(k) for k in keys]).agg(F.max_by(F.struct(*[col(c) for c in rows.columns]), version).alias("newest"))
    return newest.select("newest.*")
