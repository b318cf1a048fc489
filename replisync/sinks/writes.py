"""Full loads, catalog tables and compaction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from replisync.sinks.replica_store import current_version_path, write_version
from replisync.sources import paths


def full_load(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Copy every row to a new location; fail if the location already exists.

    The existing copy is left untouched by a refused second load.
    """
    df.write.format(fmt).mode("errorifexists").save(path)


def table_overwrite(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Create a catalog table, or replace all of its rows and its schema.

    With ``path`` the table's files live there (an external table), else in
    the session's warehouse.  The input must not read the table being replaced.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


@dataclass
class CompactionResult:
    source: str
    destination: str
    files_before: int
    files_after: int


def compact_table(spark: SparkSession, path: str, num_files: int | None = 1, dest: str | None = None,
                  fmt: str = "parquet", target_file_bytes: int = 134217728) -> CompactionResult:
    """Rewrite a stored table into ``num_files`` files without changing a row.

    The input is never overwritten while it is read.  A replica location gets
    a new version; any other table is written to ``dest``.  Partitions are
    merged with ``coalesce`` (no shuffle), so each output file is written by
    one task.  With ``num_files=None`` the count follows the data size, one
    file per ``target_file_bytes`` (as
    :func:`replisync.plans.storage.compaction_candidates` proposes).
    """
    current = current_version_path(spark, path)
    src = current or path
    files = paths.data_files(spark, src)
    before = len(files)
    if num_files is None:
        num_files = max(1, -(-sum(f.size for f in files) // target_file_bytes))
    df = spark.read.format(fmt).load(src)
    if current:
        res = write_version(df, path, fmt, num_files)
        out = res.path
    else:
        if not dest:
            raise ValueError("compacting a plain table folder needs a destination")
        df.coalesce(num_files).write.format(fmt).mode("errorifexists").save(dest)
        out = dest
    return CompactionResult(src, out, before, len(paths.data_files(spark, out)))
