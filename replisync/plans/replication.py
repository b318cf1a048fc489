"""Ingestion and replication of lake tables, database tables and landing CSVs.

A replication run takes request items in order.  For each item it finds the
source, then either copies it in full (no replica yet) or upserts it into the
current replica on the key from the dataset's definition, writing the result
as the replica's next version.  Items that cannot run become report rows.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replisync.functions.columns import col
from replisync.functions.naming import REPLICA_DIRS
from replisync.operators.align import align_to_schema, rename_columns, with_new_columns
from replisync.operators.keys import add_unique_key
from replisync.operators.merge import merge_upsert, merge_with_deletes
from replisync.plans import storage
from replisync.session import work_dir
from replisync.sinks.replica_store import ReplicaStore
from replisync.sinks.writes import table_overwrite
from replisync.sources import paths
from replisync.sources.csv import DAMAGED, csv_scan, csv_scan_checked, damaged_rows, typed
from replisync.sources.jdbc import jdbc_append, jdbc_scan, jdbc_table_exists
from replisync.sources.listing import list_files
from replisync.sources.table import preview_table, table_file_count

RUN_EVENT_SCHEMA = ("event_id bigint, request_id bigint, item_no int, source_type string, dataset string, "
                    "action string, status string, rows_written bigint, event_time timestamp_ntz, "
                    "logged_at timestamp_ntz, message string")
REPORT_SCHEMA = ("item_no int, kind string, name string, action string, status string, "
                 "rows_written bigint, message string")

#: Folder of the replica store that holds damaged rows, by dataset.
QUARANTINE = "quarantine"


class MissingDefinitionError(LookupError):
    """A replica exists but the dataset has no definition naming its key."""


@dataclass
class Sources:
    """Where the three kinds of source live.

    ``warehouse`` holds lake tables as ``<warehouse>/<table>/``; ``landing``
    holds CSV uploads, whose ``text_columns`` stay text; ``jdbc_url`` and
    ``jdbc_properties`` reach the database.
    """
    warehouse: str | None = None
    landing: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    jdbc_partitions: int = 8
    table_format: str = "parquet"
    csv_options: dict[str, str] = field(default_factory=dict)
    text_columns: tuple[str, ...] = ()


@dataclass
class ItemResult:
    item_no: int
    kind: str | None
    name: str | None
    action: str
    status: str
    rows_written: int | None = None
    message: str | None = None


def lake_table_path(spark: SparkSession, sources: Sources, name: str) -> str | None:
    """The folder of lake table ``name`` if it holds a data file.

    Only that table's folder is listed, so looking up one table costs the
    same in a warehouse of ten tables or of a hundred thousand.
    """
    if not sources.warehouse or not name or "/" in name or name.startswith(("_", ".")):
        return None
    folder = f"{sources.warehouse.rstrip('/')}/{name}"
    if not paths.exists(spark, folder) or not list_files(spark, folder).limit(1).collect():
        return None
    return paths.qualify(spark, folder) + "/"


def landing_file(spark: SparkSession, sources: Sources, name: str) -> str | None:
    """The CSV file directly in the landing folder that the job names ``name``; two such files are an error.

    A folder of part files counts as one file, see :func:`replisync.plans.storage.joined_parts`.
    """
    if not sources.landing:
        return None
    root = paths.qualify(spark, sources.landing).rstrip("/") + "/"
    found = storage.landing_candidates(storage.joined_parts(list_files(spark, sources.landing), root), root).where(F.col("name") == name)
    files = sorted(r["path"] for r in found.select("path").limit(2).collect())
    if len(files) > 1:
        raise ValueError(f"landing dataset {name!r} is ambiguous: {files}")
    return files[0] if files else None


class Replicator:
    """Replicates items into a :class:`ReplicaStore`.

    ``definitions`` maps a definition file name (``<dataset>.json``) to its key
    columns, as :func:`replisync.plans.requests.resolve_definitions` gives them.

    With ``new_columns`` a merge adds the columns that only the source has, behind
    those of the replica; rows that the source does not hold have NULL there.  With
    ``deletes`` it also removes rows whose key left the source.

    With ``set_aside`` damaged rows of a CSV do not fail its item: the sound ones are
    replicated, and the others stored as the next version of ``quarantine/<name>``,
    each with its original text and the reason.
    """

    def __init__(self, spark: SparkSession, sources: Sources, store: ReplicaStore,
                 definitions: dict[str, list[str]], run_log: str | None = None,
                 new_columns: bool = False, deletes: bool = False, set_aside: bool = False):
        self.spark = spark
        self.sources = sources
        self.store = store
        self.definitions = definitions
        self.run_log = run_log
        self.new_columns = new_columns
        self.merge = merge_with_deletes if deletes else merge_upsert
        self.set_aside = set_aside
        self.damaged: dict[str, DataFrame] = {}
        self.snapshots: dict[tuple[str, str], DataFrame] = {}
        self._last_event = 0

    def _log(self, request_id: int | None, item_no: int, kind: str | None, name: str | None, action: str,
             status: str, rows: int | None = None, message: str | None = None) -> None:
        """Append one event to the run log (the same columns the run-log
        analytics read), before an item starts and after it ends."""
        if not self.run_log:
            return
        now = datetime.now(UTC).replace(tzinfo=None)
        event_id = max(self._last_event + 1, time.time_ns() // 1000)
        self._last_event = event_id
        row = (event_id, request_id, item_no, kind, name, action, status, rows, now, now, message)
        self.spark.createDataFrame([row], RUN_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.run_log)

    def planned_action(self, kind: str | None, name: str | None) -> str:
        if kind not in REPLICA_DIRS:
            return "unsupported"
        return "merge" if name and self.store.exists(REPLICA_DIRS[kind], name) else "full_load"

    # -- source lookup -------------------------------------------------
    def read_source(self, kind: str, name: str) -> DataFrame | None:
        """The source as it is now, or None if there is none.

        A CSV (all columns as text) or database table is read once, into a
        spread copy in the shared work folder; every later step uses that copy.
        """
        if kind == "dbfs_delta":
            path = lake_table_path(self.spark, self.sources, name)
            return path and self.spark.read.format(self.sources.table_format).load(path)
        if kind == "csv":
            path = landing_file(self.spark, self.sources, name)
            source = path and self.csv_source(path, name)
        else:
            url, props = self.sources.jdbc_url, self.sources.jdbc_properties
            source = self.jdbc_source(name) if url and jdbc_table_exists(self.spark, url, name, props) else None
        if source is None:
            return None
        copy = work_dir(self.spark, "source")
        if source.rdd.getNumPartitions() == 1:  # one file or one connection; others are spread already
            source = source.repartition(self.spark.sparkContext.defaultParallelism)
        source.write.parquet(copy)
        source = self.spark.read.parquet(copy)
        if DAMAGED in source.columns:
            self.damaged[name] = damaged_rows(source)
            source = source.where(col(DAMAGED).isNull()).drop(DAMAGED)
        return source

    def csv_source(self, path: str, name: str) -> DataFrame:
        """A landing file as text or, if damaged rows are set aside, checked against the types of its replica."""
        if not self.set_aside:
            return csv_scan(self.spark, path, infer=False, **self.sources.csv_options)
        folder = REPLICA_DIRS["csv"]
        fields = self.store.read(folder, name).schema.fields if self.store.exists(folder, name) else []
        return csv_scan_checked(self.spark, path, {f.name: f.dataType for f in fields}, **self.sources.csv_options)

    def jdbc_source(self, name: str) -> DataFrame:
        """A database table, read in parallel slices over its numeric key when
        the definition names one (one connection per slice)."""
        url, props = self.sources.jdbc_url, self.sources.jdbc_properties
        schema = jdbc_scan(self.spark, url, name, props).schema
        keys = self._keys_if_any("sql_server", name)
        numeric = {f.name for f in schema.fields if f.dataType.typeName() in ("long", "integer", "short")}
        if keys and keys[0] in numeric and self.sources.jdbc_partitions > 1:
            return jdbc_scan(self.spark, url, name, props, keys[0], self.sources.jdbc_partitions)
        return jdbc_scan(self.spark, url, name, props)

    def _keys(self, kind: str, name: str) -> list[str]:
        stem = name.rsplit(".", 1)[-1] if kind == "sql_server" else name
        keys = self.definitions.get(f"{stem}.json")
        if not keys:
            raise MissingDefinitionError(f"no definition with a key for {kind} dataset {name!r}")
        return keys

    def _keys_if_any(self, kind: str, name: str) -> list[str]:
        try:
            return self._keys(kind, name)
        except MissingDefinitionError:
            return []

    # -- one item ------------------------------------------------------
    def replicate(self, kind: str | None, name: str | None, item_no: int = 0) -> ItemResult:
        """Full load or merge one source; see the module documentation."""
        if kind not in REPLICA_DIRS:
            return ItemResult(item_no, kind, name, "unsupported", "skipped")
        source = self.read_source(kind, name) if name else None
        if source is None:
            return ItemResult(item_no, kind, name, "source_missing", "skipped")
        folder, message = REPLICA_DIRS[kind], None
        if kind == "csv" and self.set_aside:
            message = f"{self.store.write(self.damaged[name], QUARANTINE, name).rows} damaged rows set aside"
        if not self.store.exists(folder, name):
            if kind == "csv":
                source = typed(source, [*self.sources.text_columns, *self._keys_if_any(kind, name)])
            self.snapshots[kind, name] = source
            res = self.store.write(source, folder, name)
            return ItemResult(item_no, kind, name, "full_load", "succeeded", res.rows, message)

        keys = self._keys(kind, name)
        target = self.store.read(folder, name)
        if self.new_columns:
            if kind == "csv":
                source = typed(source, [*self.sources.text_columns, *target.columns])
            target = with_new_columns(target, source.schema)
        if kind == "csv":
            source = align_to_schema(source, target.schema)
        self.snapshots[kind, name] = source
        merged = self.merge(target, source, keys, dataset=f"{kind} {name}")
        res = self.store.write(merged, folder, name)
        return ItemResult(item_no, kind, name, "merge", "succeeded", res.rows, message)

    def replicate_items(self, items: list[tuple[int, str | None, str | None]],
                        stop_on_error: bool = False, request_id: int | None = None) -> list[ItemResult]:
        """Replicate items in order.  A failing item becomes a ``failed`` result
        and later items still run, unless ``stop_on_error``.  With a run log,
        each item logs ``started`` before it runs and its outcome after, so a
        stopped run can be resumed from the log."""
        out = []
        for item_no, kind, name in items:
            planned = self.planned_action(kind, name)
            self._log(request_id, item_no, kind, name, planned, "started")
            try:
                res = self.replicate(kind, name, item_no)
            except Exception as exc:  # a failed item is reported, not raised
                res = ItemResult(item_no, kind, name, planned, "failed", None, failure_message(exc))
            out.append(res)
            self._log(request_id, item_no, kind, name, res.action,
                      "failed" if res.status == "failed" else "succeeded", res.rows_written, res.message)
            if stop_on_error and res.status == "failed":
                break
        return out


_SECRET = re.compile(r"(?i)(password|pwd|secret|token)\s*[=:]\s*[^;&\s,]+")


def failure_message(exc: BaseException) -> str:
    """An error's whole text, with anything that looks like a credential masked."""
    text = str(exc).strip() or type(exc).__name__
    return _SECRET.sub(lambda m: f"{m.group(1)}=***", text)


def report(spark: SparkSession, results: list[ItemResult]) -> DataFrame:
    """The per-item results of one run as a DataFrame (one row per item)."""
    rows = [(r.item_no, r.kind, r.name, r.action, r.status, r.rows_written, r.message) for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def definitions_map(resolved: DataFrame) -> dict[str, list[str]]:
    """``def_file -> key_columns`` for resolved items with a usable key."""
    rows = resolved.filter(F.col("status") == "ok").select("def_file", "key_columns").distinct().collect()
    return {r["def_file"]: list(r["key_columns"]) for r in rows}


@dataclass
class IngestResult:
    table: DataFrame
    preview: DataFrame
    file_count: int


def read_landing_csv(spark: SparkSession, path: str, renames: dict[str, str], key: str = "id",
                     text_columns: tuple[str, ...] | list[str] = (), **options: str) -> DataFrame:
    """Read a keyless CSV with inferred types (``text_columns`` stay text), make
    its header storage-safe and add a unique surrogate key."""
    df = csv_scan(spark, path, text_columns=text_columns, **options)
    return add_unique_key(rename_columns(df, renames), key)


def ingest_csv(spark: SparkSession, path: str, table: str, renames: dict[str, str] | None = None,
               key: str = "id", table_path: str | None = None,
               text_columns: tuple[str, ...] | list[str] = (), **options: str) -> IngestResult:
    """Ingest a keyless CSV into a catalog table (replacing its rows).

    Returns the table read back, a ten-row preview in key order and the
    table's data file count.
    """
    df = read_landing_csv(spark, path, renames or {}, key, text_columns, **options)
    table_overwrite(df, table, path=table_path)
    return IngestResult(spark.table(table), preview_table(spark, table, 10, [key]),
                        table_file_count(spark, table))


def seed_database(spark: SparkSession, path: str, url: str, table: str, properties: dict[str, str],
                  renames: dict[str, str] | None = None, key: str = "id",
                  text_columns: tuple[str, ...] | list[str] = (), **options: str) -> None:
    """Append a keyless CSV to a database table, creating it when absent.

    Every run appends again; nothing is replaced or deduplicated, so a second
    run repeats keys and a later merge from that table is refused.
    """
    jdbc_append(read_landing_csv(spark, path, renames or {}, key, text_columns, **options), url, table, properties)
