"""Streaming jobs over the run log, the storage listing and complaint rows.

Each ``start_*`` function reads a folder of Parquet files as a stream (new
files are new data) and returns the running query.  ``trigger_available``
processes what is there in as many micro-batches as ``max_files_per_trigger``
gives, then stops; otherwise the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replisync.functions.columns import all_not_null, col
from replisync.operators.merge import merge_upsert
from replisync.plans import runlog, storage
from replisync.sinks.replica_store import WriteResult, versions, write_version
from replisync.streaming.sink import VersionedSink, latest_rows


def _read(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _start(df: DataFrame, sink: VersionedSink, checkpoint: str, mode: str,
           trigger_available: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start the query.  ``state_partitions`` sets how many partitions its
    state is kept in; that number is fixed by the first run of a checkpoint,
    so choose it for the state's eventual size (the session's shuffle
    partition count is used otherwise)."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if trigger_available:
        w = w.trigger(availableNow=True)
    if not state_partitions:
        return w.start()
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return w.start()
    finally:
        spark.conf.set(key, before)


# -- run status -----------------------------------------------------------
STATUS_KEYS = ["request_id", "item_no"]


def start_run_status(spark: SparkSession, events: str, location: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     trigger_available: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Latest state of every request item, kept as events stream in.

    A streaming aggregation keeps, per item, the maximum of
    ``(event_time, event_id, ...)``; a maximum ignores repeated deliveries and
    never drops a late event.  Update mode emits only items that changed, and
    they replace their rows in the status table.
    """
    df = (_read(spark, events, max_files_per_trigger)
          .groupBy(*STATUS_KEYS).agg(runlog.latest_state().alias("s"))
          .select(*STATUS_KEYS, *[F.col(f"s.{f}").alias(f) for f in runlog.STATE_FIELDS]))
    return _start(df, VersionedSink(location), checkpoint, "update",
                  trigger_available, state_partitions)


def run_status(spark: SparkSession, location: str) -> DataFrame:
    """The state table that :func:`start_run_status` keeps."""
    return latest_rows(spark, location, STATUS_KEYS)


# -- rows written per dataset ----------------------------------------------
TOTAL_KEYS = ["source_type", "dataset"]


def start_dataset_rows(spark: SparkSession, events: str, location: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       trigger_available: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Running totals of rows written and loads per dataset.

    Repeated deliveries count once, in any order of arrival: every ``event_id``
    seen is kept in the de-duplication state.  That state grows with the number
    of events, so use the RocksDB state store for a long-lived log.
    """
    ev = _read(spark, events, max_files_per_trigger).dropDuplicates(["event_id"])
    ev = ev.filter(F.col("status") == "succeeded")
    df = ev.groupBy(*TOTAL_KEYS).agg(
        F.sum(F.coalesce("rows_written", F.lit(0))).cast("bigint").alias("rows_written"),
        F.count_if(F.col("action").isin("full_load", "merge")).cast("bigint").alias("loads"))
    return _start(df, VersionedSink(location), checkpoint, "update",
                  trigger_available, state_partitions)


def dataset_rows(spark: SparkSession, location: str) -> DataFrame:
    """The totals that :func:`start_dataset_rows` keeps."""
    return latest_rows(spark, location, TOTAL_KEYS)


# -- landing discovery -----------------------------------------------------
def start_landing_discovery(spark: SparkSession, listing: str, location: str, checkpoint: str,
                            landing: str = storage.LANDING, max_files_per_trigger: int | None = None,
                            trigger_available: bool = True) -> StreamingQuery:
    """Landing CSV candidates found as listing entries arrive (one row per path)."""
    df = storage.landing_candidates(_read(spark, listing, max_files_per_trigger), landing)
    return _start(df, VersionedSink(location), checkpoint, "append", trigger_available)


def landing_datasets(spark: SparkSession, location: str) -> DataFrame:
    """Discovered landing datasets with the ``ambiguous`` flag."""
    cand = latest_rows(spark, location, ["path"])
    counts = cand.groupBy("name").agg(F.count(F.lit(1)).alias("__n"))
    return cand.join(counts, "name").select("name", "path", "size_bytes", (F.col("__n") > 1).alias("ambiguous"))


# -- replica sync ------------------------------------------------------------
def start_replica_sync(spark: SparkSession, rows: str, location: str, checkpoint: str, keys: list[str],
                       initial: DataFrame | None = None, max_files_per_trigger: int | None = None,
                       trigger_available: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of source rows into the replica at ``location``.

    Every batch becomes a new replica version.  ``initial`` seeds the replica
    when it has no version yet.  The whole replica is rewritten per batch, so
    batches should be large relative to the replica's file count.
    """
    sink = VersionedSink(location, lambda current, batch: batch if current is None
                         else merge_upsert(current, batch, keys))
    if initial is not None:
        sink.initialise(initial)
    return _start(_read(spark, rows, max_files_per_trigger), sink, checkpoint, "append", trigger_available)


# -- changes -----------------------------------------------------------------
def newest_changes(changes: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The change with the highest ``order`` of each key; among equals, that with the largest values.

    A change with a NULL in its key names no row and is left out.
    """
    others = [c for c in changes.columns if c not in (*keys, order)]
    newest = (changes.where(all_not_null(keys)).groupBy(*[col(k) for k in keys])
              .agg(F.max(F.struct(col(order), *[col(c) for c in others])).alias("__newest")))
    return newest.select(*[col(k) for k in keys], "__newest.*").select(*[col(c) for c in changes.columns])


def start_change_log(spark: SparkSession, changes: str, location: str, checkpoint: str, keys: list[str], order: str = "seq",
                     max_files_per_trigger: int | None = None, trigger_available: bool = True) -> StreamingQuery:
    """Collect inserts, updates and deletes for :func:`publish_changes`, each batch cut down to the newest change of its keys.

    The work of a batch follows its size, not the replica's.
    """
    sink = VersionedSink(location, lambda _, batch: newest_changes(batch, keys, order))
    return _start(_read(spark, changes, max_files_per_trigger), sink, checkpoint, "append", trigger_available)


def publish_changes(spark: SparkSession, log: str, replica: str, keys: list[str], order: str = "seq", kind: str = "kind") -> WriteResult:
    """Write the rows that the collected changes leave as the next version of ``replica``, without reading the source.

    For each key the change with the highest ``order`` decides: the ``kind``
    "delete" leaves no row, any other one its values, NULLs included.  Deletes stay
    in the log, so an older change that arrives later does not bring a row back,
    and neither order of arrival nor repeated deliveries matter.
    """
    finished = [path for _, done, path in versions(spark, log) if done]
    if not finished:
        raise FileNotFoundError(f"no changes collected at {log}")
    newest = newest_changes(spark.read.parquet(*finished), keys, order)
    return write_version(newest.where(~col(kind).eqNullSafe("delete")).drop(order, kind), replica)


def read_table_version(spark: SparkSession, location: str) -> DataFrame:
    """The current version a streaming sink has written."""
    df = VersionedSink(location).read(spark)
    if df is None:
        raise FileNotFoundError(f"no finished version at {location}")
    return df
