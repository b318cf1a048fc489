"""Replication requests: parsing, quarantine, definitions and action planning.

Requests arrive as text payloads listing items.  Parsing happens in the JVM
(see :mod:`replisync.functions.payload`), one row per request, so the queue is
processed as a table however long it grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replisync.functions.columns import strip_ws
from replisync.functions.naming import REPLICA_DIRS, SOURCE_KINDS, definition_file
from replisync.functions.payload import parse_payload
from replisync.operators.diff import notification
from replisync.plans import runlog, storage


def _parsed(requests: DataFrame) -> DataFrame:
    return requests.withColumn("__parsed", parse_payload(F.col("payload")))


def parse_request_items(requests: DataFrame) -> DataFrame:
    """One row per item of every runnable payload, in request order:
    ``request_id, item_no, source_type, name, submitted_at``.  Values are kept
    exactly as written."""
    return (_parsed(requests).filter(F.col("__parsed.reason").isNull())
            .select("request_id", "submitted_at", F.explode("__parsed.items").alias("item"))
            .select("request_id", "item.item_no", "item.source_type", "item.name", "submitted_at"))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose payload cannot be run, with the ``reason``."""
    return (_parsed(requests).filter(F.col("__parsed.reason").isNotNull())
            .select("request_id", "client", F.col("__parsed.reason").alias("reason")))


def resolve_definitions(items: DataFrame, definitions: DataFrame) -> DataFrame:
    """Match each item of a known kind to its definition file and merge key.

    ``key_columns`` is the definition's ``primary_key`` split on commas, parts
    trimmed and empty parts dropped; ``status`` is ``ok``, ``no_definition`` or
    ``no_key``.  Definitions are a small dimension; adaptive execution
    broadcasts them when their measured size allows.
    """
    known = items.filter(F.col("source_type").isin(*SOURCE_KINDS))
    defs = definitions.select(
        F.col("def_file"),
        F.filter(F.transform(F.split("primary_key", ","), lambda x: strip_ws(x)), lambda x: x != "")
        .alias("key_columns"), F.lit(True).alias("__found"))
    j = (known.withColumn("def_file", definition_file(F.col("source_type"), F.col("name")))
         .join(defs, "def_file", "left"))
    status = (F.when(F.col("__found").isNull(), F.lit("no_definition"))
              .when(F.coalesce(F.size("key_columns"), F.lit(0)) <= 0, F.lit("no_key"))
              .otherwise(F.lit("ok")))
    return j.select("request_id", "item_no", "def_file", "key_columns", status.alias("status"))


def plan_request_actions(items: DataFrame, listing: DataFrame, database_tables: list[str],
                         warehouse: str = storage.WAREHOUSE, landing: str = storage.LANDING,
                         replica_root: str = storage.REPLICA) -> DataFrame:
    """What a run would do with each item, judged from the listing alone:
    ``unsupported`` for an unknown kind, ``source_missing`` when the source is
    absent, ``merge`` when a finished replica exists, else ``full_load``."""
    spark = items.sparkSession
    lake = storage.discover_tables(listing, warehouse).select(
        F.lit("dbfs_delta").alias("source_type"), "name")
    csv = storage.landing_candidates(listing, landing).select(F.lit("csv").alias("source_type"), "name")
    db = spark.createDataFrame([("sql_server", t) for t in database_tables], "source_type string, name string")
    present = lake.unionByName(csv).unionByName(db).distinct().withColumn("__present", F.lit(True))
    folder_to_kind = F.create_map(*[x for k, v in REPLICA_DIRS.items() for x in (F.lit(v), F.lit(k))])
    replicas = (storage.replica_versions(listing, replica_root).filter("finished")
                .select(folder_to_kind[F.col("kind")].alias("source_type"), "name")
                .filter(F.col("source_type").isNotNull())
                .distinct().withColumn("__replica", F.lit(True)))
    j = (items.join(present, ["source_type", "name"], "left")
         .join(replicas, ["source_type", "name"], "left"))
    action = (F.when(~F.coalesce(F.col("source_type").isin(*SOURCE_KINDS), F.lit(False)), F.lit("unsupported"))
              .when(F.col("__present").isNull(), F.lit("source_missing"))
              .when(F.col("__replica").isNotNull(), F.lit("merge"))
              .otherwise(F.lit("full_load")))
    return j.select("request_id", "item_no", "source_type", "name", action.alias("action"))


def top_requested_datasets(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested ``(source_type, name)`` pairs, ranked by item
    count, then kind and name ascending with NULLs first.  A distributed
    top-k keeps only ``n`` rows per task before the final ranking."""
    counts = items.groupBy("source_type", "name").agg(F.count(F.lit(1)).cast("bigint").alias("items"))
    order = [F.col("items").desc(), F.col("source_type").asc_nulls_first(), F.col("name").asc_nulls_first()]
    top = counts.orderBy(*order).limit(n)
    # ranks n rows at most
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "source_type", "name", "items")


def file_name(path: Column) -> Column:
    """The last part of a file's URI, decoded; characters that file names can't hold are written as ``%`` and their code."""
    last = F.element_at(F.split(path, "/"), -1)
    # a URI encodes the name once more; a plus sign stands for itself
    for _ in range(2):
        last = F.coalesce(F.try_url_decode(F.replace(last, F.lit("+"), F.lit("%2B"))), last)
    return last


def json_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Definitions kept as JSON files, one object with ``table`` and ``primary_key`` in each ``<dataset>.json``.

    One row per file: ``def_file``, ``table_name`` (also read from a field of that
    name) and ``primary_key``, as written.  A damaged file gives NULLs, so that only
    its own dataset has no key.
    """
    parsed = F.from_json("value", "table string, table_name string, primary_key string")
    return (spark.read.text(path, wholetext=True).select(file_name(F.col("_metadata.file_path")).alias("def_file"), parsed.alias("d"))
            .select("def_file", F.coalesce("d.table", "d.table_name").alias("table_name"), "d.primary_key"))


def request_notifications(requests: DataFrame, events: DataFrame, email: str) -> DataFrame:
    """The one message that each request ends with: ``request_id, success, email, subject, body``.

    A request succeeds if its payload can be run and the latest state of every item
    in it is a finished load or merge.  Items are taken from the payload, so one that
    is missing, skipped, unfinished or never began makes it fail.
    """
    parsed = _parsed(requests).select("request_id", F.when(F.col("__parsed.reason").isNull(), F.size("__parsed.items")).alias("items"))
    done = (runlog.latest_item_status(events).filter((F.col("status") == "succeeded") & F.col("action").isin(*runlog.LOADS))
            .join(parsed, "request_id").filter((F.col("item_no") >= 0) & (F.col("item_no") < F.col("items")))
            .groupBy("request_id").agg(F.count(F.lit(1)).alias("done")))
    success = F.coalesce(F.col("done") == F.col("items"), F.lit(False))
    return (parsed.join(done, "request_id", "left").withColumn("success", success)
            .select("request_id", "success", F.lit(email).alias("email"), *notification(F.col("success"))))
