"""Operational health of the replicas: freshness and load durations.

These join the storage listing with the run log, both of which hold one row
per file or event; the joined sides are per-dataset aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.functions.naming import REPLICA_DIRS
from replisync.plans import storage
from replisync.plans.runlog import dedupe_events


def replica_freshness(listing: DataFrame, events: DataFrame, root: str = storage.REPLICA) -> DataFrame:
    """How current each replica is, from the listing and the run log.

    One row per replica folder or per dataset with a logged load or merge:
    ``current_version`` and when it was written (newest entry inside it),
    ``unfinished_newer`` (versions above the current one without a
    ``_SUCCESS``, left by failed or running writes), ``last_success`` and
    ``last_failure`` of loads and merges in the log, and ``status``:
    ``missing_replica`` (loads logged, no finished version),
    ``unfinished_write``, ``failing`` (the last attempt failed), ``no_history``
    (a replica nobody logged) or ``ok``.
    """
    versions = storage.replica_versions(listing, root)
    newer_unfinished = ~F.col("finished") & (F.col("version") > F.coalesce(F.col("__current"), F.lit(0)))
    per_replica = (versions.groupBy("kind", "name")
                   .agg(F.max("__current").alias("current_version"),
                        F.max(F.when(F.col("current"), F.col("written_at"))).alias("written_at"),
                        F.count_if(newer_unfinished).cast("bigint").alias("unfinished_newer")))
    folder = F.create_map(*[x for k, v in REPLICA_DIRS.items() for x in (F.lit(k), F.lit(v))])
    loads = (events.filter(F.col("action").isin("full_load", "merge")
                           & F.col("status").isin("succeeded", "failed"))
             .select(folder[F.col("source_type")].alias("kind"), F.col("dataset").alias("name"), "status",
                     "event_time")
             .filter(F.col("kind").isNotNull())
             .groupBy("kind", "name")
             .agg(F.max(F.when(F.col("status") == "succeeded", F.col("event_time"))).alias("last_success"),
                  F.max(F.when(F.col("status") == "failed", F.col("event_time"))).alias("last_failure")))
    j = per_replica.join(loads, ["kind", "name"], "full_outer")
    status = (F.when(F.col("current_version").isNull() & F.col("last_success").isNotNull(), F.lit("missing_replica"))
              .when(F.coalesce(F.col("unfinished_newer"), F.lit(0)) > 0, F.lit("unfinished_write"))
              .when(F.col("last_failure") > F.coalesce(F.col("last_success"), F.lit("0001-01-01").cast("timestamp_ntz")),
                    F.lit("failing"))
              .when(F.col("last_success").isNull() & F.col("last_failure").isNull(), F.lit("no_history"))
              .otherwise(F.lit("ok")))
    return j.select("kind", "name", "current_version", "written_at",
                    F.coalesce("unfinished_newer", F.lit(0)).cast("bigint").alias("unfinished_newer"),
                    "last_success", "last_failure", status.alias("status"))


def load_durations(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long loads and merges take, per kind and action.

    An item's duration runs from its first ``started`` event to its last
    ``succeeded`` or ``failed`` event; unfinished items are left out.  One
    row per ``(source_type, action)``: finished items, approximate median and
    90th percentile, and the longest, in seconds.
    """
    ev = dedupe_events(events)
    items = (ev.groupBy("request_id", "item_no")
             .agg(F.min(F.when(F.col("status") == "started", F.col("event_time"))).alias("start"),
                  F.max(F.when(F.col("status").isin("succeeded", "failed"),
                               F.struct("event_time", "source_type", "action"))).alias("end"))
             .filter(F.col("start").isNotNull() & F.col("end").isNotNull()))
    secs = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end.event_time")) / F.lit(1_000_000.0)
    return (items.select(F.col("end.source_type").alias("source_type"), F.col("end.action").alias("action"),
                         secs.alias("seconds"))
            .groupBy("source_type", "action")
            .agg(F.count(F.lit(1)).cast("bigint").alias("items"),
                 F.percentile_approx("seconds", 0.5, accuracy).alias("p50_seconds"),
                 F.percentile_approx("seconds", 0.9, accuracy).alias("p90_seconds"),
                 F.max("seconds").alias("max_seconds")))
