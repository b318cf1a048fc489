"""Replica freshness and load durations on a small listing and run log made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from replisync.plans.health import load_durations, replica_freshness

LISTING = "path string, name string, size bigint, modified_at timestamp_ntz"
EVENTS = ("event_id bigint, request_id bigint, item_no int, source_type string, dataset string, "
          "action string, status string, rows_written bigint, event_time timestamp_ntz, "
          "logged_at timestamp_ntz, message string")
T0 = datetime(2024, 1, 1)


def entry(path, size=10, minutes=0):
    name = path.rstrip("/").split("/")[-1] + ("/" if path.endswith("/") else "")
    return (path, name, size, T0 + timedelta(minutes=minutes))


def test_freshness_states(spark):
    listing = spark.createDataFrame([
        entry("/lake/replica/delta/a/v1/", 0), entry("/lake/replica/delta/a/v1/_SUCCESS", 0),
        entry("/lake/replica/delta/a/v1/part-0.parquet", 5, 3),
        entry("/lake/replica/delta/a/v2/part-0.parquet", 5, 9),
        entry("/lake/replica/delta/b/v1/_SUCCESS", 0, 1), entry("/lake/replica/delta/b/v1/part-0.parquet", 5, 2),
        entry("/lake/replica/delta/quiet/v1/_SUCCESS", 0, 1),
    ], LISTING)
    ev = spark.createDataFrame([
        (1, 1, 0, "dbfs_delta", "a", "merge", "succeeded", 5, T0, T0, None),
        (2, 1, 1, "dbfs_delta", "b", "merge", "succeeded", 5, T0, T0, None),
        (3, 2, 0, "dbfs_delta", "b", "merge", "failed", None, T0 + timedelta(hours=1), T0, "boom"),
        (4, 2, 1, "csv", "gone", "full_load", "succeeded", 3, T0, T0, None),
        (4, 2, 1, "csv", "gone", "full_load", "succeeded", 3, T0, T0, None),
    ], EVENTS)
    got = {(r.kind, r.name): (r.current_version, r.unfinished_newer, r.status)
           for r in replica_freshness(listing, ev).collect()}
    assert got == {("delta", "a"): (1, 1, "unfinished_write"), ("delta", "b"): (1, 0, "failing"),
                   ("delta", "quiet"): (1, 0, "no_history"), ("csv_files", "gone"): (None, 0, "missing_replica")}


def test_durations(spark):
    rows = []
    for i in range(10):
        start = T0 + timedelta(hours=i)
        rows.append((2 * i, i, 0, "csv", "d", "merge", "started", None, start, start, None))
        rows.append((2 * i + 1, i, 0, "csv", "d", "merge", "succeeded", 1, start + timedelta(seconds=10 * (i + 1)),
                     start, None))
    rows.append((99, 99, 0, "csv", "d", "merge", "started", None, T0, T0, None))
    out = load_durations(spark.createDataFrame(rows + rows[:2], EVENTS)).first()
    assert (out.items, out.p50_seconds, out.max_seconds) == (10, 50.0, 100.0)
