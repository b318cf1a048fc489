"""Streams give the batch answer for any micro-batch split and survive restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from replisync.session import work_dir
from replisync.streaming import streams
from tests.conftest import rows_of

EVENT_SCHEMA = ("event_id bigint, request_id bigint, item_no int, source_type string, dataset string, "
                "action string, status string, rows_written bigint, event_time timestamp_ntz, "
                "logged_at timestamp_ntz, message string")


def events(n):
    t0 = datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        req, item = 100 + i // 6, (i // 2) % 3
        status = "started" if i % 2 == 0 else ("succeeded" if i % 5 else "failed")
        rows.append((i, req, item, "csv", f"d{item}", "merge", status, None if status != "succeeded" else i * 10,
                     t0 + timedelta(minutes=i), t0 + timedelta(minutes=i, seconds=30), None))
    return rows


def write_chunks(spark, rows, parts):
    src = work_dir(spark, "t-stream-src")
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if i == parts - 1:
            chunk = chunk + rows[:3]  # repeated deliveries, further down the log
        spark.createDataFrame(chunk, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    return src


def test_dataset_rows_count_repeats_once(spark):
    rows = events(30)
    src = write_chunks(spark, rows, 3)
    loc, chk = work_dir(spark, "t-rows"), work_dir(spark, "t-chk")
    streams.start_dataset_rows(spark, src, loc, chk, 1).awaitTermination()
    got = {(r.dataset): (r.rows_written, r.loads) for r in streams.dataset_rows(spark, loc).collect()}
    want = {}
    for r in rows:
        if r[6] == "succeeded":
            a, b = want.get(r[4], (0, 0))
            want[r[4]] = (a + (r[7] or 0), b + 1)
    assert got == want


def test_replica_sync_resumes_without_reapplying(spark):
    from replisync.operators.merge import merge_upsert
    from replisync.sinks.replica_store import versions
    schema = "id bigint, v string"
    initial = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "lost key")], schema)
    batches = [[(1, "new"), (3, "x")], [(4, "y")], [(3, "x2"), (5, "z")]]
    src = work_dir(spark, "t-sync-src")
    loc, chk = work_dir(spark, "t-sync"), work_dir(spark, "t-chk")
    spark.createDataFrame(batches[0], schema).coalesce(1).write.mode("append").parquet(src)
    streams.start_replica_sync(spark, src, loc, chk, ["id"], initial=initial, max_files_per_trigger=1).awaitTermination()
    for rows in batches[1:]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    streams.start_replica_sync(spark, src, loc, chk, ["id"], initial=initial, max_files_per_trigger=1).awaitTermination()
    n_versions = len(versions(spark, loc))
    streams.start_replica_sync(spark, src, loc, chk, ["id"], initial=initial, max_files_per_trigger=1).awaitTermination()
    assert len(versions(spark, loc)) == n_versions == 4
    want = initial
    for rows in batches:
        want = merge_upsert(spark.createDataFrame(want.collect(), schema), spark.createDataFrame(rows, schema), ["id"])
    assert rows_of(streams.read_table_version(spark, loc)) == rows_of(want)


def test_sink_skips_a_committed_batch(spark):
    from replisync.streaming.sink import VersionedSink
    loc = work_dir(spark, "t-sink")
    sink = VersionedSink(loc, lambda cur, b: b if cur is None else cur.unionByName(b))
    batch = spark.createDataFrame([(1,)], "x int")
    sink(batch, 0)
    sink(batch, 0)
    sink(batch, 1)
    assert sink.read(spark).count() == 2


def test_batch_sent_again_after_a_crash_is_applied_once(spark):
    from replisync.operators.merge import merge_upsert
    from replisync.sinks import replica_store
    from replisync.sources import paths
    from replisync.streaming.sink import VersionedSink
    loc = work_dir(spark, "t-crash")
    schema = "id bigint, v string"
    sink = VersionedSink(loc, lambda current, batch: merge_upsert(current, batch, ["id"]))
    sink.initialise(spark.createDataFrame([(1, "old")], schema))
    # a NULL key, and a new key that is repeated
    batch = spark.createDataFrame([(None, "n"), (7, "a"), (7, "b")], schema)
    sink(batch, 0)  # the version is finished, and the stream stops before it notes the batch
    sink(batch, 0)
    assert rows_of(sink.read(spark)) == {(1, "old"): 1, (None, "n"): 1, (7, "a"): 1, (7, "b"): 1}
    # a stop before the version is finished: the marker is there, the version is not
    paths.touch(spark, f"{loc}/_commits/1", replica_store.next_version_path(spark, loc))
    sink(spark.createDataFrame([(1, "new")], schema), 1)
    assert rows_of(sink.read(spark))[(1, "new")] == 1


def test_batches_alone_give_the_newest_row_of_each_key(spark):
    from replisync.streaming.sink import VersionedSink, latest_rows
    loc = work_dir(spark, "t-batches")
    sink = VersionedSink(loc)
    for n, rows in enumerate([[(1, "a"), (None, "b")], [(1, "c"), (2, "d")], [(None, "e")]]):
        sink(spark.createDataFrame(rows, "id bigint, v string"), n)
    assert rows_of(latest_rows(spark, loc, ["id"])) == {(1, "c"): 1, (2, "d"): 1, (None, "e"): 1}


def test_changes_in_any_order_leave_the_newest_state(spark):
    schema = "v string, id bigint, seq int, kind string"
    changes = [("a", 1, 1, "upsert"), ("b", 1, 3, "upsert"), (None, 1, 2, "delete"),
               (None, 2, 2, "delete"), ("late", 2, 1, "upsert"),
               ("c", 3, 1, "upsert"), (None, 3, 2, None), ("no key", None, 9, "upsert"), (None, 4, 1, "delete")]
    for order in (changes, changes[::-1], changes[4:] + changes[:5]):
        src, log, chk, replica = (work_dir(spark, f"t-changes-{part}") for part in ("src", "log", "chk", "replica"))
        for part in (order[:4], order[4:]):  # the stream stops and starts again between them
            spark.createDataFrame(part, schema).repartition(2).write.mode("append").parquet(src)
            streams.start_change_log(spark, src, log, chk, ["id"], max_files_per_trigger=1).awaitTermination()
            streams.publish_changes(spark, log, replica, ["id"])
        found = streams.read_table_version(spark, replica)
        assert found.columns == ["v", "id"] and rows_of(found) == {("b", 1): 1, (None, 3): 1}
