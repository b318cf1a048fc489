"""Repair, restoring, expiry and compaction of stored replicas, and checks that stand apart."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from replisync.operators.align import by_value
from replisync.operators.diff import multiset_report
from replisync.operators.merge import MergeConflictError
from replisync.operators.repair import restore_lost_keys
from replisync.plans.replication import Replicator, Sources
from replisync.plans.requests import json_definitions
from replisync.plans.upkeep import compact_replica
from replisync.session import work_dir
from replisync.sinks.replica_store import ReplicaStore, versions
from replisync.sources import paths
from tests.conftest import rows_of

SCHEMA = "id int, v string, n double"


@pytest.fixture
def store(spark):
    return ReplicaStore(spark, work_dir(spark, "t-upkeep"))


def test_lost_keys_come_back_once(spark):
    source = spark.createDataFrame([(1, "a", 0.0), (2, "b", None), (3, "c", 1.0), (4, "c", 1.0), (5, None, None), (None, "k", 1.0)], SCHEMA)
    kept = [(2, "b", None), (2, "b", None), (9, "a", 0.0)]
    lost = [(None, "a", -0.0), (None, "a", 0.0),  # the one complaint with this content has no row with its key
            (None, "b", None),  # its row is there
            (None, "c", 1.0), (None, "c", 1.0),  # two complaints have this content
            (None, "gone", 1.0), (None, "A", 0.0), (None, "k", 1.0),  # none has, or none with a key
            (None, None, None)]
    repaired = restore_lost_keys(spark.createDataFrame(kept + lost, SCHEMA), source, ["id"])
    want = Counter([*kept, (1, "a", 0.0), (None, "c", 1.0), (None, "c", 1.0), (None, "gone", 1.0), (None, "A", 0.0), (None, "k", 1.0), (5, None, None)])
    assert rows_of(repaired) == want and repaired.columns == ["id", "v", "n"]
    assert rows_of(restore_lost_keys(repaired, source, ["id"])) == want
    assert rows_of(restore_lost_keys(repaired, source.where("false"), ["id"])) == want


def test_an_earlier_version_is_restored(spark, store):
    rows = [[(1, "a", None), (None, "x", 1.0), (None, "x", 1.0)], [(2, "b", 2.0)]]
    for version in rows:
        store.write(spark.createDataFrame(version, SCHEMA), "delta", "things")
    paths.touch(spark, f"{store.location('delta', 'things')}/v3/part-0.parquet")
    for absent in (3, 7, 0):
        with pytest.raises(FileNotFoundError):
            store.restore("delta", "things", absent)
    assert rows_of(store.read("delta", "things")) == Counter(rows[1])
    assert store.restore("delta", "things", 1).version == 4
    assert rows_of(store.read("delta", "things")) == Counter(rows[0])
    assert rows_of(store.read("delta", "things", 2)) == Counter(rows[1])
    with pytest.raises(ValueError, match="not above"):
        store.write(spark.createDataFrame(rows[0], SCHEMA), "delta", "things", version=4)


def test_only_own_replaced_versions_expire(spark, store):
    table = spark.createDataFrame([(1, "a", None)], SCHEMA)
    assert store.expire("delta", "things").count() == 0
    other = ReplicaStore(spark, store.root)
    other.write(table, "delta", "things")
    store.write(table, "delta", "things", version=9)
    with pytest.raises(Exception, match="broken"):  # a write that fails midway
        store.write(table.select(F.raise_error(F.lit("broken")).alias("id")), "delta", "things")
    store.write(table, "delta", "things", version=11)
    paths.touch(spark, f"{store.location('delta', 'things')}/v12/part-0.parquet")
    assert {tuple(r) for r in store.expire("delta", "things").collect() if r.version != 10} == {(1, True, False, 1), (9, True, True, None), (11, True, False, 1), (12, False, False, None)}
    assert {n for n, *_ in versions(spark, store.location("delta", "things"))} == {1, 11, 12}
    assert rows_of(store.read("delta", "things")) == rows_of(table)


def test_nothing_expires_without_a_finished_version(spark, store):
    spark._jsc.hadoopConfiguration().set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(2):
            store.write(spark.range(3), "delta", "things")
    finally:
        spark._jsc.hadoopConfiguration().set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert {tuple(r) for r in store.expire("delta", "things").collect()} == {(1, False, False, None), (2, False, False, None)}


def test_compaction_keeps_every_row(spark, store):
    table = spark.range(60).select(F.when(F.col("id") % 3 > 0, F.col("id") % 5).alias("id"), F.lit(None).cast("string").alias("v"))
    store.write(table.repartition(6), "delta", "things")
    row = compact_replica(store, "delta", "things").first()
    assert (row.files_before, row.files_after, row.target_files, row.rows, row.missing_rows, row.extra_rows) == (6, 1, 1, 60, 0, 0)
    assert rows_of(store.read("delta", "things", 1)) == rows_of(store.read("delta", "things", 2)) == rows_of(table)


def replicator(spark, store, tables, **options):
    root = work_dir(spark, "t-lake")
    for name, table in tables.items():
        table.write.parquet(f"{root}/warehouse/{name}")
    return root, Replicator(spark, Sources(warehouse=f"{root}/warehouse", landing=f"{root}/landing"), store, {"things.json": ["id"], "Things.json": ["id"]}, **options)


def test_a_merge_takes_new_columns(spark, store):
    old = spark.createDataFrame([("x", 1), ("gone", 2), ("lost", None)], "v string, id int")
    store.write(old, "delta", "things")
    source = spark.createDataFrame([(1, 5.0, "a", None), (3, None, "c", "n")], "id int, n double, v string, note string")
    root, rep = replicator(spark, store, {"things": source}, new_columns=True)
    want = Counter([("a", 1, 5.0, None), ("gone", 2, None, None), ("lost", None, None, None), ("c", 3, None, "n")])
    for _ in range(2):
        assert rep.replicate("dbfs_delta", "things").action == "merge"
        assert rows_of(store.read("delta", "things")) == want
    assert store.read("delta", "things").dtypes == [("v", "string"), ("id", "int"), ("n", "double"), ("note", "string")]

    store.write(old, "csv_files", "Things")
    paths.touch(spark, f"{root}/landing/things.csv", "id,v,added\n1,a,7\n")
    rep.replicate("csv", "Things")
    assert rows_of(store.read("csv_files", "Things")) == Counter([("a", 1, 7), ("gone", 2, None), ("lost", None, None)])
    source.union(source).write.mode("overwrite").parquet(f"{root}/warehouse/things")
    with pytest.raises(MergeConflictError):
        rep.replicate("dbfs_delta", "things")
    assert rows_of(store.read("delta", "things")) == want


def test_a_merge_with_deletes_leaves_what_the_source_has(spark, store):
    store.write(spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "gone", None), (None, "lost", None)], SCHEMA), "delta", "things")
    _, rep = replicator(spark, store, {"things": spark.createDataFrame([(1, "a", None), (3, "c", None)], SCHEMA)}, deletes=True)
    assert rep.replicate("dbfs_delta", "absent").action == "source_missing"
    rep.replicate("dbfs_delta", "things")
    assert rows_of(store.read("delta", "things")) == Counter([(1, "a", None), (1, "a", None), (3, "c", None)])


VALUES = [("int", 1, "double", 1.0, True), ("bigint", 1, "double", 1.7, False), ("bigint", 9007199254740993, "double", 9007199254740992.0, False),
          ("double", 3.0, "bigint", 3, True), ("string", "1", "int", 1, False), ("int", 1, "string", "1", False), ("string", None, "int", None, True),
          ("date", None, "int", None, True), ("double", float("nan"), "bigint", 0, False), ("string", "a", "string", "a ", False)]


@pytest.mark.parametrize("left_type,left,right_type,right,same", VALUES)
def test_values_of_different_types(spark, left_type, left, right_type, right, same):
    a, b = spark.createDataFrame([(left,)], f"v {left_type}"), spark.createDataFrame([(right,)], f"v {right_type}")
    row = multiset_report(*by_value(a, b)).first()
    assert (row.source_rows, row.target_rows, row.missing_rows, row.extra_rows) == (1, 1, int(not same), int(not same))


def test_untyped_text_is_compared_by_what_it_says(spark):
    text = spark.createDataFrame([("1", "1.50", "01"), ("x", None, "2")], "a string, b string, c string")
    typed = spark.createDataFrame([(1, 1.5, 1), (None, None, 2)], "a int, b double, c int")
    row = multiset_report(*by_value(text.select("a", "b"), typed.select("a", "b"), untyped=True)).first()
    assert (row.missing_rows, row.extra_rows) == (1, 1)
    row = multiset_report(*by_value(text.select("c"), typed.select("c"), untyped=True)).first()
    assert (row.missing_rows, row.extra_rows) == (1, 1)  # a number would not print 01


def test_a_damaged_definition_stops_only_its_dataset(spark):
    folder = work_dir(spark, "t-definitions")
    texts = {"things.json": '{\n "table": " Things ",\n "primary_key": "id, v"\n}', "THINGS.json": '{"table": null}', "a%2Fb%20+é.json": '{"primary_key": ""}', "broken.json": '{"table": "x", '}
    for name, text in texts.items():
        paths.touch(spark, f"{folder}/{name}", text)
    found = {r.def_file: (r.table_name, r.primary_key) for r in json_definitions(spark, folder).collect()}
    assert found.pop("broken.json")[1] is None
    assert found == {"things.json": (" Things ", "id, v"), "THINGS.json": (None, None), "a/b +é.json": (None, "")}
