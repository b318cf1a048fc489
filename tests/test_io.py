"""CSV, stored tables, replica versions and JDBC (embedded Derby, in this JVM only)."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest

from replisync.operators.diff import diff_rows
from replisync.session import read_table, work_dir
from replisync.sinks.replica_store import ReplicaStore, current_version_path, versions, write_version
from replisync.sinks.writes import compact_table, full_load
from replisync.sources.table import table_scan
from tests.conftest import rows_of

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}

# Awkward text made up for the test: quotes, line breaks, edge spaces, Unicode, empty vs NULL.
ODD_TEXT = [(1, 'say "hi"', datetime(2020, 1, 2, 3, 4, 5, 123456), 1.5),
            (2, "two\nlines\r\nhere", None, None),
            (3, "  padded  ", datetime(2016, 1, 1), -0.25),
            (4, "", datetime(2024, 12, 31, 23, 59, 59, 999999), 1e10),
            (5, None, datetime(2020, 1, 1), 0.0),
            (6, "06010", datetime(2020, 1, 1), 2.0),
            (7, "ünïcødé ✓ 😀", datetime(2020, 1, 1), 3.0)]
SCHEMA = "id bigint, t string, ts timestamp_ntz, x double"


def test_full_load_refuses_existing_location(spark):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    path = work_dir(spark, "t-full")
    full_load(df, path)
    with pytest.raises(Exception):
        full_load(df.limit(1), path)
    assert rows_of(spark.read.parquet(path)) == rows_of(df)


def test_versions_and_interrupted_write(spark):
    loc = work_dir(spark, "t-versions")
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    write_version(df.limit(2), loc)
    write_version(df, loc)
    boom = df.selectExpr("id", "t", "ts", "case when id = 7 then raise_error('boom') else x end as x")
    with pytest.raises(Exception):
        write_version(boom, loc)
    assert [v[1] for v in versions(spark, loc)][:2] == [True, True]
    assert current_version_path(spark, loc).endswith("/v2")
    assert rows_of(table_scan(spark, loc)) == rows_of(df)
    assert write_version(df, loc).version == 4


def test_compaction_keeps_rows(spark, small_dir):
    src = read_table(spark, small_dir, "complaints")
    store = ReplicaStore(spark, work_dir(spark, "t-compact"))
    store.write(src.repartition(5), "delta", "complaints")
    res = compact_table(spark, store.location("delta", "complaints"), 1)
    assert (res.files_before, res.files_after) == (5, 1)
    assert diff_rows(src, store.read("delta", "complaints")).count() == 0
    assert store.read("delta", "complaints").count() == src.count()


def test_preview_orders_by_awkward_names(spark):
    from replisync.sources.table import preview_table
    spark.createDataFrame([("b",), ("a",)], "`File No.` string").createOrReplaceTempView("awkward")
    assert preview_table(spark, "awkward", 1, ["File No."]).first()[0] == "a"


def test_compaction_sizes_itself(spark):
    src = spark.createDataFrame([(i, "x" * 100) for i in range(2000)], "id bigint, v string")
    loc = work_dir(spark, "t-compact-size")
    write_version(src.repartition(6), loc)
    res = compact_table(spark, loc, None, target_file_bytes=1 << 40)
    assert (res.files_before, res.files_after) == (6, 1)
    assert rows_of(table_scan(spark, loc)) == rows_of(src)
