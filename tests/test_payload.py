"""Request payload parsing.  All payloads below are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replisync.functions.naming import dataset_name, definition_file
from replisync.plans.requests import invalid_requests, parse_request_items

PAYLOADS = [
    (1, "[{'source_type': 'csv', 'file_name': 'X'}, {'source_type': 'dbfs_delta', 'table_name': 't'}]", None),
    (2, '  \t[{"source_type": "sql_server", "table_name": "dbo.a"}]\n ', None),
    (3, "[{'source_type': 'csv', 'file_name': ''}, {'table_name': 'only'}]", None),
    (4, None, "missing"),
    (5, "   ", "missing"),
    (6, "[{'source_type': 'csv', 'file_na", "unparseable"),
    (7, "{'source_type': 'csv', 'file_name': 'X'}", "not_a_list"),
    (8, "[]", "empty"),
    (9, "['X', 'Y']", "not_objects"),
    (10, '[{"a": 1}, 2]', "not_objects"),
    (11, "null", "not_a_list"),
]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        [(i, f"runner-{i}.example.test", p) for i, p, _ in PAYLOADS],
        "request_id bigint, client string, payload string").withColumn(
        "submitted_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))


def test_reasons(requests):
    got = {r.request_id: r.reason for r in invalid_requests(requests).collect()}
    assert got == {i: reason for i, _, reason in PAYLOADS if reason}


def test_items(requests):
    got = sorted((r.request_id, r.item_no, r.source_type, r.name)
                 for r in parse_request_items(requests).collect())
    assert got == [(1, 0, "csv", "X"), (1, 1, "dbfs_delta", "t"), (2, 0, "sql_server", "dbo.a"),
                   (3, 0, "csv", ""), (3, 1, None, "only")]


def test_names(spark):
    df = spark.createDataFrame([("my_DATA.csv", "csv"), ("abc", "csv"), ("Recoveries_2023.CSV", "csv"),
                                ("dbo.claims_db", "sql_server")], "f string, k string")
    out = df.select(dataset_name(F.col("f")).alias("n"), definition_file(F.col("k"), F.col("f")).alias("d"))
    assert [tuple(r) for r in out.collect()] == [
        ("My_data", "my_DATA.csv.json"), ("", "abc.json"), ("Recoveries_2023", "Recoveries_2023.CSV.json"),
        ("Dbo.claim", "claims_db.json")]


def test_plan_actions_from_a_listing(spark):
    from datetime import datetime

    from replisync.plans.requests import plan_request_actions
    t = datetime(2024, 1, 1)
    # a small lake listing and request items, made up for the test
    listing = spark.createDataFrame([
        ("/lake/warehouse/orders/part-0.parquet", "part-0.parquet", 10, t),
        ("/lake/warehouse/empty/", "empty/", 0, t),
        ("/lake/landing/my_DATA.csv", "my_DATA.csv", 5, t),
        ("/lake/replica/delta/orders/v1/_SUCCESS", "_SUCCESS", 0, t),
        ("/lake/replica/csv_files/My_data/v1/part-0.parquet", "part-0.parquet", 5, t),
    ], "path string, name string, size bigint, modified_at timestamp_ntz")
    items = spark.createDataFrame([
        (1, 0, "dbfs_delta", "orders"), (1, 1, "dbfs_delta", "empty"), (1, 2, "csv", "My_data"),
        (1, 3, "sql_server", "dbo.t"), (1, 4, "sql_server", "dbo.x"), (1, 5, "s3", "orders"), (1, 6, None, None),
    ], "request_id bigint, item_no int, source_type string, name string")
    got = {r.item_no: r.action for r in plan_request_actions(items, listing, ["dbo.t"]).collect()}
    assert got == {0: "merge", 1: "source_missing", 2: "full_load", 3: "full_load", 4: "source_missing",
                   5: "unsupported", 6: "unsupported"}
