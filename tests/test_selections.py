"""Replicas with history, and selections of related tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from replisync.operators.history import as_of, with_run
from replisync.operators.subset import Reference, lost_references
from replisync.plans.selections import replicate_selection, replicate_with_history
from replisync.session import work_dir
from replisync.sinks.replica_store import ReplicaStore
from tests.conftest import rows_of

SCHEMA = "id int, v string, n double"
DAYS = [datetime(2024, 1, day) for day in range(1, 8)]


@pytest.fixture
def store(spark):
    return ReplicaStore(spark, work_dir(spark, "t-selections"))


def test_every_earlier_state_can_be_read(spark, store):
    a, b, c = (1, "a", 0.0), (None, None, None), (1, "A", None)
    states = [[a, a, b], [a, b], [b, c], [], [a, c, c], [a, c]]
    for at, rows in zip(DAYS, states, strict=False):
        replicate_with_history(store, "delta", "things", spark.createDataFrame(rows, SCHEMA), at)
    history = store.read("delta", "things")
    d = DAYS
    want = Counter([(*a, d[0], d[2]), (*b, d[0], d[3]), (*c, d[2], d[3]), (*a, d[4], None), (*c, d[4], None)])
    assert rows_of(history) == want
    for at, rows in zip(DAYS, states, strict=False):
        assert rows_of(as_of(history, at)) == Counter(set(rows))
    assert as_of(history, datetime(2023, 1, 1)).count() == 0


def test_a_repeated_run_takes_the_place_of_the_first(spark, store):
    first, second, third = (spark.createDataFrame([(i, "x", -0.0)], SCHEMA) for i in range(3))
    for source, at in ((first, DAYS[0]), (second, DAYS[1]), (third, DAYS[1]), (third, DAYS[1]), (third, DAYS[2])):
        replicate_with_history(store, "delta", "things", source, at)
    assert rows_of(store.read("delta", "things")) == Counter([(0, "x", 0.0, DAYS[0], DAYS[1]), (2, "x", 0.0, DAYS[1], None)])
    with pytest.raises(ValueError, match="before the last"):
        replicate_with_history(store, "delta", "things", first, DAYS[0])
    with pytest.raises(Exception, match="broken"):  # a run that fails midway
        replicate_with_history(store, "delta", "things", third.withColumn("v", F.raise_error(F.lit("broken")).cast("string")), DAYS[3])
    assert store.read("delta", "things").count() == 2


def test_sources_that_no_history_fits(spark):
    source = spark.createDataFrame([(1, "x", 1.0)], SCHEMA)
    history = with_run(None, source, DAYS[0])
    for other in (source.drop("v"), source.withColumn("id", F.col("id").cast("long")), source.withColumn("Valid_To", F.lit(1))):
        with pytest.raises(ValueError, match="column"):
            with_run(history, other, DAYS[1])


REFERENCES = [Reference("sale", "shop", "shop", "id"), Reference("sale", "item", "item", "id"), Reference("item", "maker", "maker", "id"),
              Reference("shop", "owner", "maker", "id")]


def test_a_selection_keeps_what_its_rows_name(spark, store):
    tables = {
        "shop": spark.createDataFrame([(1, 10), (2, 11), (None, 12)], "id int, owner int"),
        "sale": spark.createDataFrame([(1, 5), (1, 5), (1, None), (1, 99), (2, 6), (None, 7)], "shop int, item int"),
        "item": spark.createDataFrame([(5, 13), (5, 13), (6, 14), (7, 10), (None, 10)], "id int, maker int"),
        "maker": spark.createDataFrame([(i,) for i in range(10, 16)], "id int"),
        "note": spark.createDataFrame([(1,)], "id int"),
    }
    report = replicate_selection(store, "delta", tables, REFERENCES, "shop", tables["shop"].where("id = 1 or id is null"), ["sale"])
    assert rows_of(report) == Counter([("shop", 3, 2), ("sale", 6, 4), ("item", 5, 2), ("maker", 6, 3), ("note", 1, 0)])
    assert rows_of(store.read("delta", "maker")) == Counter([(10,), (12,), (13,)])
    nothing = replicate_selection(store, "delta", tables, REFERENCES, "shop", tables["shop"].where("false"), ["sale"])
    assert {r.name: r.rows for r in nothing.collect()} == dict.fromkeys(tables, 0)

    taken = {**tables, "maker": tables["maker"].where("id <> 14")}
    assert rows_of(lost_references(tables, taken, REFERENCES)) == Counter([("item", "maker", 1)])
    with pytest.raises(ValueError, match="circle"):
        replicate_selection(store, "delta", tables, [*REFERENCES, Reference("maker", "id", "item", "id")], "shop", tables["shop"], ["sale"])
