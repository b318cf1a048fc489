"""CSV files as they arrive: damaged rows set aside, and a landing area loaded file by file."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import types as T

from replisync.operators.align import SchemaMismatchError
from replisync.plans.landing import landed_rows, load_landing_files
from replisync.plans.replication import Replicator, Sources
from replisync.session import work_dir
from replisync.sinks.replica_store import ReplicaStore, versions
from replisync.sources import paths
from tests.conftest import rows_of

# made up for the test: every kind of damage beside odd but sound rows
DAMAGED_FILE = '''v,id,n,at
"two
lines, ""quoted""",1,1.5,2020-01-01T10:00:00.123456
"",2,,
,3,n/a,2020-01-01T10:00:00
short,4
long,5,1,2020-01-01T10:00:00,more
"a
b",six,x,yesterday
 kept ,7,-0.5,
'''


def test_damaged_rows_are_set_aside(spark):
    root = work_dir(spark, "t-damaged")
    paths.touch(spark, f"{root}/landing/things.csv", DAMAGED_FILE)
    store = ReplicaStore(spark, f"{root}/replica")
    before = [(3, "old", 3.0, None), (2, "old", 2.0, None), (2, "old", 2.0, None), (None, "lost", None, None)]
    store.write(spark.createDataFrame(before, "id bigint, v string, n double, at timestamp_ntz"), "csv_files", "Things")
    job = Replicator(spark, Sources(landing=f"{root}/landing"), store, {"Things.json": ["id"]}, set_aside=True)
    for _ in range(2):
        done = job.replicate("csv", "Things")
        assert (done.action, done.rows_written, done.message) == ("merge", 6, "4 damaged rows set aside")
        got = {(r.id, r.v, r.n, r.at and r.at.isoformat()): r for r in store.read("csv_files", "Things").collect()}
        assert set(got) == {(1, 'two\nlines, "quoted"', 1.5, "2020-01-01T10:00:00.123456"), (2, "", None, None), (3, "old", 3.0, None),
                            (None, "lost", None, None), (7, " kept ", -0.5, None)}
        assert rows_of(store.read("quarantine", "Things")) == Counter([
            (",3,n/a,2020-01-01T10:00:00", "n is no double"), ("short,4", "not 4 fields"), ("long,5,1,2020-01-01T10:00:00,more", "not 4 fields"),
            ('"a\nb",six,x,yesterday', "id is no bigint, n is no double, at is no timestamp_ntz")])


def test_first_load_sets_uneven_rows_aside(spark):
    root = work_dir(spark, "t-damaged-first")
    paths.touch(spark, f"{root}/landing/things.csv", "id,n\n1,2\n2\n3,n/a\n")
    store = ReplicaStore(spark, f"{root}/replica")
    done = Replicator(spark, Sources(landing=f"{root}/landing"), store, {}, set_aside=True).replicate("csv", "Things")
    assert (done.action, done.message) == ("full_load", "1 damaged rows set aside")
    assert rows_of(store.read("csv_files", "Things")) == Counter([(1, "2"), (3, "n/a")])


SCHEMA = T.StructType().add("FileNo", T.StringType()).add("n", T.DoubleType())


def test_each_landing_file_is_loaded_once(spark):
    root = work_dir(spark, "t-landing")
    landing, table = f"{root}/landing", f"{root}/table"

    def load():
        return load_landing_files(spark, landing, table, SCHEMA, {"File No.": "FileNo"})

    assert rows_of(load()) == Counter()
    paths.touch(spark, f"{landing}/a.csv", "File No.,n\n007,1\n007,1\n,\n")
    paths.touch(spark, f"{landing}/b+c 1%20.csv", "n,other,File No.\n,x,\"\"\n")
    first = rows_of(load())
    assert Counter(r[:3] for r in first.elements()) == Counter({("007", 1.0, "a.csv"): 2, (None, None, "a.csv"): 1, ("", None, "b+c 1%20.csv"): 1})
    assert rows_of(load()) == first and len(versions(spark, table)) == 1
    paths.touch(spark, f"{table}/v2/part-0.parquet", "a run that stopped midway")
    paths.touch(spark, f"{landing}/c.csv", "File No.,n\n1,2\n")
    second = rows_of(load())
    assert not first - second and [r[:3] for r in second - first] == [("1", 2.0, "c.csv")]
    assert len({r[3] for r in second}) == 5 and None not in {r[3] for r in second}


def test_a_file_without_a_column_loads_nothing(spark):
    root = work_dir(spark, "t-landing-missing")
    paths.touch(spark, f"{root}/landing/a.csv", "FileNo,n\n1,2\n")
    paths.touch(spark, f"{root}/landing/b.csv", "FileNo\n1\n")
    with pytest.raises(SchemaMismatchError):
        load_landing_files(spark, f"{root}/landing", f"{root}/table", SCHEMA)
    assert rows_of(landed_rows(spark, f"{root}/table", SCHEMA)) == Counter()
