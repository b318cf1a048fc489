"""Upsert semantics: matched rows take source values, NULL keys never match,
repeated matching source keys are refused."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replisync.operators import merge
from replisync.operators.align import SchemaMismatchError
from replisync.operators.merge import (MergeConflictError, merge_action_counts, merge_conflicts,
                                       merge_upsert)
from tests.conftest import rows_of

SCHEMA = "id int, v string"


def test_edge_cases(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (None, "tn")], SCHEMA)
    source = spark.createDataFrame([(2, "B"), (3, None), (4, "D"), (4, "D2"), (None, "sn")], SCHEMA)
    merged = merge_upsert(target, source, ["id"])
    assert rows_of(merged) == Counter([(1, "a"), (2, "B"), (2, "B"), (3, None), (4, "D"), (4, "D2"),
                                       (None, "sn"), (None, "tn")])
    stored = spark.createDataFrame(merged.collect(), SCHEMA)
    with pytest.raises(MergeConflictError):
        merge_upsert(stored, source, ["id"])
    assert rows_of(merge_conflicts(stored, source, ["id"])) == Counter([(4, 2, 2)])


def test_empty_sides(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows = spark.createDataFrame([(1, "a"), (None, "n")], SCHEMA)
    assert rows_of(merge_upsert(empty, rows, ["id"])) == rows_of(rows)
    assert rows_of(merge_upsert(rows, empty, ["id"])) == rows_of(rows)
    assert merge_upsert(empty, empty, ["id"]).count() == 0


def test_reordered_extra_and_missing_columns(spark):
    target = spark.createDataFrame([(1, "a", 10)], "id int, v string, w bigint")
    source = spark.createDataFrame([(7, "B", 1, "x")], "w int, v string, id bigint, extra string")
    out = merge_upsert(target, source, ["id"])
    assert out.columns == ["id", "v", "w"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "string", "bigint"]
    assert rows_of(out) == Counter([(1, "B", 7)])
    with pytest.raises(SchemaMismatchError):
        merge_upsert(target, source.drop("w"), ["id"])


def test_composite_key(spark):
    schema = "a int, b string, v string"
    target = spark.createDataFrame([(1, "x", "t1"), (1, "y", "t2"), (None, "x", "t3")], schema)
    source = spark.createDataFrame([(1, "x", "s1"), (2, "x", "s2"), (None, "x", "s3")], schema)
    out = merge_upsert(target, source, ["a", "b"])
    assert rows_of(out) == Counter([(1, "x", "s1"), (1, "y", "t2"), (None, "x", "t3"), (2, "x", "s2"),
                                    (None, "x", "s3")])


def test_action_counts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (None, "m")], SCHEMA)
    row = merge_action_counts(target, source, ["id"]).first().asDict()
    assert row == {"inserted": 2, "updated_changed": 1, "updated_same": 1, "kept": 1,
                   "null_key_target": 1, "null_key_source": 1}


def model_merge(target, source):
    """Plain-Python upsert for unique non-null source keys."""
    src = {k: v for k, v in source}
    out = [(k, v) for k, v in target if k is None or k not in src]
    matched = Counter(k for k, _ in target if k is not None)
    for k, v in source:
        out.extend([(k, v)] * max(1, matched.get(k, 0)))
    return Counter(out)


keys = st.one_of(st.none(), st.integers(0, 6))
vals = st.one_of(st.none(), st.sampled_from(["a", "b", "", " a"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, vals), max_size=8),
       st.dictionaries(st.integers(0, 6), vals, max_size=6))
def test_matches_model_and_is_idempotent(spark, target, source_map):
    source = list(source_map.items())
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    once = merge_upsert(t, s, ["id"])
    assert rows_of(once) == model_merge(target, source)
    if len({k for k, _ in target if k is not None}) == len([k for k, _ in target if k is not None]):
        again = merge_upsert(spark.createDataFrame(once.collect(), SCHEMA), s, ["id"])
        assert rows_of(again) == rows_of(once)


@pytest.mark.parametrize("key_type", ["bigint", "string", "double", "string collate UTF8_LCASE"])
def test_many_kept_keys(spark, monkeypatch, key_type):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", 40)
    target = spark.range(1000).selectExpr(f"cast(id % 900 as {key_type}) as id", "'old' as v").unionByName(
        spark.createDataFrame([(None, "old")], "id string, v string").selectExpr(f"cast(id as {key_type}) as id", "v"))
    source = spark.range(700, 950).selectExpr(f"cast(id as {key_type}) as id", "'new' as v")
    merged = Counter((r.v, None if r.id is None else int(float(r.id))) for r in merge_upsert(target, source, ["id"]).collect())
    assert merged == Counter([("old", i % 900) for i in range(1000) if i % 900 < 700] + [("old", None)] + [("new", i) for i in range(700, 950)])


def test_most_kept_rows_need_no_join(spark, monkeypatch):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", 150)
    target, source = spark.range(1000), spark.range(750, 1000)
    sure, unsure = merge.split_by_match(target, merge.key_copies(target, source, ["id"]), ["id"])
    kept = {r.id for r in sure.collect()}
    assert len(kept) > 700 and max(kept) < 750
    assert unsure.count() < 100 and kept | {r.id for r in unsure.collect()} >= set(range(750))


def test_unconvertible_value_fails(spark):
    from replisync.operators.align import align_to_schema
    target = spark.createDataFrame([(1, 2.5)], "id int, x double")
    good = spark.createDataFrame([("1", "3.25"), ("2", None)], "id string, x string")
    assert rows_of(align_to_schema(good, target.schema)) == Counter([(1, 3.25), (2, None)])
    bad = spark.createDataFrame([("1", "three")], "id string, x string")
    with pytest.raises(Exception, match="cannot convert column x"):
        align_to_schema(bad, target.schema).collect()
    zeros = spark.createDataFrame([("01", "1")], "id string, x string")
    with pytest.raises(Exception, match="cannot convert column id"):
        align_to_schema(zeros, target.schema).collect()


def test_merge_with_deletes(spark):
    from replisync.operators.merge import merge_with_deletes
    target = spark.createDataFrame([(1, "same"), (2, "old"), (3, "gone"), (None, "lost")], SCHEMA)
    source = spark.createDataFrame([(1, "same"), (2, "new"), (4, "added"), (None, "n")], SCHEMA)
    assert rows_of(merge_with_deletes(target, source, ["id"])) == rows_of(source)


def test_awkward_column_names(spark):
    from replisync.operators.diff import deleted_source_keys, diff_rows, snapshot_change_set, validate_pair
    schema = "`File No.` string, `a.b` string"
    t = spark.createDataFrame([("1", "a"), ("2", "b"), (None, "n")], schema)
    s = spark.createDataFrame([("2", "B"), ("3", "c")], schema)
    assert rows_of(merge_upsert(t, s, ["File No."])) == Counter([("1", "a"), ("2", "B"), ("3", "c"), (None, "n")])
    assert rows_of(deleted_source_keys(s, t, ["File No."])) == Counter([("1", "a")])
    assert rows_of(diff_rows(s, t)) == Counter([("2", "B"), ("3", "c")])
    assert sorted(r["change"] for r in snapshot_change_set(t, s, ["File No."]).collect()) == ["delete", "insert", "update"]
    assert validate_pair("x", t, t).first().passed
