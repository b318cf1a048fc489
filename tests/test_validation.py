"""One-pass validation: counts and the multiset difference in both directions."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replisync.operators.diff import (diff_rows, multiset_report, run_summary, signed_counts,
                                      surplus_rows, validate_pair, validate_replicas)
from tests.conftest import rows_of

CASES = [
    ("equal", ["a", None], [None, "a"], 0, 0, True, True),
    ("lost row", ["a", "b"], ["a"], 1, 0, False, False),
    ("extra row", ["a"], ["a", "b"], 0, 1, False, True),
    ("changed value", ["a", "b"], ["a", "c"], 1, 1, True, False),
    ("multiplicity", ["a", "a", "b"], ["a", "b", "b"], 1, 1, True, False),
    ("both empty", [], [], 0, 0, True, True),
]


@pytest.mark.parametrize("name,src,rep,missing,extra,count_ok,scan_ok", CASES)
def test_cases(spark, name, src, rep, missing, extra, count_ok, scan_ok):
    s = spark.createDataFrame([(v,) for v in src], "v string")
    r = spark.createDataFrame([(v,) for v in rep], "v string")
    row = validate_pair(name, s, r).first()
    assert (row.missing_rows, row.extra_rows, row.count_ok, row.scan_ok) == (missing, extra, count_ok, scan_ok)
    assert row.passed == (count_ok and scan_ok)
    assert diff_rows(s, r).count() == missing


def test_columns_matched_by_name_and_text_exact(spark):
    s = spark.createDataFrame([(1, "a"), (2, "B ")], "k int, v string")
    r = spark.createDataFrame([("a", 1), ("b ", 2)], "v string, k bigint")
    row = multiset_report(s, r).first()
    assert (row.missing_rows, row.extra_rows) == (1, 1)
    assert rows_of(surplus_rows(s, r)) == Counter([(2, "B ", "left", 1), (2, "b ", "right", 1)])


def test_nan_and_signed_zero_compare_equal(spark):
    s = spark.createDataFrame([(float("nan"),), (0.0,)], "x double")
    r = spark.createDataFrame([(float("nan"),), (-0.0,)], "x double")
    assert multiset_report(s, r).first().missing_rows == 0


def test_counts_tell_rows_apart_that_differ_in_where_null_is(spark):
    schema = "a string, b string, c array<string>"
    s = spark.createDataFrame([("x", None, None), (None, None, ["x", None])], schema)
    r = spark.createDataFrame([(None, "x", None), (None, None, [None, "x"])], schema)
    assert multiset_report(s, r).first()[2:] == (2, 2)
    assert multiset_report(s, s).first()[2:] == (0, 0)


def test_maps_are_compared_by_entries(spark):
    s = spark.createDataFrame([({"a": 1, "b": 2},)], "m map<string,int>")
    r = spark.createDataFrame([({"b": 2, "a": 1},)], "m map<string,int>")
    assert signed_counts(s, r).count() == 1
    assert diff_rows(s, r).count() == 0


def test_summary(spark):
    empty = validate_replicas(spark, [])
    row = run_summary(empty).first()
    assert (row.tables, row.failed, row.success) == (0, 0, True)
    assert row.subject == "Data Replication Success Notification"
    a = spark.createDataFrame([("a",)], "v string")
    b = spark.createDataFrame([("b",)], "v string")
    report = validate_replicas(spark, [("same", a, a), ("different", a, b)])
    row = run_summary(report).first()
    assert (row.tables, row.failed, row.success, row.body) == (2, 1, False, ":(")


def test_expand_counts_spreads_large_counts(spark):
    from replisync.operators.diff import expand_counts
    df = spark.createDataFrame([("a", 25), ("b", 1), (None, 3)], "v string, n bigint")
    out = expand_counts(df, "n", chunk_rows=10)
    assert out.columns == ["v"]
    assert rows_of(out) == Counter({("a",): 25, ("b",): 1, (None,): 3})


values = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "A", ""]))),
                  max_size=7)


@settings(max_examples=20, deadline=None)
@given(values, values)
def test_passes_exactly_when_multisets_are_equal(spark, left, right):
    schema = "k int, v string"
    row = validate_pair("t", spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).first()
    a, b = Counter(left), Counter(right)
    assert row.passed == (a == b)
    assert (row.missing_rows, row.extra_rows) == (sum((a - b).values()), sum((b - a).values()))
    assert (row.source_rows, row.target_rows) == (len(left), len(right))
