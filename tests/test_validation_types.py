"""A replica must hold what its source holds, whatever its types."""

from __future__ import annotations

import pytest

from replisync.operators.diff import validate_pair
from replisync.operators.profile import bucket_checksum_compare


@pytest.mark.parametrize(("source", "replica"), [
    (([(1,)], "x int"), ([(1.7,)], "x double")),
    (([(None,)], "x int"), ([("abc",)], "x string")),
    (([(1, None)], "x int, y int"), ([(1, None)], "x int, w int")),
    (([(1,)], "x int"), ([(1, 2)], "x int, y int")),
    (([], "x int"), ([], "y int")),
    (([(2**60,)], "x bigint"), ([(float(2**60),)], "x double")),
])
def test_differences_fail(spark, source, replica):
    assert not validate_pair("t", spark.createDataFrame(*source), spark.createDataFrame(*replica)).first().passed


@pytest.mark.parametrize(("source", "replica"), [
    (([(1,), (None,)], "x int"), ([(None,), (1,)], "x bigint")),
    (([(7,)], "x int"), ([("7",)], "x string")),
    (([(1.5,)], "x float"), ([(1.5,)], "x double")),
])
def test_lossless_type_changes_pass(spark, source, replica):
    assert validate_pair("t", spark.createDataFrame(*source), spark.createDataFrame(*replica)).first().passed


def test_checksums_of_an_empty_source(spark):
    empty, full = spark.createDataFrame([], "id bigint, v string"), spark.createDataFrame([(1, "a")], "id bigint, v string")
    assert bucket_checksum_compare(empty, empty, "id").count() == 0
    row = bucket_checksum_compare(empty, full, "id").first()
    assert (row.source_rows, row.replica_rows, row.matches) == (0, 1, False)
