"""Full load or merge per item, in order, with failures as report rows."""

from __future__ import annotations

import pytest

from replisync.operators.diff import validate_replicas
from replisync.plans.replication import  report
from replisync.session import work_dir
from replisync.sources import paths

SCHEMA = "id int, v string"


def test_definitions_from_json_files(spark):
    from replisync.plans.requests import json_definitions
    folder = work_dir(spark, "t-defs")
    paths.touch(spark, f"{folder}/things.json", '{\n "table_name": "things",\n "primary_key": "id"\n}')
    assert [tuple(r) for r in json_definitions(spark, folder).collect()] == [("things.json", "things", "id")]


def test_failure_messages_mask_credentials():
    from replisync.plans.replication import failure_message
    # a made-up connection error carrying made-up credentials
    err = RuntimeError("Login failed: jdbc:sqlserver://db.example.test;user=u;password=hunter2;x=1\nstack")
    assert failure_message(err) == "Login failed: jdbc:sqlserver://db.example.test;user=u;password=***;x=1\nstack"
