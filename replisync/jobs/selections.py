"""Replicas beyond plain copies: complaints with their history, and one region's sales with all they refer to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replisync.jobs.columns import COMPLAINT_COLUMNS, listed
from replisync.operators.subset import Reference, naming
from replisync.plans import selections
from replisync.session import read_table, work_dir
from replisync.sinks.replica_store import ReplicaStore

SALES_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]
SALES_REFERENCES = [
    Reference("customer", "c_nationkey", "nation", "n_nationkey"),
    Reference("supplier", "s_nationkey", "nation", "n_nationkey"),
    Reference("nation", "n_regionkey", "region", "r_regionkey"),
    Reference("orders", "o_custkey", "customer", "c_custkey"),
    Reference("lineitem", "l_orderkey", "orders", "o_orderkey"),
    Reference("lineitem", "l_partkey", "part", "p_partkey"),
    Reference("lineitem", "l_suppkey", "supplier", "s_suppkey"),
]


def replicate_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three monthly runs: the older copy of complaints, complaints, and the older copy again, as after a restored backup."""
    store = ReplicaStore(spark, work_dir(spark, "history"))
    for month, table in enumerate(["replica_complaints", "complaints", "replica_complaints"], 1):
        selections.replicate_with_history(store, "delta", "complaints", read_table(spark, data_dir, table), datetime(2025, month, 1))
    return store.read("delta", "complaints")


REPLICATE_WITH_HISTORY_SQL = f"""
WITH a AS (SELECT {listed(COMPLAINT_COLUMNS)} FROM replica_complaints), b AS (SELECT {listed(COMPLAINT_COLUMNS)} FROM complaints)
SELECT *, TIMESTAMP '2025-01-01' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL
SELECT *, TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT g.*, t.valid_from, t.valid_to FROM (SELECT * FROM a EXCEPT SELECT * FROM b) g,
  (VALUES (TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01'), (TIMESTAMP '2025-03-01', NULL)) t(valid_from, valid_to)
"""


def replicate_related_subset(spark: SparkSession, data_dir: str, region: str = "EUROPE") -> DataFrame:
    """One region's customers with their orders and lines, and every part, supplier, nation and region these name."""
    tables = {name: read_table(spark, data_dir, name) for name in SALES_TABLES}
    nations = naming(tables["nation"], "n_regionkey", tables["region"].where(F.col("r_name") == region), "r_regionkey")
    customers = naming(tables["customer"], "c_nationkey", nations, "n_nationkey")
    store = ReplicaStore(spark, work_dir(spark, "selection"))
    return selections.replicate_selection(store, "delta", tables, SALES_REFERENCES, "customer", customers, ["orders", "lineitem"])


REPLICATE_RELATED_SUBSET_SQL = """
WITH c AS (SELECT * FROM customer WHERE c_nationkey IN (
  SELECT n_nationkey FROM nation WHERE n_regionkey IN (SELECT r_regionkey FROM region WHERE r_name = 'EUROPE'))),
o AS (SELECT * FROM orders WHERE o_custkey IN (SELECT c_custkey FROM c)),
l AS (SELECT * FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM o)),
p AS (SELECT * FROM part WHERE p_partkey IN (SELECT l_partkey FROM l)),
s AS (SELECT * FROM supplier WHERE s_suppkey IN (SELECT l_suppkey FROM l)),
n AS (SELECT * FROM nation WHERE n_nationkey IN (SELECT c_nationkey FROM c UNION ALL SELECT s_nationkey FROM s)),
r AS (SELECT * FROM region WHERE r_regionkey IN (SELECT n_regionkey FROM n))
""" + "UNION ALL\n".join(f"SELECT '{t}' AS name, (SELECT count(*) FROM {t}) AS source_rows, (SELECT count(*) FROM {t[0]}) AS rows\n" for t in SALES_TABLES)
