"""Key jobs: surrogate keys and candidate-key checks on the complaint tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replisync.operators import keys
from replisync.session import read_table


def add_dense_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based position of every complaint by ``opened``, then ``id``."""
    df = read_table(spark, data_dir, "complaints")
    return keys.add_dense_key(df, ["opened", "id"], "row_key", keep=["id"])


ADD_DENSE_KEY_SQL = "SELECT id, row_number() OVER (ORDER BY opened, id) - 1 AS row_key FROM complaints"


def add_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """claims_db treated as keyless, with a unique surrogate key appended."""
    df = read_table(spark, data_dir, "claims_db").drop("id")
    return keys.add_unique_key(df, "surrogate_key")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """File numbers held by two or more complaints, as stored."""
    return keys.duplicate_keys(read_table(spark, data_dir, "complaints"), ["file_no"])


DUPLICATE_KEYS_SQL = """
SELECT file_no, count(*) AS n FROM complaints WHERE file_no IS NOT NULL GROUP BY file_no HAVING count(*) > 1
"""


def find_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that could be the merge key of tables without a usable one, written as definitions write them.

    One row per table and smallest key; NULL for a table without any.
    """
    generated = {"complaints": "id", "claims_db": None, "orders": "o_orderkey", "lineitem": None, "part": "p_partkey"}
    found = []
    for name, key in generated.items():
        table = read_table(spark, data_dir, name)
        sets = keys.smallest_keys(table.drop(key) if key else table)
        found += [(name, ",".join(columns)) for columns in sets] or [(name, None)]
    return spark.createDataFrame(found, "name string, primary_key string")
