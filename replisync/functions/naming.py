"""How the replication job names datasets and finds their definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request kinds and the replica folder each one is stored under.
SOURCE_KINDS = ("dbfs_delta", "sql_server", "csv")
REPLICA_DIRS = {"dbfs_delta": "delta", "sql_server": "sql_server", "csv": "csv_files"}


def dataset_name(file_name: Column) -> Column:
    """Dataset name of a landing file.

    The last four characters (the extension) are dropped, then the first
    character is upper-cased and the rest lower-cased: ``my_DATA.csv`` gives
    ``My_data``.  This is not ``initcap``, which capitalises every word.
    """
    stem = F.substring(file_name, F.lit(1), F.length(file_name) - 4)
    return F.concat(F.upper(F.substring(stem, F.lit(1), F.lit(1))),
                    F.lower(F.substring(stem, F.lit(2), F.greatest(F.length(stem), F.lit(1)))))


def definition_name(source_type: Column, name: Column) -> Column:
    """Name of the definition a request item uses.

    Database tables are schema-qualified (``dbo.claims_db``); their definition
    is named after the text behind the last dot.
    """
    return F.when(source_type == "sql_server", F.substring_index(name, ".", -1)).otherwise(name)


def definition_file(source_type: Column, name: Column) -> Column:
    return F.concat(definition_name(source_type, name), F.lit(".json"))


def replica_dir(source_type: Column) -> Column:
    expr = F.lit(None).cast("string")
    for kind, folder in REPLICA_DIRS.items():
        expr = F.when(source_type == kind, F.lit(folder)).otherwise(expr)
    return expr
