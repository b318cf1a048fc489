"""Analytics over a storage listing of the lake.

The lake has three areas: the warehouse of source tables
(``<warehouse>/<table>/...``), the landing folder of CSV uploads, and the
replicas (``<replica>/<kind>/<name>/v<N>/``).  Every function takes a listing
DataFrame (``path, name, size, modified_at``; directories end in ``/``) and is
a plain aggregation over it, so a listing of billions of small files is
handled like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replisync.functions.naming import dataset_name

WAREHOUSE = "/lake/warehouse/"
LANDING = "/lake/landing/"
REPLICA = "/lake/replica/"


def _root(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def _is_file() -> Column:
    return ~F.col("path").endswith("/")


def _under(root: str) -> Column:
    return F.col("path").startswith(root)


def _relative(root: str) -> Column:
    return F.substring(F.col("path"), F.lit(len(root) + 1), F.lit(1 << 30))


def _hidden(c: Column) -> Column:
    return c.startswith("_") | c.startswith(".")


def warehouse_data_files(listing: DataFrame, root: str = WAREHOUSE) -> DataFrame:
    """Data files of warehouse tables: files below ``<root>/<t>/`` at any depth
    with no path component (after the root) starting with ``_`` or ``.``."""
    root = _root(root)
    parts = F.split(_relative(root), "/")
    return (listing.filter(_under(root) & _is_file())
            .withColumn("__parts", parts)
            .filter((F.size("__parts") >= 2) & ~F.exists("__parts", _hidden))
            .select(F.col("__parts")[0].alias("table"), "path", "size"))


def discover_tables(listing: DataFrame, root: str = WAREHOUSE) -> DataFrame:
    """Warehouse tables holding at least one data file, with file count and bytes."""
    root = _root(root)
    return (warehouse_data_files(listing, root).groupBy("table")
            .agg(F.count(F.lit(1)).cast("bigint").alias("num_files"),
                 F.sum("size").cast("bigint").alias("size_bytes"))
            .select(F.col("table").alias("name"), F.concat(F.lit(root), "table", F.lit("/")).alias("path"),
                    "num_files", "size_bytes"))


def landing_candidates(listing: DataFrame, root: str = LANDING) -> DataFrame:
    """Landing files the replication job picks up: directly in the landing
    folder, not empty, not hidden; with the dataset name it gives them."""
    root = _root(root)
    rel = _relative(root)
    return (listing.filter(_under(root) & _is_file() & (F.col("size") > 0))
            .withColumn("__file", rel)
            .filter(~F.col("__file").contains("/") & ~_hidden(F.col("__file")))
            .select(dataset_name(F.col("__file")).alias("name"), "path", F.col("size").alias("size_bytes")))


def joined_parts(listing: DataFrame, root: str = LANDING) -> DataFrame:
    """``path`` and ``size`` of a listing in which a landing folder ``<name>.csv`` is one file.

    Large uploads arrive as such a folder of headed part files, which are read in parallel.
    """
    parts = F.split(_relative(_root(root)), "/")
    part = _under(_root(root)) & (F.size(parts) == 2) & F.lower(parts[0]).endswith(".csv") & ~_hidden(F.element_at(parts, -1))
    whole = F.when(part, F.concat(F.lit(_root(root)), parts[0])).otherwise(F.col("path"))
    return listing.groupBy(whole.alias("path")).agg(F.sum("size").alias("size"))


def discover_csv_files(listing: DataFrame, root: str = LANDING) -> DataFrame:
    """Landing CSV datasets; ``ambiguous`` when another candidate gets the same name.

    Ambiguity is computed from per-name counts (an aggregation that combines
    map-side) joined back, rather than a window, so a crowded name never lands
    in one task.
    """
    cand = landing_candidates(listing, root)
    counts = cand.groupBy("name").agg(F.count(F.lit(1)).alias("__n"))
    return (cand.join(counts, "name")
            .select("name", "path", "size_bytes", (F.col("__n") > 1).alias("ambiguous")))


def landing_name_collisions(listing: DataFrame, root: str = LANDING) -> DataFrame:
    """Dataset names given to two or more landing files, with their sorted paths."""
    return (landing_candidates(listing, root).groupBy("name")
            .agg(F.array_sort(F.collect_list("path")).alias("paths"),
                 F.count(F.lit(1)).cast("bigint").alias("n"))
            .filter(F.col("n") >= 2))


def storage_usage_by_area(listing: DataFrame) -> DataFrame:
    """Files, bytes, empty and hidden files per lake area and top-level folder.

    ``area`` is the path's second component; ``top`` the third when the file
    lies in a folder below the area, else the empty string.
    """
    parts = F.split("path", "/")
    files = listing.filter(_is_file()).withColumn("__p", parts)
    top = F.when(F.size("__p") > 4, F.col("__p")[3]).otherwise(F.lit(""))
    return (files.select(F.col("__p")[2].alias("area"), top.alias("top"), "size", "name")
            .groupBy("area", "top")
            .agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
                 F.count_if(F.col("size") == 0).cast("bigint").alias("empty_files"),
                 F.count_if(_hidden(F.col("name"))).cast("bigint").alias("hidden_files")))


def compaction_candidates(listing: DataFrame, root: str = WAREHOUSE, small_file: int = 8388608,
                          target_size: int = 134217728) -> DataFrame:
    """Warehouse tables with at least two data files, more than half of them
    small, and the file count a compaction to ``target_size`` would write."""
    agg = (warehouse_data_files(listing, root).groupBy("table")
           .agg(F.count(F.lit(1)).cast("bigint").alias("num_files"),
                F.count_if(F.col("size") < small_file).cast("bigint").alias("small_files"),
                F.sum("size").cast("bigint").alias("size_bytes")))
    return (agg.filter((F.col("num_files") >= 2) & (F.col("small_files") * 2 > F.col("num_files")))
            .select(F.col("table").alias("name"), "num_files", "small_files", "size_bytes",
                    F.greatest(F.lit(1), F.ceil(F.col("size_bytes") / F.lit(target_size)))
                    .cast("bigint").alias("target_files")))


def replica_entries(listing: DataFrame, root: str = REPLICA) -> DataFrame:
    """Listing entries inside replica version folders ``<root>/<kind>/<name>/v<N>/``,
    with ``kind``, ``name``, ``version``, the version folder and the path
    ``rest`` inside it (empty for the folder itself)."""
    root = _root(root)
    rel = _relative(root)
    pat = r"^([^/]+)/([^/]+)/(v([0-9]+))/(.*)$"
    e = (listing.filter(_under(root)).withColumn("__rel", rel)
         .filter(F.col("__rel").rlike(pat))
         .select("path", "size", "name", "modified_at",
                 F.regexp_extract("__rel", pat, 1).alias("kind"),
                 F.regexp_extract("__rel", pat, 2).alias("replica"),
                 F.regexp_extract("__rel", pat, 3).alias("__folder"),
                 F.regexp_extract("__rel", pat, 4).cast("int").alias("version"),
                 F.regexp_extract("__rel", pat, 5).alias("rest")))
    return (e.filter(F.col("version") > 0)
            .withColumn("version_path", F.concat(F.lit(root), "kind", F.lit("/"), "replica", F.lit("/"),
                                                 "__folder", F.lit("/")))
            .drop("__folder"))


def replica_versions(listing: DataFrame, root: str = REPLICA) -> DataFrame:
    """Every replica version with ``finished`` (its ``_SUCCESS`` is listed),
    ``current`` (highest finished version of its replica), and the data files
    directly inside it."""
    e = replica_entries(listing, root)
    direct_data = ((F.col("rest") != "") & ~F.col("rest").contains("/") & ~_hidden(F.col("rest")))
    v = (e.groupBy("kind", "replica", "version", "version_path")
         .agg(F.bool_or(F.col("rest") == "_SUCCESS").alias("finished"),
              F.count_if(direct_data).cast("bigint").alias("num_files"),
              F.coalesce(F.sum(F.when(direct_data, F.col("size"))), F.lit(0)).cast("bigint").alias("size_bytes"),
              F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
              F.max("modified_at").alias("written_at")))
    latest = (v.filter("finished").groupBy("kind", "replica")
              .agg(F.max("version").alias("__current")))
    return (v.join(latest, ["kind", "replica"], "left")
            .withColumn("current", F.coalesce(F.col("version") == F.col("__current"), F.lit(False)))
            .withColumnRenamed("replica", "name"))


def table_detail(listing: DataFrame, root: str = REPLICA, fmt: str = "parquet") -> DataFrame:
    """Physical details of each replica's current version."""
    return (replica_versions(listing, root).filter("current")
            .select("kind", "name", F.lit(fmt).alias("format"), F.col("version_path").alias("location"),
                    "num_files", "size_bytes"))


def stale_replica_versions(listing: DataFrame, root: str = REPLICA) -> DataFrame:
    """Versions that can be expired because their replica has a newer finished
    version, with the bytes removing them reclaims."""
    return (replica_versions(listing, root)
            .filter(F.col("__current").isNotNull() & (F.col("version") < F.col("__current")))
            .select(F.col("version_path").alias("path"), "kind", "name", "version",
                    F.col("total_bytes").alias("reclaim_bytes")))


def orphan_replica_files(listing: DataFrame, root: str = REPLICA) -> DataFrame:
    """Data files in replica versions that never finished, and whether a newer
    finished version has superseded them (then they are safe to delete)."""
    e = replica_entries(listing, root)
    versions = replica_versions(listing, root).select(
        "kind", F.col("name").alias("replica"), "version", "finished", "__current")
    files = e.filter((F.col("rest") != "") & ~F.col("path").endswith("/") & ~_hidden(F.col("name")))
    return (files.join(versions, ["kind", "replica", "version"])
            .filter(~F.col("finished"))
            .select("path", "size",
                    F.coalesce(F.col("__current") > F.col("version"), F.lit(False)).alias("newer_finished")))
