"""Replica layout: one folder per write.

A replica lives at ``<root>/<kind>/<name>/`` and every load, merge or
compaction writes a new folder ``v<N>`` beneath it with an ordinary Spark
write.  Spark's commit protocol leaves a ``_SUCCESS`` marker when the write
finished, so the current replica is the highest ``N`` holding one.  A new
write takes one more than the highest ``N`` present, finished or not, which
means a write that failed midway never hides the previous version and is
never read.  Old folders stay until :meth:`ReplicaStore.expire` or the
storage's own clean-up removes them (they are listed by
:func:`replisync.plans.storage.stale_replica_versions`).  The convention
assumes one writer per replica.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from replisync.sources import paths

_VERSION = re.compile(r"^v([0-9]+)$")


def _version_dirs(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """``(N, path)`` of every version folder, ascending, from one listing call."""
    out = []
    for e in paths.list_dir(spark, location):
        m = _VERSION.match(e.name)
        if e.is_dir and m and int(m.group(1)) > 0:
            out.append((int(m.group(1)), e.path))
    return sorted(out)


def versions(spark: SparkSession, location: str) -> list[tuple[int, bool, str]]:
    """``(N, finished, path)`` for every version folder, ascending by ``N``."""
    return [(n, paths.exists(spark, f"{p}/_SUCCESS"), p) for n, p in _version_dirs(spark, location)]


def current_version_path(spark: SparkSession, location: str) -> str | None:
    """Path of the newest finished version, or None when there is none.

    Versions are probed newest first, so finding the current one usually
    costs one listing and one marker check however many versions are kept.
    """
    for _, p in reversed(_version_dirs(spark, location)):
        if paths.exists(spark, f"{p}/_SUCCESS"):
            return p
    return None


@dataclass
class WriteResult:
    path: str
    version: int
    rows: int


def next_version_path(spark: SparkSession, location: str, version: int | None = None) -> str:
    """The folder that the next write at ``location`` takes; a ``version`` asked for must be above all that exist."""
    existing = _version_dirs(spark, location)
    last = existing[-1][0] if existing else 0
    if version is not None and version <= last:
        raise ValueError(f"version {version} of {location} is not above the last one, {last}")
    return f"{location.rstrip('/')}/v{version or last + 1}"


def write_version(df: DataFrame, location: str, fmt: str = "parquet", num_files: int | None = None,
                  version: int | None = None) -> WriteResult:
    """Write ``df`` as the next version of the replica at ``location``, or as ``version`` if that is higher.

    The row count comes from the write itself (an observed metric), so the
    data is not scanned twice.  ``num_files`` coalesces the output.
    """
    path = next_version_path(df.sparkSession, location, version)
    obs = Observation(f"rows_{hashlib.sha1(path.encode()).hexdigest()[:12]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if num_files:
        out = out.coalesce(num_files)
    out.write.format(fmt).mode("errorifexists").save(path)
    return WriteResult(path, int(path.rsplit("/v", 1)[1]), int(obs.get["rows"]))


class ReplicaStore:
    """Replicas below one root, one folder per kind: ``<root>/<kind>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._written: set[str] = set()

    def location(self, kind: str, name: str) -> str:
        if not name or "/" in name:
            raise ValueError(f"invalid replica name {name!r}")
        return f"{self.root}/{kind}/{name}"

    def current(self, kind: str, name: str) -> str | None:
        return current_version_path(self.spark, self.location(kind, name))

    def exists(self, kind: str, name: str) -> bool:
        return self.current(kind, name) is not None

    def read(self, kind: str, name: str, version: int | None = None) -> DataFrame:
        """The current version, or a given one if it is finished."""
        if version is None:
            path = self.current(kind, name)
        else:
            path = next((p for n, finished, p in versions(self.spark, self.location(kind, name)) if n == version and finished), None)
        if path is None:
            what = "replica" if version is None else f"version {version}"
            raise FileNotFoundError(f"no finished {what} for {kind}/{name}")
        return self.spark.read.format(self.fmt).load(path)

    def write(self, df: DataFrame, kind: str, name: str, num_files: int | None = None, version: int | None = None) -> WriteResult:
        """Write the next version, or ``version`` if that is higher."""
        location = self.location(kind, name)
        self._written.add(next_version_path(self.spark, location, version))
        return write_version(df, location, self.fmt, num_files, version)

    def restore(self, kind: str, name: str, version: int) -> WriteResult:
        """Make an earlier finished version current again, as a new version; all others stay.

        An absent or unfinished version raises ``FileNotFoundError`` before anything is written.
        """
        return self.write(self.read(kind, name, version), kind, name)

    def expire(self, kind: str, name: str) -> DataFrame:
        """Delete the versions, finished or not, below the current one that this store wrote itself.

        The current version and all above it stay, since a writer may be at work
        there, and so does everything while no version is finished.  Versions from
        other runs are left to the storage's own clean-up.

        Returns one row per version there was: ``version``, ``finished``,
        ``removed`` (nothing of it is left) and ``rows`` (of finished ones that stay).
        """
        location = self.location(kind, name)
        found = versions(self.spark, location)
        current = max((n for n, finished, _ in found if finished), default=0)
        for n, _, _ in found:
            own = f"{location}/v{n}"
            if n < current and own in self._written:
                paths.remove(self.spark, own)
        report = []
        for n, finished, path in found:
            removed = not paths.exists(self.spark, path)
            rows = None if removed or not finished else self.spark.read.format(self.fmt).load(path).count()
            report.append((n, finished, removed, rows))
        return self.spark.createDataFrame(report, "version int, finished boolean, removed boolean, rows bigint")
