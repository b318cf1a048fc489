"""File-system metadata calls (existence, listing) through Hadoop's FileSystem.

Spark's ``binaryFile`` listing hides ``_SUCCESS`` markers, which decide whether
a replica version is finished, so the few metadata calls that need them go to
the Hadoop FileSystem the session is configured with.  Only directory
metadata passes through the driver, never table data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    size: int
    modified_ms: int = 0


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(Entry(str(sp.toString()), str(sp.getName()), bool(st.isDirectory()), int(st.getLen()),
                         int(st.getModificationTime())))
    return out


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (``file:/...``), as Spark's listings report it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def data_files(spark: SparkSession, path: str) -> list[Entry]:
    """Data files directly inside ``path``: no directories, no ``_`` or ``.`` names."""
    return [e for e in list_dir(spark, path)
            if not e.is_dir and not e.name.startswith(("_", "."))]


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (replacing an earlier one at the same path)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small marker file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move one file to ``dst``, creating the parent folder."""
    fs, s = _fs(spark, src)
    d = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or a folder with all it holds.  Callers pass only what they made themselves in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.delete(p, True):
        raise OSError(f"could not delete {path}")


def set_modified(spark: SparkSession, path: str, modified_ms: int) -> None:
    """Set a file's modification time (file streams take files oldest first)."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(modified_ms), -1)
