"""Small helpers over the Hadoop file system of the session (works for local
paths, HDFS and object stores alike)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Total length of the files below ``path``."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def content_key(spark: SparkSession, path: str) -> str:
    """A short key identifying the files below ``path`` by name, length and
    modification time (file metadata only); it changes when any file does."""
    import hashlib

    fs, p = _fs_path(spark, path)
    entries = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:20]


def publish(spark: SparkSession, tmp: str, final: str) -> bool:
    """Move a finished folder into place with one rename (atomic on HDFS and
    local file systems).  When another writer published ``final`` first, the
    temporary folder (made by this run) is removed and False is returned."""
    fs, src = _fs_path(spark, tmp)
    _, dst = _fs_path(spark, final)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst) or not fs.rename(src, dst):
        fs.delete(src, True)
        return False
    return True


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a temporary folder this run created (never a caller's path)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
