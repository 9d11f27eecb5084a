"""Small file-system operations through Hadoop's FileSystem API.

The archive store must work on whatever storage the cluster uses (HDFS,
object stores, a shared mount), so paths are listed and marker files written
through the session's Hadoop configuration rather than the local OS.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(total bytes, newest modification time, file count) of a file or folder; empty when absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return ()
    total, newest, count = 0, 0, 0
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        total += status.getLen()
        newest = max(newest, status.getModificationTime())
        count += 1
    return total, newest, count
