"""File-system helpers that work on any Hadoop-compatible store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path``, which may be a pattern, is a data file or a folder holding at least one."""
    fs, hpath = _fs_and_path(spark, path)
    for status in fs.globStatus(hpath) or []:
        if status.isFile():
            return True
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            if not files.next().getPath().getName().startswith(("_", ".")):
                return True
    return False


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct sub-folders of ``folder`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
