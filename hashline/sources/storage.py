"""Folder listings and sizes on the cluster's file system.

They go through the Hadoop file system of the session, so the same code
works on a local folder, HDFS or an object store. Only names and sizes are read;
no data passes through the driver.
"""

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def keyed_subfolders(spark: SparkSession, path: str, key: str) -> dict[int, str]:
    """``{n: name}`` of the folders ``key=n`` under ``path`` (whole numbers only)."""
    found = {}
    prefix = key + "="
    for name in subfolders(spark, path):
        value = name[len(prefix):]
        if name.startswith(prefix) and value.isdigit():
            found[int(value)] = name
    return found


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def newest_attempt(spark: SparkSession, folder: str, last: str = "") -> str | None:
    """The newest finished write among the folders ``attempt=T`` under ``folder``.

    An attempt that writes several tables is finished when its ``last`` one is.
    """
    for _, name in sorted(keyed_subfolders(spark, folder, "attempt").items(), reverse=True):
        if committed(spark, f"{folder}/{name}/{last}"):
            return f"{folder}/{name}"
    return None
