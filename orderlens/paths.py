"""File-system questions answered through Hadoop's FileSystem API, so they work
for any scheme the cluster reads (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of subfolders of ``path`` that carry Spark's ``_SUCCESS`` marker."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(status.getPath().getName())
    return sorted(names)
