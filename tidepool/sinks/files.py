"""Small file-system steps on the cluster's file system (through Hadoop's API,
so they work the same on HDFS, object stores and local disk)."""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def touch(spark: SparkSession, path: str) -> None:
    """Create or replace an empty file (repeatable)."""
    touch_many(spark, [path])


def _local(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file://"):] if path.startswith("file://") else path[len("file:"):]
    return None if "://" in path else path


def touch_many(spark: SparkSession, paths: list[str]) -> None:
    """Create or replace empty files. Local paths are written directly; other
    file systems go through one Hadoop FileSystem handle."""
    import os
    remote = []
    for path in paths:
        local = _local(path)
        if local is None:
            remote.append(path)
            continue
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb"):
            pass
    if remote:
        jvm = spark.sparkContext._jvm
        fs = jvm.org.apache.hadoop.fs.Path(remote[0]).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for path in remote:
            fs.create(jvm.org.apache.hadoop.fs.Path(path), True).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def partition_dir(table_path: str, cols: list[str], values: list[str | None]) -> str:
    parts = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(cols, values)]
    return table_path.rstrip("/") + "/" + "/".join(parts)
