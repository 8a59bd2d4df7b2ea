"""Versions of a table or model under one stable folder.

A writer fills a new version folder and then marks it ready; readers take the newest ready version.
A rerun thus replaces what readers see in one step, a failed one changes nothing, and a reader that
has begun on an earlier version can finish on it, since no version is deleted here.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def _path_and_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    hadoop_path, system = _path_and_system(spark, path)
    return bool(system.exists(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    hadoop_path, system = _path_and_system(spark, path)
    system.create(hadoop_path).close()


def new_version(folder: str) -> str:
    """A name for the next version in ``folder``; later names sort after earlier ones."""
    return f"{folder.rstrip('/')}/{time.time_ns():020d}"


def mark_ready(spark: SparkSession, version: str) -> None:
    """Make a completely written version the one that readers take."""
    folder, name = version.rsplit("/", 1)
    touch(spark, f"{folder}/ready/{name}")


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest ready version in ``folder``, if there is one."""
    folder = folder.rstrip("/")
    markers, system = _path_and_system(spark, f"{folder}/ready")
    if not system.exists(markers):
        return None
    names = [f.getPath().getName() for f in system.listStatus(markers)]
    return f"{folder}/{max(names)}" if names else None
