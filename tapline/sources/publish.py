"""Publish job output all at once: write to a hidden staging folder, then rename.

Spark's commit protocol makes each task's output appear together, but a job that
dies while committing can leave some files behind, and a failed ``errorifexists``
write can leave an empty folder that blocks the rerun.  Writing next to the
target under a name Spark's readers ignore (leading ``_``) and renaming it into
place when the write has succeeded gives readers all of the output or none of
it, and lets a rerun after a failure start clean.  On HDFS and local file
systems the rename is atomic.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists."""
    fs, path = _path(spark, location)
    return bool(fs.exists(path))


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries directly inside folder ``location`` (empty when it is missing)."""
    fs, path = _path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def publish(spark: SparkSession, location: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging_folder)`` and move the result to ``location``.

    Fails if ``location`` already exists.  On failure the staging folder made by
    this call is removed and nothing appears at ``location``.
    """
    location = location.rstrip("/")
    fs, target = _path(spark, location)
    if fs.exists(target):
        raise FileExistsError(f"output location already exists: {location}")
    parent = target.getParent()
    staging_location = f"{parent.toString()}/_staging-{target.getName()}-{uuid.uuid4().hex}"
    _, staging = _path(spark, staging_location)
    try:
        fs.mkdirs(parent)
        write(staging_location)
        if not fs.rename(staging, target):
            raise OSError(f"could not move {staging_location} to {location}")
    except BaseException:
        if fs.exists(staging):
            fs.delete(staging, True)
        raise
    return location
