"""Session helpers: the shared work folder used for lake outputs and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so lake
    outputs and checkpoints written under it survive the loss of any
    executor.  Only a local-mode session without the setting (a test or a
    notebook) gets a private temporary folder, which is then also registered
    as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shoplake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A work folder for results that are read only inside of the ``with`` block, which removes it at its end."""
    path = new_work_dir(spark, label)
    try:
        yield path
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a file pattern of the file system of ``pattern`` (none if a parent is missing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()
