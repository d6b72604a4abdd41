"""Shared working folders.

Intermediate tables, staged files and streaming checkpoints live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local temporary path: any executor must be able to read what
another one wrote, and the data must outlive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` when set. A local-mode session without one
    gets a fresh folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # Single-machine session: the local disk is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when the query ends, not at some later garbage collection.

    For tables that are made here, stored with ``checkpoint`` and run once. One
    that is run again after its files are gone is worked out anew.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def version_path(root: str, version: int) -> str:
    """Folder of one version of a versioned table."""
    return f"{root.rstrip('/')}/v{int(version):010d}"


def latest_complete_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest version under ``root`` whose write completed (``_SUCCESS``), or None.

    Only folder names are listed (through Hadoop's FileSystem, so any
    shared filesystem works); no data is read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v") and name[1:].isdigit()):
            continue
        v = int(name[1:])
        if below is not None and v >= below:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")) and (best is None or v > best):
            best = v
    return best
