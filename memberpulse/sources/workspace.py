"""Locating the shared folder a job may write its working tables to.

On a cluster every executor must see staged tables and checkpoints, so they
go under the folder the session names in ``spark.checkpoint.dir``. A job
never falls back to a machine-local temporary folder when that setting is
missing on a cluster; in local mode it may, since the driver is the only
machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class MissingSharedFolder(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set on the SparkContext as well."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise MissingSharedFolder(
                f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="memberpulse-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/memberpulse/{purpose}-{uuid.uuid4().hex}"
