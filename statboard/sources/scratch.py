"""Where jobs put the tables they write for themselves.

On a cluster every executor must see the same folder, so the library never
uses a machine-local temporary directory.  It reads the shared folder the
cluster names in ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
directory) and makes a fresh, uniquely named child for each use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, or an error if there is none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the session's shared folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
