"""Where jobs put tables they write for a run.

Jobs that need a folder of their own (a scratch copy, a quarantine table, a streaming
checkpoint) take it from the shared folder the session names as its checkpoint directory, so
every executor sees the same storage and nothing is left on a machine-local disk. A session
without one may only be a local one; it gets a fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a fresh local one only when unset locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakehour-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
