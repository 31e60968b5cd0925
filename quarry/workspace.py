"""Shared working folders for jobs that write intermediate or output tables.

Jobs that land files (exports, quarantines, streaming checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; it is never replaced by a machine-local
folder. Only a local-mode session without the setting gets a fresh temporary
folder, since a local session runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage so that "
            "jobs can write tables every executor can read"
        )
    local = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of the job called ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
