"""Shared working folders for jobs that write files (stream sinks, checkpoints, models).

Jobs never write to machine-local temporary folders: every folder they create lives under
the shared folder the cluster names in ``spark.checkpoint.dir``. Each run gets its own
fresh sub-folder, so a job never has to delete anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach before running this job"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/textpulse/{job}/{uuid.uuid4().hex}"
