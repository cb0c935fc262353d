"""Where jobs keep the tables and models they write.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that written tables, model versions and
streaming checkpoints survive the loss of any executor. The library never
invents a machine-local folder: a session without a checkpoint folder is an
error the caller must fix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach."
    )


def workspace_root(spark: SparkSession) -> str:
    """Root of everything this library writes by default."""
    return f"{checkpoint_root(spark)}/churnlens"


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{workspace_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"
