"""Where jobs keep the tables and models they write.

Durable output goes under the shared folder the cluster names in `spark.checkpoint.dir`, which
every executor can reach, so lineage can be cut with a written table and restarts find their
state. The folder is read from the session; only a local-mode session without one gets a folder
of its own, since there every task shares the machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When the setting is missing, a session in local mode (one machine, so its disk is shared by
    every task) gets a fresh folder of its own; on a cluster the setting is required.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="fitserve-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point `checkpoint()` at the shared folder when the context has no checkpoint dir yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "rdd-checkpoints"))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "fitserve-runs", f"{name}-{uuid.uuid4().hex[:12]}")
