"""Where jobs write: a fresh folder per run under the session's checkpoint root.

On a cluster ``spark.checkpoint.dir`` names a shared folder, and every job
writes below it. Only when the session has none (a local session) is a
fresh folder created and set as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="digestline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job``; Spark creates it on write."""
    return f"{checkpoint_root(spark)}/digestline/{job}/{uuid.uuid4().hex}"
