"""Where jobs write: under the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir`` or the
context's checkpoint directory), so on a cluster every executor sees it;
nothing is written to machine-local temporary folders. Each job run takes
a fresh sub-folder and never removes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; an error if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run, unique per call."""
    return f"{checkpoint_root(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"
