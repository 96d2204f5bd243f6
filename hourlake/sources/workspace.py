"""Where jobs keep the tables they write for themselves.

Intermediate and output tables of the bundled jobs live under the shared
folder the cluster names in ``spark.checkpoint.dir``; every run gets its own
new subfolder, so reruns never collide and nothing is deleted.  Only a local
session without that setting falls back to a fresh folder on this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions only)."""
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not base:
        base = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="hourlake-")
        spark.conf.set(CHECKPOINT_DIR_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{shared_dir(spark)}/hourlake/{label}-{uuid.uuid4().hex[:12]}"
