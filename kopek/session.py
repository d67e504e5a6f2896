"""Where jobs keep the tables they write between steps.

Jobs write intermediate and output tables under the shared folder that the
cluster names in ``spark.checkpoint.dir`` (or that the session set with
``setCheckpointDir``), so a lost executor never loses a written step.  Only
when neither is set in a local session, a fresh local folder is created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, in a local session a fresh one if unset.

    The folder named in ``spark.checkpoint.dir`` is used as it is, so jobs
    that keep outputs per run day find them again from a new session.
    Spark's own checkpoints (``DataFrame.checkpoint``) go to a subfolder of
    it per Spark context.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kopek-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/kopek/{job}/{uuid.uuid4().hex}"
