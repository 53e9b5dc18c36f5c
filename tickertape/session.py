"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a folder of its own, so a job on
a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for local runs only."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="tickertape-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/tickertape/{job}-{uuid.uuid4().hex[:12]}"


#: The session setting that names the folder in which published tables stay from run to run.
TABLES_SETTING = "spark.tickertape.tables"


def published_dir(spark: SparkSession, job: str) -> str:
    """Where a job publishes its tables: the folder of the setting, or else a new one for this run."""
    path = spark.conf.get(TABLES_SETTING, None)
    return path.rstrip("/") if path else run_dir(spark, job)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"
