"""Where jobs write intermediate and output tables.

Jobs write to the shared folder the cluster names as its checkpoint
directory (``spark.checkpoint.dir``), never to a machine-local temporary
folder. Each run takes a fresh sub-folder, so runs never overwrite each other
and nothing is removed.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session on one machine gets a temporary folder where none is configured;
    on a cluster the executors could not read each other's files there, so the
    setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/shoplens/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read again: computed once, and safe from lost executors."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
