"""Session helpers: where jobs may write their work tables.

Jobs that persist intermediate or output tables write them under the shared
folder the cluster names as Spark's checkpoint directory, never a
machine-local temporary folder. Each run takes its own subfolder, so a job
only ever replaces tables that it made itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory is set; set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on a shared file system")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/matchmart/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a fresh folder under the checkpoint directory, and
    read from there."""
    path = run_folder(df.sparkSession, "reuse")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back, when it feeds two branches.

    A plan that reads one reduced table twice would otherwise compute that
    table twice from the raw feed. When the session names a checkpoint
    directory, the table is written once as Parquet to a fresh folder there -
    lineage cut, safe against lost executors - and both branches read it.
    (An RDD checkpoint would compute the plan twice: once to count, once to
    write.) Without a checkpoint directory, Spark recomputes it.
    """
    return stored(df) if df.sparkSession.sparkContext.getCheckpointDir() else df
