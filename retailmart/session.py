"""Where jobs write: a folder under the session's checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables are written in a denser form than Spark's default; any Parquet reader understands it.
DENSE = {"compression": "zstd"}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; jobs write their tables and "
            "checkpoints under it, so it must name a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable: apply spark.checkpoint.dir to the context if needed."""
    path = checkpoint_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint directory."""
    return f"{checkpoint_dir(spark)}/retailmart/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write df once as Parquet in a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of df, and
    later steps can read single columns of it.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.options(**DENSE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
