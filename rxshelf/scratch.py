"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rxshelf-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
