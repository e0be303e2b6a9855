"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under `spark.checkpoint.dir` that nothing else uses."""
    return f"{_get_scratch_root(spark)}/shoptrail-{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write `df` to scratch space and read it back.

    This truncates the lineage, lets multiple queries reuse the result, and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
