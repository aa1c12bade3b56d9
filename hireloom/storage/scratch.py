"""Scratch folders on storage shared by all executors, so that intermediate data survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hireloom.errors import JobFailed
from hireloom.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise JobFailed(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's folder in the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/hireloom-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, using ``spark`` if given.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    Downstream filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = spark or df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)
