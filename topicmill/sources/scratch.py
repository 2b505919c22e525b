"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from topicmill.session import is_single_machine


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for reuse and truncate its lineage."""
    _scratch_root(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``checkpoint``, but use Parquet, which is smaller for large data and allows pruning."""
    path = scratch_folder(df.sparkSession, "staged")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    """This application's part of ``spark.checkpoint.dir``.

    Only a single machine may do without that setting. It gets a temporary folder for the run.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = temp_dir = tempfile.mkdtemp(prefix="topicmill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/{context.applicationId}"
