"""Intermediate results, kept in the folder that the cluster shares through ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from halfspace.sources.files import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_local_folder(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write"
        )
    temp_dir = f"file://{tempfile.mkdtemp(prefix='halfspace-')}"
    HadoopPath(spark, temp_dir).remove_at_exit()
    return temp_dir


def _get_session_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, setting it if needed. The config is optional only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if not current_dir or (
        shared_dir and not current_dir.startswith(HadoopPath(spark, shared_dir).uri())
    ):
        checkpoint_dir = shared_dir or _get_local_folder(spark)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{_get_session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    _get_session_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_iteration(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for a DataFrame that feeds the next iteration of a loop.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies. After about twenty iterations
    the estimate has millions of digits and planning stalls. A Parquet round trip resets it to the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "iteration")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
