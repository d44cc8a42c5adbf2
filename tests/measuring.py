"""Collect stage metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def shuffled_rows(spark: SparkSession, in_bytes: bool = False) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle records (or bytes) written by each stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    shuffle_writes = []

    def run_marker_stage() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    def get_shuffle_write(stage_id: int) -> int:
        """Return the stage's shuffle write, or 0 if evicted: Spark evicts skipped stages first, and they write nothing."""
        try:
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
            return (
                attempt.shuffleWriteBytes()
                if in_bytes
                else attempt.shuffleWriteRecords()
            )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
            return 0

    start_stage_id = run_marker_stage()
    yield shuffle_writes
    shuffle_writes.extend(
        map(get_shuffle_write, range(start_stage_id + 1, run_marker_stage()))
    )
