"""Fault injection helpers that simulate a node failure during a job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from halfspace.sources.files import HadoopPath


class SimulatedCrashError(Exception):
    pass


@contextmanager
def stopping_after(writes: int) -> Iterator[None]:
    """Allow ``writes`` table writes to commit, then fail the next one after it writes its files but before it commits."""
    original_publish = HadoopPath.publish_text

    def publish_or_crash(path: HadoopPath, text: str) -> None:
        nonlocal writes
        writes -= 1
        if writes < 0:
            raise SimulatedCrashError
        original_publish(path, text)

    with mock.patch.object(HadoopPath, "publish_text", publish_or_crash):
        yield


@contextmanager
def losing_shuffle_files(spark: SparkSession, seconds: float = 1.0) -> Iterator[None]:
    """Unregister all shuffle output at increasing intervals to force stage retries."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        interval = seconds
        while not stop_event.wait(interval):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            interval *= 1.25

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
