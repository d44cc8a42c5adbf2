"""Structured Streaming sources and sinks."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from halfspace.sources.scope import RangePartitioning, KeyScope
from halfspace.sources.scratch import materialize, new_scratch_path
from halfspace.sources.table import Table

MAX_FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, reading up to ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(str(path))
    )


def replay_as_stream(df: DataFrame, min_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of at least ``min_batches`` micro-batches to backfill a live table."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_batches)).parquet(
        staging_path
    )
    num_files = len(spark.read.schema(df.schema).parquet(staging_path).inputFiles())
    return read_parquet_stream(
        spark,
        staging_path,
        df.schema,
        min(max(num_files // min_batches, 1), MAX_FILES_PER_BATCH),
    )


class LiveTable:
    """A sink for a single streaming query that stores its output table, checkpoint and state tables in one folder.

    With a trigger ``interval`` such as "1 minute" the query runs indefinitely. Without one it stops after processing
    all available data. Each micro-batch rewrites only the affected key ranges.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.folder = str(folder)
        self.table = Table(spark, f"{folder}/table")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def begin_empty(self, schema: StructType) -> None:
        """Set the output table's schema so it can be read before the first micro-batch."""
        self.table = Table(self.table.spark, self.table.path, schema)

    def memory(
        self, name: str, schema: StructType, partitioning: RangePartitioning
    ) -> Table:
        """Return a state table in the folder. Unlike a state store, it is read only for the keys a batch needs."""
        return Table(
            self.table.spark, f"{self.folder}/{name}", schema, ranges=partitioning
        )

    def start(
        self,
        stream: DataFrame,
        compute_updates: Callable[[DataFrame], tuple[DataFrame, KeyScope]],
    ) -> StreamingQuery:
        """Start a query that upserts the result of ``compute_updates`` exactly once per micro-batch.

        The batch ID is committed with the rows, so a batch replayed after a restart is skipped. For a streaming
        aggregation, each batch contains only the updated rows.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.notes.get("batch") == batch_id:
                # Spark commits a batch's state only if all of its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.table.upsert(*compute_updates(batch_df), {"batch": batch_id})

        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(upsert_batch).trigger(**self._trigger).start()

    def summarize_distinct(
        self,
        stream: DataFrame,
        partitioning: RangePartitioning,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Maintain ``aggregate_fn`` over all distinct rows seen so far, grouped by the ``partitioning`` column.

        Each task deduplicates its part of a batch before the shuffle, so heavily duplicated rows do not cause skew.
        """
        seen = self.memory("seen", stream.schema, partitioning)
        self.begin_empty(aggregate_fn(stream).schema)

        def compute_updates(batch_df: DataFrame) -> tuple[DataFrame, KeyScope]:
            distinct_df = materialize(batch_df.distinct())
            scope = KeyScope(distinct_df, partitioning)
            seen.append(distinct_df.subtract(seen.read(scope)))
            return aggregate_fn(seen.read(scope)), scope

        return self.start(stream, compute_updates)
