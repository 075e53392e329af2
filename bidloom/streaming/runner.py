"""Helpers for streaming a Parquet directory and processing it with `foreachBatch`."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bidloom.session import SHUFFLE_PARTITIONS, is_local
from bidloom.sources.keyed_table import KeyedTable

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state partitioning settings for a stream.

    If `every` is a trigger interval, such as "10 seconds", the stream runs until stopped; otherwise
    it stops after processing all available data. `max_files` limits the files per micro-batch.
    Files are processed in write order.

    `partitions` is the number of state partitions, fixed when the checkpoint is created. Each
    partition writes files in every batch, so aim for about one per core. That is the default in
    local mode; on a cluster the default is the session's shuffle partition count.
    """

    every: str | None = None
    max_files: int | None = None
    partitions: int | None = None


def read_stream(
    spark: SparkSession, path: str, schema: StructType, settings: Pace
) -> DataFrame:
    """Read Parquet files under `path` as a stream, including subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if settings.max_files:
        reader = reader.option("maxFilesPerTrigger", settings.max_files)
    return reader.parquet(path)


def consume_batch(batch_df: DataFrame) -> None:
    """Fully consume a micro-batch so that Spark commits the stream's state."""
    batch_df.write.format("noop").mode("append").save()


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    settings: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its ID.

    After a restart the last batch may be replayed with the same ID, so `write_batch` must be
    idempotent, and an output must not be shared between checkpoints.
    """
    trigger = (
        {"processingTime": settings.every} if settings.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _override_state_partitions(stream_df.sparkSession, settings.partitions):
        return writer.start(checkpointLocation=checkpoint_path)


@contextmanager
def _override_state_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    There is no per-query option for state partitions; a query copies the session value at startup.
    """
    with _STREAM_START_LOCK:
        original_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
        if partitions is None and is_local(spark):
            partitions = min(original_partitions, spark.sparkContext.defaultParallelism)
        spark.conf.set(SHUFFLE_PARTITIONS, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def start_upserts(
    aggregated_df: DataFrame, table: KeyedTable, checkpoint_path: str, settings: Pace
) -> StreamingQuery:
    """Upsert a streaming aggregation's updated rows into `table` on each micro-batch."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            consume_batch(updates)
        else:
            table.upsert(updates, batch_id)

    return start(aggregated_df, write_batch, checkpoint_path, settings, "update")
