"""Spark session setup and helpers for caching and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Use RocksDB because per-user streaming state grows too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CONCURRENT_JOBS = 4

T = TypeVar("T")
R = TypeVar("R")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_spark(
    app_name: str = "bidloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `settings`, applying SQL defaults the deployment leaves unset."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    local_defaults = (
        {SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    for key, value in (SQL_DEFAULTS | local_defaults).items():
        if key not in options and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context, preserving lineage so lost partitions can be recomputed."""
    already_cached = rows.is_cached
    try:
        yield rows if already_cached else rows.persist()
    finally:
        if not already_cached:
            rows.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently so low-parallelism stages don't idle executors."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run zero-argument actions concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a Spark action and its arguments to a background thread.

    On exit, cancel pending actions and wait for running ones to finish.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)
