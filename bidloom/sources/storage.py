"""Path, checkpoint and staging utilities for any file system that Spark supports."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from bidloom.functions.numeric import named
from bidloom.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto a directory."""
    return posixpath.join(directory, *parts)


def escape_path_name(name: int | str) -> str:
    """Percent-encode a name for safe use in paths and glob patterns."""
    return quote(str(name), safe="")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def iter_dir_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield a directory's entry names in descending order, fetching each lazily from the JVM."""
    file_system, hadoop_path = _resolve_path(spark, join_path(directory, "*"))
    for status in reversed(file_system.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record completion."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def change_file_extensions(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Replace the `old_ext` extension with `new_ext` on matching files in a directory."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    for name in list_dir(spark, directory):
        if name.endswith(old_ext):
            target_path = hadoop_path.suffix(f"/{name.removesuffix(old_ext)}{new_ext}")
            if not file_system.rename(hadoop_path.suffix(f"/{name}"), target_path):
                raise OSError(f"Could not rename {name} in {directory}")


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    uri_a, uri_b = (
        _resolve_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (path_a, path_b)
    )
    return uri_a.startswith(uri_b) or uri_b.startswith(uri_a)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that the cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="bidloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the checkpoint directory."""
    return join_path(
        get_checkpoint_dir(spark), "bidloom", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a summary DataFrame to shared storage to avoid recomputing it on each read."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a staging path as Parquet and read it back.

    Prefer this to `checkpoint_dataframe` for large tables, as scans can prune columns and partitions.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, "staged")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*map(named, df.columns))
