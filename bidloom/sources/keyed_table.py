"""Upserts on plain Parquet, with one directory per version. Readers see the latest commit."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.sources.storage import (
    glob_exists,
    join_path,
    exists,
    iter_dir_descending,
    escape_path_name,
    stage_as_parquet,
)
from bidloom.sources.tables import from_records, write_once


class KeyedTable:
    """A table with one row per key, supporting a single writer and concurrent readers.

    Each write is a Spark job that saves a full snapshot to a new directory, so its cost scales with
    table size. Versions are immutable and become visible once Spark writes the `_SUCCESS` marker,
    so an interrupted job leaves the previous version readable. Writes with a batch ID are
    idempotent: an already committed batch is skipped, making retries safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        if exists(spark, join_path(path, "_finished")):
            raise ValueError(
                f"{path} holds a layered store; seed a new one from an export of it"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest() is not None

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether the given batch has been committed."""
        marker_glob = join_path(self._folder("?" * 10, "?" * 8, batch_id), "_SUCCESS")
        return batch_id != "" and glob_exists(self.spark, marker_glob)

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes don't affect the returned DataFrame."""
        latest_dir = self._newest()
        if latest_dir is None:
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            join_path(self.path, latest_dir)
        )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from `df` if it doesn't exist, setting missing columns to null."""
        if not self.exists():
            self._write(self.read().unionByName(df, allowMissingColumns=True), "")

    def replace(self, df: DataFrame, batch_id: int | str) -> None:
        """Replace the table contents with `df`, unless the batch is already committed."""
        if not self.has_batch(batch_id):
            self._write(df, batch_id)

    def upsert(self, updates_df: DataFrame, batch_id: int | str = "") -> None:
        """Upsert `updates_df` (one row per key), unless the batch is already committed."""
        if self.has_batch(batch_id):
            return
        # Stage the updates: they are read twice, and Spark can fail to plan a micro-batch union.
        staged_df = stage_as_parquet(updates_df.to(self.schema))
        updated_keys = staged_df.select(
            *(F.col(key).alias(f"_{key}") for key in self.keys)
        )
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        self._write(
            self.read()
            .join(updated_keys, join_condition, "left_anti")
            .unionByName(staged_df),
            batch_id,
        )

    def _newest(self) -> str | None:
        for name in iter_dir_descending(self.spark, self.path):
            marker_path = join_path(self.path, name, "_SUCCESS")
            if name.startswith("version-") and exists(self.spark, marker_path):
                return name
        return None

    def _folder(self, version: str, attempt_id: str, batch_id: int | str) -> str:
        return join_path(
            self.path, f"version-{version}-{attempt_id}-{escape_path_name(batch_id)}"
        )

    def _write(self, df: DataFrame, batch_id: int | str) -> None:
        """Write the next version to a unique directory, so retries never overwrite partial data."""
        latest_dir = self._newest()
        version = int(latest_dir.split("-")[1]) + 1 if latest_dir else 1
        version_path = self._folder(f"{version:010d}", uuid.uuid4().hex[:8], batch_id)
        write_once(df.to(self.schema), version_path)
