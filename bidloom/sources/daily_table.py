"""A Parquet table partitioned by event date and loaded from an at-least-once source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.sources.storage import (
    join_path,
    create_marker,
    exists,
    list_dir,
    escape_path_name,
)
from bidloom.sources.tables import from_records, read_or_empty

DAY = "day"


class DailyTable:
    """A single-writer table of deduplicated events, partitioned by a non-null `day` column.

    Duplicates of an event share the same day, so each load is checked only against keys in the
    affected partitions. Deduplicating against the table itself handles arbitrarily late duplicates
    without a separate, growing state store. Loads are append-only and idempotent: rerunning a
    completed or interrupted load inserts only the missing rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read all rows, or only the given days without listing files in other partitions."""
        if days is None:
            return read_or_empty(self.spark, self.path, self.schema)
        partitions = {f"{DAY}={day}" for day in days}.intersection(
            list_dir(self.spark, self.path)
        )
        if not partitions:
            return from_records(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = [join_path(self.path, partition) for partition in sorted(partitions)]
        return reader.parquet(*paths).select(*self.schema.names)

    def merge(self, df: DataFrame) -> list[date]:
        """Insert rows with new keys and return the distinct days in `df`."""
        stats_df = df.agg(F.collect_set(DAY), F.min(self.key), F.max(self.key))
        days, min_key, max_key = stats_df.first()
        # Keys increase in arrival order, so the range filter lets the scan skip most older files.
        existing_keys = (
            self.read(days)
            .filter(F.col(self.key).between(min_key, max_key))
            .select(self.key)
        )
        new_df = df.dropDuplicates([self.key]).join(
            existing_keys, self.key, "left_anti"
        )
        # Rebalance to write small partitions as few files and split large ones across tasks.
        rebalanced_df = new_df.to(self.schema).hint("rebalance", DAY)
        rebalanced_df.write.mode("append").partitionBy(DAY).parquet(self.path)
        return days

    def load(self, df: DataFrame, load_id: str) -> bool:
        """Merge a load and mark it complete. Skip it and return False if already complete."""
        marker_path = join_path(self.path, "_loads", escape_path_name(load_id))
        if exists(self.spark, marker_path):
            return False
        self.merge(df)
        create_marker(self.spark, marker_path)
        return True
