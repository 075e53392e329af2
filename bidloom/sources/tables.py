"""Reading and writing Parquet tables."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.functions.numeric import named
from bidloom.sources.schemas import TABLE_SCHEMAS
from bidloom.sources.storage import (
    join_path,
    exists,
    list_dir,
    paths_overlap,
    escape_path_name,
)

logger = logging.getLogger(__name__)

# Entries Spark writes to a table directory: data files, checksums, markers and partitions.
_TABLE_ENTRY_PATTERN = re.compile(r"part-.*|\..*\.crc|_.*|\w+=.*")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table under `data_dir`."""
    return join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_columns(
    rows: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise a ValueError naming `source_name` if `rows` is missing any required column."""
    missing_cols = [name for name in required_cols if name not in rows.columns]
    if missing_cols:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing_cols)}")


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table, failing fast if the table or a declared column is missing."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"There is no Parquet table at {path}") from error
        raise
    if schema is None:
        return df
    require_columns(df, schema.names, path)
    return spark.read.schema(schema).parquet(path).select(*map(named, schema.names))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job-managed table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return from_records(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*map(named, schema.names))


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of run metadata or coefficients. Missing keys become null."""
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def compute_fingerprint(rows: DataFrame) -> str:
    """Return an order-independent fingerprint of `rows`, used to detect replayed batches."""
    hashes = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    row_count, hash_sum = rows.agg(F.count("*"), F.sum(hashes)).first()
    return f"{row_count}-rows-{int(hash_sum or 0) % 2**64:016x}"


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    protect: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at `path` with `rows`, log the row count, and read the table back.

    To prevent data loss from a mistyped argument, raise if `path` contains non-table files or
    overlaps any path in `protect`.
    """
    spark = rows.sparkSession
    for protected_path in protect:
        if paths_overlap(spark, path, protected_path):
            raise ValueError(f"The output {path} overlaps {protected_path}")
    if not all(_TABLE_ENTRY_PATTERN.fullmatch(name) for name in list_dir(spark, path)):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark"
        )
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    logger.info("Wrote %d rows to %s", observation.get.get("rows", 0), path)
    return read_or_empty(spark, path, rows.schema)


def write_once(rows: DataFrame, output_dir: str) -> None:
    """Write a job-managed directory unless `_SUCCESS` exists, overwriting any partial output."""
    if not exists(rows.sparkSession, join_path(output_dir, "_SUCCESS")):
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(output_dir)


def batch_path(path: str, batch: int | str) -> str:
    """Return the partition directory for one batch of an append-only table."""
    return join_path(path, f"batch={escape_path_name(batch)}")


def append_once(rows: DataFrame, path: str, batch: int | str) -> None:
    """Append a batch as its own partition. Replaying a completed batch is a no-op."""
    write_once(rows, batch_path(path, batch))
