"""Helpers for adding computed columns to documents while preserving existing columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bidloom.llm.arrays import iter_byte_slices

# Sentinel for null IDs, so that documents without an ID sort last.
MAX_ID = 2**63 - 1
# The JVM and the Python worker each hold several copies of a batch, all off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def sanitize_text(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def document_key(doc_id: str, text_col: str) -> Column:
    """Build a compact, sortable key that distinguishes documents with null or duplicate IDs."""
    return F.struct(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def extract_doc_id(key: Column) -> Column:
    """Extract the original document ID from a `document_key`."""
    return F.nullif(key["id"], F.lit(MAX_ID))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it in array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def with_arrow_columns(
    df: DataFrame, compute_fn: Callable[..., Sequence], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to Arrow arrays of `input_cols`.

    `compute_fn` receives small slices, sized by the first input. Other columns stay in the JVM.
    If the session has no Arrow batch byte limit configured, this sets one suited to long texts.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_byte_slices(arrays[0]):
                results = zip(
                    compute_fn(*(array[row_slice] for array in arrays)), arrow_fields
                )
                output_arrays = [
                    pa.array(result, field.type) for result, field in results
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its output.
    compute_udf = compute_columns.asNondeterministic()
    temp_col = make_temp_column_name(df, "computed")
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    output_cols = {field: F.col(temp_col)[field] for field in output_schema.names}
    return (
        df.withColumn(temp_col, compute_udf(input_struct))
        .withColumns(output_cols)
        .drop(temp_col)
    )
