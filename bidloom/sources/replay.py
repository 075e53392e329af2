"""Replay a stored log through an incremental job in batches, in arrival order."""

from collections.abc import Callable
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.times import truncate_to_day, timestamp_ntz_literal

DEFAULT_SLICES = 3
_REFERENCE_MONDAY = date(2001, 1, 1)


def split_by_arrival(
    log_df: DataFrame, arrival_col: str, slices: int = DEFAULT_SLICES
) -> dict[str, DataFrame]:
    """Split a log into equal-width ranges of `arrival_col`, a non-null ID or timestamp column.

    Each batch is named after its range, so names are deterministic for a given log.
    """
    min_value, max_value = log_df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_value is None:
        return {"nothing": log_df}
    arrival = F.col(arrival_col)
    data_type = log_df.schema[arrival_col].dataType
    upper_bounds = sorted(
        {
            min_value + (max_value - min_value) * i // slices
            for i in range(1, slices + 1)
        }
    )
    batches = {}
    for lower, upper in pairwise([None, *upper_bounds]):
        batch_df = log_df.filter(arrival <= F.lit(str(upper)).cast(data_type))
        prefix = f"from {min_value}"
        if lower is not None:
            prefix = f"after {lower}"
            batch_df = batch_df.filter(arrival > F.lit(str(lower)).cast(data_type))
        batches[f"{prefix} until {upper}"] = batch_df
    return batches


def split_by_calendar_period(
    log_df: DataFrame, arrival_col: str, days: int
) -> dict[str, DataFrame]:
    """Split a log by its non-null arrival time into periods of `days` days (weeks start on Monday).

    Period boundaries stay fixed as the log grows. Each batch is named after its period and row
    count, so its name changes only when it gains rows.
    """
    day = truncate_to_day(arrival_col)
    period_start = F.date_sub(
        day, F.pmod(F.datediff(day, F.lit(_REFERENCE_MONDAY)), F.lit(days))
    )
    batches = {}
    for start, row_count in sorted(log_df.groupBy(period_start).count().collect()):
        end = start + timedelta(days)
        in_period = (F.col(arrival_col) >= timestamp_ntz_literal(start)) & (
            F.col(arrival_col) < timestamp_ntz_literal(end)
        )
        batches[f"{row_count} rows from {start} before {end}"] = log_df.filter(
            in_period
        )
    return batches


def deliver(
    rows: DataFrame, source_path: str, start_stream: Callable[[], StreamingQuery]
) -> None:
    """Append rows to a stream's source directory and run it until all input is processed."""
    rows.write.mode("append").parquet(source_path)
    start_stream().awaitTermination()


def replay(
    log_df: DataFrame,
    arrival_col: str,
    source_path: str,
    start_stream: Callable[[], StreamingQuery],
    slices: int = DEFAULT_SLICES,
) -> None:
    """Backfill a stream from a stored log, restarting the query between batches."""
    for batch_df in split_by_arrival(log_df, arrival_col, slices).values():
        deliver(batch_df, source_path, start_stream)
