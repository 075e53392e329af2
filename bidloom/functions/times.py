"""Date and time arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.numeric import ColumnLike, as_column


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def truncate_to_day(ts: ColumnLike) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(ts).cast("date")


def truncate_to_week(ts: ColumnLike) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    day = truncate_to_day(ts)
    return F.date_sub(day, F.weekday(day))


def truncate_to_hour(ts: ColumnLike) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return truncate_to_day(ts).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(ts)
    )


def epoch_micros(ts: ColumnLike) -> Column:
    """Return microseconds since 1970-01-01 in the column's wall-clock time."""
    elapsed = as_column(ts).cast("timestamp_ntz") - timestamp_ntz_literal(
        date(1970, 1, 1)
    )
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("long")
