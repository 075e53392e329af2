"""Column helpers for missing values, 0/1 flags and deterministic random numbers.

Spark orders NaN above every number, so `NaN > 0.05` is true. Doubles from external sources
therefore go through `present` or `finite_or_null` before they are compared or aggregated.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

DEFAULT_SEED = 42
# Use few enough bits that `low + u * (high - low)` never rounds up to `high`.
_UNIFORM_BITS = 40


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def present(value: ColumnLike) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: ColumnLike) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def uniform(seed: int, salt: str, *keys: ColumnLike) -> Column:
    """Return a uniform random value in [0, 1) determined only by the seed, salt and keys.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    Different salts produce independent values.
    """
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(hash_value, 64 - _UNIFORM_BITS) / float(
        2**_UNIFORM_BITS
    )
