"""Deterministic splitting and sampling.

The results of `randomSplit` and `sample` depend on partitioning. These functions hash each row's
keys instead, so they are reproducible on any cluster and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.numeric import DEFAULT_SEED, ColumnLike, uniform

TEST_SHARE = 0.2


def is_held_out(
    keys: Sequence[ColumnLike],
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return whether a row is in the test set. Rows with equal keys land in the same split."""
    return uniform(seed, "holdout", *keys) < test_fraction


def train_test_split(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into disjoint, unstratified training and test sets."""
    is_test = is_held_out(keys, test_fraction, seed)
    return df.filter(~is_test), df.filter(is_test)


def assign_fold(
    keys: Sequence[ColumnLike], num_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a row's zero-based cross-validation fold index."""
    return F.floor(uniform(seed, "fold", *keys) * num_folds).cast("int")


def stored_row_keys(df: DataFrame) -> list[Column]:
    """Return a composite key for a keyless Parquet table, unique even across duplicate rows."""
    metadata = df.metadataColumn("_metadata")
    return [
        metadata["file_name"],
        metadata["row_index"],
        *(df[name] for name in df.columns),
    ]


def sample_fraction(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep each key's rows with the given probability, without replacement."""
    return df.filter(uniform(seed, "sample", *keys) < fraction)
