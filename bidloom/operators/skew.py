"""Data skew detection and salted joins.

As in Spark's own range partitioning, a fixed-size sample determines the hot keys and the range
boundaries of an ordered column. The sample only affects how rows are distributed across tasks.
Every row is still processed, and results do not depend on the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.numeric import DEFAULT_SEED, finite_or_null
from bidloom.operators.binning import distinct_cuts, double_array
from bidloom.session import SHUFFLE_PARTITIONS

MAX_BROADCAST_ROWS = 100_000
# Slices are hash-partitioned, so each task needs this many to even out hash collisions.
_SLICES_PER_TASK = 32
_MAX_SLICES = 32_768
_SAMPLED_ROWS_PER_SLICE = 32
# A key is hot once it exceeds this fraction of an average task's rows.
_HOT_TASK_SHARE = 0.25
# Minimum counts, so that sampling noise or a few rows can't make a key hot at any parallelism.
_MIN_HOT_SAMPLED, _MIN_HOT_ROWS = 16, 50


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of range slices to use for a large ordered column."""
    return min(_SLICES_PER_TASK * task_count(spark), _MAX_SLICES)


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to bound the sketch count regardless of file count, as one task merges them all."""
    return df.coalesce(task_count(df.sparkSession))


@dataclass(frozen=True)
class DataDistribution:
    """A table's row count, hot keys and quantiles. Its size is bounded by the number of slices.

    `hot_keys` maps the hash of each hot value of `key` to its share of the rows.
    """

    rows: int
    key: str | None
    hot_keys: dict[int, float]
    quantiles: list[list[float]]

    @property
    def cuts(self) -> list[float]:
        """Cut points that split the first ordered column into ranges of similar row count."""
        return distinct_cuts(self.quantiles[0])

    def is_hot(self, threshold: float = 0.0) -> Column:
        """Return whether a row's key is hot and its share of the rows exceeds `threshold`."""
        hashes = [
            f"{key_hash}L"
            for key_hash, share in self.hot_keys.items()
            if share > threshold
        ]
        return F.expr(
            f"xxhash64(`{self.key}`) IN ({', '.join(hashes)})" if hashes else "false"
        )


def estimate_distribution(
    *dfs: DataFrame,
    key: str | None = None,
    ordered: Sequence[str] = (),
    slices: int | None = None,
) -> DataDistribution:
    """Estimate the hot values of `key` and quantiles that split each `ordered` column into slices.

    The input is the union of `dfs`. Sampling them separately lets Spark push the sample below
    their projections, so expressions such as hashes are evaluated only for sampled rows.
    """
    num_tasks = task_count(dfs[0].sparkSession)
    total_rows = reduce(DataFrame.union, (df.select() for df in dfs)).count()
    max_hot_keys = min(int(num_tasks / _HOT_TASK_SHARE), _MAX_SLICES)
    slice_limit = max(total_rows // _SAMPLED_ROWS_PER_SLICE, 2)
    slices = min(
        slices or get_slice_count(dfs[0].sparkSession), _MAX_SLICES, slice_limit
    )

    is_sampled = F.rand(DEFAULT_SEED) * total_rows < _SAMPLED_ROWS_PER_SLICE * slices
    projection = [
        finite_or_null(F.col(name).cast("double")).alias(name)
        for name in dict.fromkeys(ordered)
    ]
    projection += [F.xxhash64(key).alias("_hash")] if key else []
    sample_df = reduce(
        DataFrame.union, (df.filter(is_sampled).select(projection) for df in dfs)
    )

    probabilities = double_array(i / slices for i in range(1, slices))
    top_keys_sql = (
        f"approx_top_k(_hash, {max_hot_keys}, {16 * max_hot_keys})"
        if key
        else "array()"
    )
    sketches = [
        F.percentile_approx(name, probabilities, 8 * slices) for name in ordered
    ]
    summary_df = limit_sketch_partitions(sample_df).agg(
        F.count("*"), F.expr(top_keys_sql), *sketches
    )
    sample_size, top_keys, *quantiles = summary_df.first()
    hot_threshold = max(
        sample_size / max_hot_keys,
        _MIN_HOT_SAMPLED,
        _MIN_HOT_ROWS * sample_size / max(total_rows, 1),
    )
    hot_keys = {
        key_hash: count / sample_size
        for key_hash, count in top_keys
        if count > hot_threshold
    }
    return DataDistribution(
        total_rows, key, hot_keys, [values or [] for values in quantiles]
    )


def compute_range_cuts(
    df: DataFrame, value_col: str, slices: int | None = None
) -> list[float]:
    """Return cut points that split a column into ranges of similar row count, except for ties."""
    return estimate_distribution(df, ordered=[value_col], slices=slices).cuts


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is small; otherwise it is shuffled."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join on `key`, salting hot keys by `row_id` to spread their rows across tasks.

    Only lookup rows for hot keys are replicated, in proportion to each key's share. The lookup side
    therefore grows by a fixed number of rows per task, regardless of the number of hot keys.
    """
    distribution = estimate_distribution(df, key=key)
    if not distribution.hot_keys:
        return df.join(lookup_df, key, "left")
    num_slices = _SLICES_PER_TASK * task_count(df.sparkSession)
    num_salts = F.lit(1)
    for power in range(num_slices.bit_length()):
        num_salts = F.when(
            distribution.is_hot(2**power / num_slices), 2 ** (power + 1)
        ).otherwise(num_salts)
    num_salts = F.when(distribution.is_hot(), num_salts).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(row_id), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")
