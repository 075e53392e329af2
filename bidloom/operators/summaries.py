"""Aggregation helpers shared by the reports."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.impressions import CLICK_COUNT_COLS, click_counts, click_rate
from bidloom.operators.distributions import VALUE, sketch_merge_salt, unpivot_columns

_TRACKED_PER_FREQUENT_VALUE = 12


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and defaulting to 0 on empty input."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]


def compute_subtotals(
    base_agg_df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Roll up a pre-aggregated table by each grouping set; keys outside a set are null.

    Unlike `cube` on the raw rows, this doesn't expand them before aggregating, and the empty set
    yields a row even for empty input. All sets reuse the shuffle that produced `base_agg_df`.
    """
    subtotal_dfs = (
        base_agg_df.groupBy(*keys).agg(*aggregates) for keys in grouping_sets
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), subtotal_dfs
    )


def request_and_user_counts(user_col: str = "uid") -> list[Column]:
    """Return `requests` and `users` counts. Spark pre-aggregates hot users before the shuffle."""
    return [F.count("*").alias("requests"), F.count_distinct(user_col).alias("users")]


def click_rates_by_slice(
    impressions: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute `click_counts` and `ctr` per value of each dimension, and overall as slice `all`."""
    base_agg_df = impressions.groupBy(*dimensions).agg(*click_counts())
    sums = sum_columns(*CLICK_COUNT_COLS)
    string_cols = {name: F.col(name).cast("string") for name in dimensions}
    slices_df = (
        unpivot_columns(base_agg_df, string_cols, *CLICK_COUNT_COLS, name="slice")
        .groupBy("slice", VALUE)
        .agg(*sums)
    )
    overall_df = base_agg_df.agg(*sums).withColumn("slice", F.lit("all"))
    report = slices_df.unionByName(overall_df, allowMissingColumns=True)
    return report.withColumnRenamed(VALUE, "slice_value").withColumn(
        "ctr", click_rate()
    )


def find_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Find values whose estimated `count` exceeds `support` times the exact `total`, in one pass.

    A frequent-items sketch avoids shuffling the values, with an error below a quarter of that
    threshold. The sketches are merged in two stages, so no single task receives them all.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(_TRACKED_PER_FREQUENT_VALUE / support)
    sketches_df = df.groupBy(sketch_merge_salt()).agg(
        F.expr(f"approx_top_k_accumulate(`{column}`, {max_tracked}) AS sketch"),
        F.count("*").alias("total"),
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    # Spark can't combine zero sketches, so group by a constant: empty input then yields no group.
    return (
        sketches_df.groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("frequent"), *sum_columns("total"))
        .select(F.inline("frequent").alias(column, "count"), "total")
        .filter(F.col("count") > support * F.col("total"))
    )
