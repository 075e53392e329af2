"""Exact and approximate cumulative distributions, and statistics derived from them.

These operators work on value counts: a table of group keys, a double column `value` and weight
columns, with one row per group and value. Pre-aggregating collapses duplicates before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.numeric import ColumnLike, as_column
from bidloom.operators.binning import double_array, with_bins
from bidloom.operators.skew import MAX_BROADCAST_ROWS, DataDistribution
from bidloom.sources.storage import checkpoint_dataframe, stage_as_parquet

VALUE, VARIANCE = "value", "variance"
# Groups known to have at most this many distinct values don't need range partitioning.
MAX_UNCUT_VALUES = 300_000
# Below this row count, a full shuffle is faster than working out which slices to coarsen.
MIN_ROWS_TO_COARSEN = 2_000_000
MAX_PICKED_SHARE = 0.9

# This sketch size and this number of summary points each give a rank error below 0.001.
SKETCH_SIZE = 4096
SUMMARY_POINTS = 1000
_SKETCH_SALT_BUCKETS = 256


def unpivot_columns(
    rows: DataFrame,
    values: Sequence[str] | Mapping[str, Column],
    *id_cols: str,
    name: str = "feature",
) -> DataFrame:
    """Unpivot columns or named expressions into rows of `id_cols`, the column name and `value`.

    Avoids the built-in `unpivot` because Spark never reuses a shuffle above it in the plan.
    """
    if isinstance(values, Mapping):
        rows = rows.withColumns(dict(values))
    entries = ", ".join(
        f"struct('{label}' AS `{name}`, `{label}` AS {VALUE})" for label in values
    )
    return rows.select(*id_cols, F.expr(f"inline(array({entries}))"))


def sum_weights(
    rows: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Aggregate weighted rows into value counts."""
    return rows.groupBy(*keys, VALUE).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )


def with_cumulative_weights(
    counts: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    cuts: Sequence[float],
) -> DataFrame:
    """Add exact cumulative sums of the weights within each group, in ascending value order.

    For each weight `w`, adds `w_upto` (the sum up to and including the row's value) and `w_total`.
    `previous` is the group's next smaller value.

    The `cuts` (see `compute_range_cuts`) range-partition the values into slices, so no task
    processes a whole group. Each slice starts with an offset row holding the sums of the preceding
    slices. Pass empty `cuts` only when the number of values per group has a known bound.
    """
    group_window = Window.partitionBy(*keys)
    if cuts:
        sliced_df = with_bins(counts, {"_slice": (VALUE, cuts)})
        slice_window = group_window.orderBy("_slice")
        preceding_frame = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_offsets = (
            sliced_df.groupBy(*keys, "_slice")
            .agg(F.max(VALUE).alias(VALUE), *(F.sum(w).alias(w) for w in weights))
            .select(
                *keys,
                "_slice",
                F.lit(True).alias("_carried"),
                F.lag(VALUE).over(slice_window).alias(VALUE),
                *(F.sum(w).over(preceding_frame).alias(w) for w in weights),
                *(F.sum(w).over(full_frame).alias(f"{w}_total") for w in weights),
            )
        )
        rows = sliced_df.unionByName(slice_offsets, allowMissingColumns=True)
        value_window = Window.partitionBy(*keys, "_slice").orderBy(VALUE)
        running_frame = value_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            f"{w}_total": F.first(f"{w}_total").over(running_frame) for w in weights
        }
    else:
        rows = counts.withColumn("_carried", F.lit(None))
        value_window = group_window.orderBy(VALUE)
        running_frame = value_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {f"{w}_total": F.sum(w).over(full_frame) for w in weights}
    running_sums = {f"{w}_upto": F.sum(w).over(running_frame) for w in weights}
    return (
        rows.withColumns(
            {"previous": F.lag(VALUE).over(value_window), **running_sums, **totals}
        )
        .filter(F.col("_carried").isNull())
        .drop("_slice", "_carried")
    )


def coarsen_slices(
    rows: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    distribution: DataDistribution,
    needs_detail: Column,
) -> DataFrame:
    """Collapse the slices of a large table whose individual values can't affect a statistic.

    `rows` must have 0/1 weights. One scan counts them by group and slice, and `needs_detail`
    selects slices from the result of `with_cumulative_weights` on those counts. Selected slices
    keep their values. Every other slice becomes one row per weight, holding the mean and `variance`
    of its values. Downstream results stay exact, but only the selected slices are shuffled.

    Returns the input unchanged if it is small, if nearly all rows are selected, or if there are too
    many selected slices to broadcast.
    """
    if distribution.rows < MIN_ROWS_TO_COARSEN:
        return rows
    slice_keys = [*keys, "_cell"]
    sliced_df = with_bins(rows, {"_cell": (VALUE, distribution.cuts)})
    counts = sliced_df.groupBy(*slice_keys).agg(
        F.min(VALUE).alias(VALUE),
        F.count("*").alias("_rows"),
        F.array(*(_slice_centroid(weight, weights) for weight in weights)).alias(
            "_points"
        ),
        *(F.sum(weight).alias(weight) for weight in weights),
    )
    slices = checkpoint_dataframe(
        with_cumulative_weights(counts, keys, weights, []).withColumn(
            "_picked", needs_detail
        )
    )
    selected_slices = slices.filter("_picked")
    num_selected_slices, num_selected_rows = selected_slices.agg(
        F.count("*"), F.sum("_rows")
    ).first()
    if (
        num_selected_slices > MAX_BROADCAST_ROWS
        or (num_selected_rows or 0) > MAX_PICKED_SHARE * distribution.rows
    ):
        return rows

    selected_keys = F.broadcast(
        selected_slices.select(
            *(F.col(name).alias(f"_own_{name}") for name in slice_keys)
        )
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_own_{name}")) for name in slice_keys
    ]
    detailed_counts = stage_as_parquet(
        sum_weights(
            sliced_df.join(selected_keys, join_condition, "left_semi"), keys, weights
        )
    )
    centroids = slices.filter("_picked IS NOT TRUE").select(*keys, F.inline("_points"))
    return detailed_counts.unionByName(centroids, allowMissingColumns=True)


def _slice_centroid(weight: str, weights: Sequence[str]) -> Column:
    """Aggregate a slice's values for one weight into a centroid, clamped to the slice's range."""
    masked_value = F.when(F.col(weight) > 0, F.col(VALUE))
    return F.struct(
        F.greatest(F.least(F.avg(masked_value), F.max(VALUE)), F.min(VALUE)).alias(
            VALUE
        ),
        F.var_pop(masked_value).alias(VARIANCE),
        *(
            (F.sum(w) if w == weight else F.lit(0).cast("long")).alias(w)
            for w in weights
        ),
    )


def sketch_merge_salt() -> Column:
    """Return a salt key that spreads a group's partial sketches across several tasks.

    A second aggregation merges their results, so no task receives a sketch from every input file.
    The salt is derived from the partition ID, which is stable when a scan is retried.
    """
    return F.spark_partition_id() % _SKETCH_SALT_BUCKETS


def build_quantile_sketches(
    rows: DataFrame, keys: Sequence[str], value_col: str, count: str
) -> DataFrame:
    """Compute each group's non-null `count` and KLL `sketch` (Karnin et al. 2016)."""
    partial_sketches = rows.groupBy(*keys, sketch_merge_salt()).agg(
        F.count(value_col).alias(count),
        F.kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = merge_sketches("sketch").alias("sketch")
    return partial_sketches.groupBy(*keys).agg(F.sum(count).alias(count), merged_sketch)


def merge_sketches(sketch: ColumnLike) -> Column:
    """Return an aggregate expression that merges KLL sketches."""
    return F.kll_merge_agg_double(sketch, SKETCH_SIZE)


def sketch_quantiles(sketch: ColumnLike, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles of a non-empty sketch. Each is an observed value."""
    return F.kll_sketch_get_quantile_double(sketch, double_array(probabilities))


def evenly_spaced_quantiles(sketch: ColumnLike, count: ColumnLike) -> Column:
    """Summarize a sketch as evenly spaced quantiles, or null if its `count` is zero."""
    probabilities = [(i + 0.5) / SUMMARY_POINTS for i in range(SUMMARY_POINTS)]
    return F.when(as_column(count) > 0, sketch_quantiles(sketch, probabilities))
