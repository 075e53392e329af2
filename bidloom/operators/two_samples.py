"""Exact two-sample statistics for any number of groups of any size.

Both samples share one DataFrame, with group keys, a `value`, and `baseline` and `current` weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.numeric import ColumnLike, as_column, is_finite
from bidloom.operators.distributions import (
    MAX_UNCUT_VALUES,
    VALUE,
    VARIANCE,
    coarsen_slices,
    with_cumulative_weights,
    unpivot_columns,
    sum_weights,
)
from bidloom.operators.skew import (
    DataDistribution,
    broadcast_if_small,
    estimate_distribution,
    compute_range_cuts,
)
from bidloom.sources.storage import checkpoint_dataframe, stage_as_parquet

BASELINE, CURRENT = SIDES = ("baseline", "current")
# Floor on the standard deviation, so a nearly constant baseline doesn't inflate the distance.
MIN_SPREAD = 0.001
# Fine enough that a bucket's share of a sample is below the noise between two large samples.
_LOG_BUCKETS_PER_OCTAVE = 4096
# Every nonzero double has a magnitude greater than 2 ** -_OCTAVES_BELOW_ONE.
_OCTAVES_BELOW_ONE = 1075


def side_weights(
    is_baseline: Column, weight: ColumnLike | None = None
) -> dict[str, Column]:
    """Return the `baseline` and `current` weight columns for rows that belong to one sample."""
    weight = F.lit(1) if weight is None else as_column(weight)
    return {
        BASELINE: F.when(is_baseline, weight).otherwise(0),
        CURRENT: F.when(is_baseline, 0).otherwise(weight),
    }


def union_samples(baseline: DataFrame, current: DataFrame, *names: str) -> DataFrame:
    """Union the named columns of both samples, adding weights that indicate each row's source."""
    return baseline.selectExpr(
        *names, f"1 AS {BASELINE}", f"0 AS {CURRENT}"
    ).unionByName(current.selectExpr(*names, f"0 AS {BASELINE}", f"1 AS {CURRENT}"))


def unpivot_finite_values(
    rows: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the features to one row per finite value, with `id_cols`, `feature` and `value`."""
    values = {name: F.col(name).cast("double") for name in features}
    return unpivot_columns(rows, values, *id_cols).filter(is_finite(VALUE))


def _cdf_sql(side: str, before: bool) -> str:
    return f"try_divide({side}_upto - {side if before else 0}, {side}_total)"


def cdf_gap(before_value: bool = False) -> Column:
    """Return the absolute CDF difference at, or just before, a value. Needs cumulative weights."""
    return F.expr(
        f"abs({_cdf_sql(BASELINE, before_value)} - {_cdf_sql(CURRENT, before_value)})"
    )


def _cdf_difference_bounds() -> tuple[Column, Column]:
    """Return bounds on baseline CDF minus current CDF within a slice. Needs cumulative weights."""
    lower = F.expr(
        f"{_cdf_sql(BASELINE, before=True)} - {_cdf_sql(CURRENT, before=False)}"
    )
    upper = F.expr(
        f"{_cdf_sql(BASELINE, before=False)} - {_cdf_sql(CURRENT, before=True)}"
    )
    return lower, upper


def compare_samples(
    samples_df: DataFrame,
    keys: Sequence[str],
    distribution: DataDistribution | None = None,
) -> DataFrame:
    """Run `compare_distributions` on raw finite values; `distribution` may come from similar data.

    A slice's individual values are needed only if the two CDFs might cross in it, or their gap
    might peak in it. Elsewhere the area between them follows from the slice's two means.
    """
    distribution = distribution or estimate_distribution(samples_df, ordered=[VALUE])
    lower, upper = _cdf_difference_bounds()
    may_cross = (lower < 0) & (upper > 0)
    may_peak = F.greatest(upper, -lower) >= F.max(cdf_gap()).over(
        Window.partitionBy(*keys)
    )
    coarsened_df = coarsen_slices(
        samples_df, keys, SIDES, distribution, may_cross | may_peak
    )
    return compare_distributions(coarsened_df, keys, distribution.cuts)


def compute_max_group_ks(
    samples_df: DataFrame, keys: Sequence[str], known: float | None
) -> float | None:
    """Return the maximum of `known` and every group's `ks`, pruning buckets that can't contain it.

    The first scan builds a fine histogram, which gives the exact CDF gap at the end of each bucket.
    A second scan reads the individual values of buckets that could contain a larger gap, if any.
    """
    bucketed_df = samples_df.withColumn("_step", _log_bucket(VALUE))
    bounds = F.min(VALUE).alias(VALUE), F.max(VALUE).alias("_highest")
    counts_df = bucketed_df.groupBy(*keys, "_step").agg(
        *bounds, *(F.sum(s).alias(s) for s in SIDES)
    )
    cumulative_df = checkpoint_dataframe(
        _accumulate_counts(checkpoint_dataframe(counts_df), keys)
    )
    max_gap = _compute_max_cdf_gap(cumulative_df, known)

    lower, upper = _cdf_difference_bounds()
    may_peak = (F.col(VALUE) < F.col("_highest")) & (
        F.greatest(upper, -lower) > F.lit(max_gap)
    )
    candidates_df = cumulative_df.filter(may_peak)
    num_candidates, min_value, max_value = candidates_df.agg(
        F.count("*"), F.min(VALUE), F.max("_highest")
    ).first()
    if not num_candidates:
        return max_gap
    candidate_ids_df = broadcast_if_small(candidates_df.select("_step"), num_candidates)
    candidate_values_df = bucketed_df.filter(
        F.col(VALUE).between(min_value, max_value)
    ).join(candidate_ids_df, "_step", "semi")
    other_buckets_df = cumulative_df.join(candidate_ids_df, "_step", "anti").select(
        *keys, VALUE, *SIDES
    )
    refined_df = stage_as_parquet(
        sum_weights(candidate_values_df, keys, SIDES).unionByName(other_buckets_df)
    )
    return _compute_max_cdf_gap(_accumulate_counts(refined_df, keys), max_gap)


def _log_bucket(value_col: str) -> Column:
    """Return a finite value's log-scale bucket index, which is monotonically non-decreasing."""
    abs_index = F.floor(
        (F.log2(F.abs(value_col)) + _OCTAVES_BELOW_ONE) * _LOG_BUCKETS_PER_OCTAVE
    )
    return F.coalesce(F.signum(value_col).cast("long") * abs_index, F.lit(0))


def _accumulate_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative weights to materialized value counts, slicing them if too large for one task."""
    cuts = (
        compute_range_cuts(counts_df, VALUE)
        if counts_df.count() > MAX_UNCUT_VALUES
        else []
    )
    return with_cumulative_weights(counts_df, keys, SIDES, cuts)


def _compute_max_cdf_gap(cumulative_df: DataFrame, known: float | None) -> float | None:
    return cumulative_df.agg(F.greatest(F.max(cdf_gap()), F.lit(known))).first()[0]


def compare_distributions(
    samples_df: DataFrame, keys: Sequence[str], cuts: Sequence[float]
) -> DataFrame:
    """Compute both sample counts and distance statistics per group of weighted finite values.

    The statistics are Kolmogorov-Smirnov (`ks`), the area between the CDFs (`wasserstein`), and
    `distance`, which is that area divided by the baseline's standard deviation (`spread`). They are
    null if either sample is empty. Pre-aggregated rows may supply their `variance`. For `cuts`,
    see `with_cumulative_weights`.
    """
    value, baseline = F.col(VALUE), F.col(BASELINE)
    deviation = value - F.try_divide("mass_total", "baseline_total")
    weight_cols = list(SIDES)
    sum_squares = F.sum(F.when(baseline > 0, baseline * deviation * deviation))
    if VARIANCE in samples_df.columns:
        samples_df = samples_df.withColumn(
            "scatter", F.coalesce(baseline * F.col(VARIANCE), F.lit(0.0))
        )
        weight_cols = [*SIDES, "scatter"]
        sum_squares = sum_squares + F.max("scatter_total")
    counts_df = sum_weights(samples_df, keys, weight_cols).withColumn(
        "mass", value * baseline
    )

    variance = F.try_divide(sum_squares, F.sum(baseline))
    interval_width = F.coalesce(value - F.col("previous"), F.lit(0.0))
    return (
        with_cumulative_weights(counts_df, keys, [*weight_cols, "mass"], cuts)
        .groupBy(*keys)
        .agg(
            *(F.sum(side).alias(f"{side}_count") for side in SIDES),
            F.max(cdf_gap()).alias("ks"),
            F.sum(cdf_gap(before_value=True) * interval_width).alias("wasserstein"),
            F.greatest(F.sqrt(variance), F.lit(MIN_SPREAD)).alias("spread"),
        )
        .withColumn("distance", F.col("wasserstein") / F.col("spread"))
    )
