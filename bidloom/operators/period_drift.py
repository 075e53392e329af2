"""Drift detection per period (for example, per day) against a single large baseline.

Replicating the baseline for every period would multiply the work by the number of periods, so
these operators compare fixed-size summaries instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.numeric import finite_or_null, is_finite
from bidloom.functions.statistics import js_distance, js_term
from bidloom.operators.binning import double_array, with_bins
from bidloom.operators.distributions import (
    VALUE,
    VARIANCE,
    with_cumulative_weights,
    build_quantile_sketches,
    unpivot_columns,
    evenly_spaced_quantiles,
)
from bidloom.operators.drift import (
    DRIFT_THRESHOLD,
    binary_js_distance,
    has_drifted,
    compute_positive_rates,
)
from bidloom.operators.quantiles import exact_quantiles
from bidloom.operators.skew import (
    broadcast_if_small,
    compute_range_cuts,
    get_slice_count,
)
from bidloom.operators.two_samples import SIDES, compare_distributions, side_weights
from bidloom.sources.storage import checkpoint_dataframe, stage_as_parquet

SUMMARY_BINS = 1024
# Tolerance for floating-point error in the summaries, in baseline standard deviations.
_TOLERANCE = 1e-6


def _values_by_period(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Union and unpivot both inputs, nulling non-finite values. Baseline rows get a null period."""
    combined_df = current_df.select(period_col, *feature_cols).unionByName(
        baseline_df.select(*feature_cols), allowMissingColumns=True
    )
    return unpivot_columns(
        combined_df,
        {name: finite_or_null(F.col(name).cast("double")) for name in feature_cols},
        period_col,
    )


def _pair_with_baseline(
    counts_df: DataFrame, periods_df: DataFrame, period_col: str
) -> DataFrame:
    """Pair current and baseline summaries, weighted by `rows`, per period and feature in `periods_df`."""
    is_baseline = F.col(period_col).isNull()
    weighted_df = counts_df.filter(F.col(VALUE).isNotNull()).withColumns(
        side_weights(is_baseline, "rows")
    )
    replicated_baseline_df = (
        weighted_df.filter(is_baseline).drop(period_col).join(periods_df, "feature")
    )
    return weighted_df.join(periods_df, [period_col, "feature"]).unionByName(
        replicated_baseline_df
    )


def approx_ks_by_period(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Estimate `ks` to within 0.01 per period and feature in one pass, with exact sample sizes."""
    keys = [period_col, "feature"]
    values_df = _values_by_period(baseline_df, current_df, feature_cols, period_col)
    sketches_df = checkpoint_dataframe(
        build_quantile_sketches(values_df, keys, VALUE, count="values")
    )
    baseline_counts_df = sketches_df.filter(F.col(period_col).isNull()).selectExpr(
        "feature", "values AS baseline_count"
    )
    periods_df = sketches_df.filter(F.col(period_col).isNotNull()).selectExpr(
        *keys, "values AS current_count"
    )
    points_df = sketches_df.select(
        *keys,
        F.explode(evenly_spaced_quantiles("sketch", "values")).alias(VALUE),
        F.lit(1).alias("rows"),
    )
    paired_df = _pair_with_baseline(points_df, periods_df.select(*keys), period_col)
    estimates_df = compare_distributions(paired_df, keys, cuts=[]).select(*keys, "ks")
    return (
        periods_df.join(baseline_counts_df, "feature", "left")
        .join(estimates_df, keys, "left")
        .fillna(0, ["baseline_count"])
        .select(*keys, "baseline_count", "current_count", "ks")
    )


def detect_numeric_drift_by_period(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str],
    period_col: str,
    num_bins: int = SUMMARY_BINS,
) -> DataFrame:
    """Return a `drifted` flag per period and feature, based on the exact Wasserstein distance.

    Replacing each value with its bin mean changes the distance by at most the mean absolute
    displacement, which is bounded by the bins' standard deviations. Only estimates within this
    error bound of the threshold are inconclusive, so only those are recomputed from raw values.
    """
    keys = [period_col, "feature"]
    values_df = _values_by_period(baseline_df, current_df, feature_cols, period_col)
    bin_stats_df = checkpoint_dataframe(
        with_bins(
            values_df, {"bin": (VALUE, compute_range_cuts(values_df, VALUE, num_bins))}
        )
        .groupBy(*keys, "bin")
        .agg(
            F.count(VALUE).alias("rows"),
            F.avg(VALUE).alias(VALUE),
            F.var_pop(VALUE).alias(VARIANCE),
        )
    )
    screened_df = checkpoint_dataframe(_prescreen_drift(bin_stats_df, period_col))
    inconclusive_df = screened_df.filter(F.col("drifted").isNull())
    inconclusive_count = inconclusive_df.count()
    conclusive_df = screened_df.filter(F.col("drifted").isNotNull()).drop("spread")
    if inconclusive_count == 0:
        return conclusive_df

    is_baseline = F.col(period_col).isNull()
    mean = F.try_divide(F.sum(F.col("rows") * F.col(VALUE)), F.sum("rows"))
    baseline_means_df = (
        bin_stats_df.filter(is_baseline).groupBy("feature").agg(mean.alias("mean"))
    )
    required_means_df = baseline_means_df.join(inconclusive_df, "feature", "left_semi")
    inconclusive_values_df = values_df.join(
        broadcast_if_small(inconclusive_df, inconclusive_count), keys, "left_semi"
    )
    centered_df = (
        values_df.filter(is_baseline)
        .unionByName(inconclusive_values_df)
        .join(broadcast_if_small(required_means_df, len(feature_cols)), "feature")
        .filter(F.col(VALUE).isNotNull())
        .groupBy(*keys, (F.col(VALUE) - F.col("mean")).alias(VALUE))
        .agg(F.count("*").alias("rows"))
    )
    exact_df = compute_wasserstein_by_period(
        stage_as_parquet(centered_df), period_col
    ).join(inconclusive_df, keys)
    drift_flag = has_drifted(F.col("area") / F.col("spread")).alias("drifted")
    return conclusive_df.unionByName(exact_df.select(*keys, drift_flag))


def compute_wasserstein_by_period(counts_df: DataFrame, period_col: str) -> DataFrame:
    """Compute the exact Wasserstein distance (`area`) from the baseline per period and feature.

    `counts_df` holds value counts in `rows`, with a null period for the baseline. Baseline values
    are never replicated, regardless of the number of periods.

    Each value v in a period spans a range of cumulative probabilities and contributes the integral
    of |Q(u) - v| over that range, where Q is the baseline's quantile function. If M is the integral
    of Q and s is the baseline CDF at v, the integral from s to u is
    sign(u - s) * (M(u) - M(s) - v * (u - s)). Each value therefore needs M at three points, looked
    up for all periods together: one ordered by value and two ordered by cumulative probability.
    """
    keys = [period_col, "feature"]
    is_baseline = F.col(period_col).isNull()
    cuts = compute_range_cuts(counts_df, VALUE)
    cdf_df = with_cumulative_weights(counts_df, keys, ["rows"], cuts).selectExpr(
        *keys,
        VALUE,
        "(rows_upto - rows) / rows_total AS low",
        "rows_upto / rows_total AS high",
        f"if(`{period_col}` IS NULL, rows / rows_total, 0) AS share",
        f"share * {VALUE} AS mass",
        f"{VALUE} - coalesce(previous, 0) AS rise",
    )
    cdf_df = stage_as_parquet(cdf_df)
    baseline_lookup_df = with_cumulative_weights(
        cdf_df, ["feature"], ["share", "mass"], cuts
    ).filter(~is_baseline)
    endpoints_df = baseline_lookup_df.withColumnRenamed(VALUE, "own").selectExpr(
        *keys,
        "own",
        "share_upto",
        "mass_upto",
        f"stack(2, low, -1, high, 1) AS ({VALUE}, sign)",
    )
    # Q is a step function, so M(u) sums height * (u - position) over all steps up to u.
    steps_df = cdf_df.filter(is_baseline).selectExpr(
        "feature", f"low AS {VALUE}", "rise", "rise * low AS moment"
    )
    combined_df = endpoints_df.unionByName(steps_df, allowMissingColumns=True).fillna(
        0, ["rise", "moment"]
    )
    num_slices = get_slice_count(counts_df.sparkSession)
    uniform_cuts = [i / num_slices for i in range(1, num_slices)]
    cdf_diff_sql = f"({VALUE} - share_upto)"
    mass_diff_sql = f"{VALUE} * rise_upto - moment_upto - mass_upto"
    integral_sql = f"signum({cdf_diff_sql}) * ({mass_diff_sql} - own * {cdf_diff_sql})"
    cumulative_df = with_cumulative_weights(
        stage_as_parquet(combined_df), ["feature"], ["rise", "moment"], uniform_cuts
    )
    area = F.expr(f"sum(sign * {integral_sql}) AS area")
    return cumulative_df.filter(~is_baseline).groupBy(*keys).agg(area)


def _prescreen_drift(bin_stats_df: DataFrame, period_col: str) -> DataFrame:
    """Return the baseline `spread` and a `drifted` flag, null if the binned estimate is inconclusive."""
    keys = [period_col, "feature"]
    periods_df = (
        bin_stats_df.filter(F.col(period_col).isNotNull()).select(*keys).distinct()
    )
    paired_df = _pair_with_baseline(bin_stats_df, periods_df, period_col)
    error_terms = (
        f"try_divide(sum({side} * sqrt({VARIANCE})), sum({side}))" for side in SIDES
    )
    error_bounds_df = paired_df.groupBy(*keys).agg(
        F.expr(" + ".join(error_terms)).alias("slack")
    )
    estimates_df = compare_distributions(paired_df, keys, cuts=[]).join(
        error_bounds_df, keys
    )

    margin = finite_or_null(F.abs(F.col("distance") - DRIFT_THRESHOLD))
    is_conclusive = F.col("ks").isNull() | (
        margin > F.col("slack") / F.col("spread") + _TOLERANCE
    )
    drift_flag = F.when(is_conclusive, has_drifted()).alias("drifted")
    return periods_df.join(estimates_df, keys, "left").select(
        *keys, "spread", drift_flag
    )


def detect_binary_drift_by_period(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Return a `drifted` flag per period and binary feature, based on the Jensen-Shannon distance."""
    baseline_rates_df = compute_positive_rates(
        baseline_df, feature_cols
    ).withColumnRenamed(VALUE, "baseline_share")
    distance = binary_js_distance(F.col("baseline_share"), F.col(VALUE))
    return (
        compute_positive_rates(current_df, feature_cols, period_col)
        .join(baseline_rates_df, "feature")
        .select(period_col, "feature", has_drifted(distance).alias("drifted"))
    )


@dataclass(frozen=True)
class BinnedBaseline:
    """A baseline histogram: quantile bin edges (`cuts`) and the fraction in each bin (`shares`).

    A value's bin index is the number of cuts strictly below it. Both fields are empty for an
    empty baseline.
    """

    cuts: Sequence[float]
    shares: Sequence[float]

    @classmethod
    def of(
        cls, baseline_df: DataFrame, feature_col: str, num_bins: int = 10
    ) -> "BinnedBaseline":
        """Build an equal-frequency histogram of a feature's finite values."""
        finite_df = baseline_df.filter(is_finite(feature_col))
        probabilities = [Fraction(i, num_bins) for i in range(1, num_bins)]
        cuts = exact_quantiles(finite_df, [feature_col], probabilities)[feature_col]
        return cls(
            cuts,
            finite_df.agg(_bin_shares(feature_col, cuts)).first()[0] if cuts else [],
        )

    def distance(self, feature_col: str) -> Column:
        """Aggregate a group's finite values into their Jensen-Shannon distance from the baseline."""
        if not self.cuts:
            return F.lit(None).cast("double")
        terms = F.zip_with(
            double_array(self.shares), _bin_shares(feature_col, self.cuts), js_term
        )
        return js_distance(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))


def _bin_shares(feature_col: str, cuts: Sequence[float]) -> Column:
    """Return an aggregate expression for the fraction of values in each bin, as an array."""
    counts_above = [
        "count(*)",
        *(f"count_if(`{feature_col}` > {cut!r}D)" for cut in cuts),
        "0",
    ]
    return F.array(
        *(F.expr(f"({a} - {b}) / count(*)") for a, b in pairwise(counts_above))
    )
