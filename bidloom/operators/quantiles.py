"""Medians and other quantiles, computed without interpolation and ignoring null and NaN.

Spark's exact `percentile` holds every distinct value of a group in a single task's memory. The
exact quantile functions in this module avoid that.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.numeric import present
from bidloom.operators.binning import distinct_cuts, double_array, with_bins
from bidloom.operators.distributions import (
    MAX_UNCUT_VALUES,
    VALUE,
    coarsen_slices,
    with_cumulative_weights,
    unpivot_columns,
    sum_weights,
)
from bidloom.operators.skew import (
    limit_sketch_partitions,
    estimate_distribution,
    compute_range_cuts,
)

MEDIAN = Fraction(1, 2)
_BRACKET_ACCURACY = 2000


def _reaches_quantile_sql(probability: Fraction, weight_col: str) -> str:
    scaled_rank_sql = f"greatest({weight_col}_total * {probability.numerator}, 1)"
    return f"{weight_col}_upto * {probability.denominator} >= {scaled_rank_sql}"


def reaches_quantile(probability: Fraction, weight_col: str) -> Column:
    """Return whether the value is at or above the quantile, using integer arithmetic.

    Applies to the output of `with_cumulative_weights`.
    """
    return F.expr(_reaches_quantile_sql(probability, weight_col))


def quantile_value(probability: Fraction, weight_col: str = "rows") -> Column:
    """Aggregate `with_cumulative_weights` output to the value at rank `ceil(probability * n)`."""
    return F.expr(
        f"min({VALUE}) FILTER (WHERE {_reaches_quantile_sql(probability, weight_col)})"
    )


def approx_median(
    rows: DataFrame, columns: Sequence[str], rel_err: float = 0.001
) -> DataFrame:
    """Compute an approximate `median` and `present` and `missing` counts per `feature` in one pass.

    The median's rank error is at most `rel_err` times the number of non-missing values.
    """
    summary_df = limit_sketch_partitions(rows.select(*columns)).agg(
        *(
            F.struct(
                F.count(present(name)).alias("present"),
                F.count_if(present(name).isNull()).alias("missing"),
                F.percentile_approx(present(name), 0.5, math.ceil(1 / rel_err)).alias(
                    "median"
                ),
            ).alias(name)
            for name in columns
        )
    )
    return unpivot_columns(summary_df, columns).select("feature", f"{VALUE}.*")


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Return each column's values at ranks `ceil(probability * n)`, or an empty list if it has none.

    The first pass brackets each quantile using a sketch with a guaranteed rank error. The second
    counts each distinct value inside the brackets and only bin totals outside them, so only a
    small fraction of the column is shuffled.
    """
    values_df = rows.select(
        *(present(F.col(name).cast("double")).alias(name) for name in columns)
    )
    margin = 2 / _BRACKET_ACCURACY
    probability_bounds = double_array(
        min(max(p + offset, 0), 1)
        for p in probabilities
        for offset in (-margin, margin)
    )
    row_count, *brackets = (
        limit_sketch_partitions(values_df)
        .agg(
            F.count("*"),
            *(
                F.percentile_approx(name, probability_bounds, _BRACKET_ACCURACY)
                for name in columns
            ),
        )
        .first()
    )
    # Equal lower and upper bounds, common with tied values, already give the exact quantile.
    brackets = {name: bounds or [] for name, bounds in zip(columns, brackets)}
    quantiles = {name: bounds[0::2] for name, bounds in brackets.items()}
    brackets = {
        name: bounds
        for name, bounds in brackets.items()
        if bounds[0::2] != bounds[1::2]
    }
    if not brackets:
        return quantiles

    binned_df = _assign_brackets(values_df, brackets)
    counts_df = binned_df.groupBy("feature", "bin", "exact").agg(
        F.min(VALUE).alias(VALUE), F.count("*").alias("rows")
    )
    max_bracketed_values = row_count * len(probabilities) * 3 * margin
    cuts = (
        compute_range_cuts(binned_df, "exact")
        if max_bracketed_values > MAX_UNCUT_VALUES
        else []
    )
    quantiles_df = (
        with_cumulative_weights(counts_df, ["feature"], ["rows"], cuts)
        .groupBy("feature")
        .agg(F.array(*(quantile_value(probability) for probability in probabilities)))
    )
    return quantiles | dict(quantiles_df.collect())


def _assign_brackets(
    values_df: DataFrame, brackets: Mapping[str, list[float]]
) -> DataFrame:
    """Unpivot the columns, adding `bin` and `exact` (the value if inside a bracket, else null)."""
    bin_specs, value_structs = {}, {}
    for name, bounds in brackets.items():
        lower_bounds, upper_bounds = bounds[0::2], bounds[1::2]
        cuts = distinct_cuts(
            [
                *lower_bounds,
                *(math.nextafter(upper, math.inf) for upper in upper_bounds),
            ]
        )
        bracketed_bins = {
            str(bin_index)
            for lower, upper in zip(lower_bounds, upper_bounds)
            for bin_index in range(
                bisect_right(cuts, lower), bisect_right(cuts, upper) + 1
            )
        }
        bin_specs[f"{name}_bin"] = (name, cuts)
        value_structs[name] = F.struct(
            F.col(f"{name}_bin").alias("bin"),
            F.expr(
                f"if(`{name}_bin` IN ({', '.join(bracketed_bins)}), `{name}`, null)"
            ).alias("exact"),
            F.col(name).alias(VALUE),
        )
    unpivoted_df = unpivot_columns(
        with_bins(values_df, bin_specs), value_structs
    ).select("feature", f"{VALUE}.*")
    return unpivoted_df.filter(F.col(VALUE).isNotNull())


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's lower median (2 for [1, 2, 3, 4]), or None if it has no values."""
    quantiles = exact_quantiles(rows, columns, [MEDIAN])
    return {name: values[0] if values else None for name, values in quantiles.items()}


def median_by(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the lower `median` and non-missing count (`rows`) per group.

    Scales to any number of groups of any size.
    """
    values_df = rows.select(*keys, present(column).alias(VALUE)).filter(
        F.col(VALUE).isNotNull()
    )
    distribution = estimate_distribution(values_df, ordered=[VALUE])
    contains_median = reaches_quantile(MEDIAN, "rows") & F.expr(
        "2 * (rows_upto - rows) < rows_total"
    )
    values_df = coarsen_slices(
        values_df.withColumn("rows", F.lit(1)),
        keys,
        ["rows"],
        distribution,
        contains_median,
    )
    return (
        with_cumulative_weights(
            sum_weights(values_df, keys, ["rows"]), keys, ["rows"], distribution.cuts
        )
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), quantile_value(MEDIAN).alias("median"))
    )
