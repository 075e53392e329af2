"""Drift detection and histograms for the columns that two DataFrames share."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from bidloom.functions.numeric import is_finite, named
from bidloom.functions.statistics import js_distance, js_term
from bidloom.operators.distributions import VALUE
from bidloom.operators.drift import DRIFT_THRESHOLD, has_drifted
from bidloom.operators.features import METADATA_COLUMNS, columns_except
from bidloom.operators.skew import broadcast_if_small, compute_range_cuts
from bidloom.operators.summaries import sum_columns
from bidloom.operators.two_samples import SIDES, compare_distributions, side_weights
from bidloom.sources.storage import checkpoint_dataframe, stage_as_parquet

_CATEGORY = "category"


def compute_column_drift(
    baseline: DataFrame,
    current: DataFrame,
    metadata_cols: Collection[str] = METADATA_COLUMNS,
    threshold: float = DRIFT_THRESHOLD,
    bins: int = 10,
) -> DataFrame:
    """Return both samples' counts and the drift result per shared column and non-empty `bucket`.

    A column that is floating-point in either sample is compared on its finite values, using the
    Wasserstein distance in baseline standard deviations, and bucketed into equal-width bins. Other
    columns use the Jensen-Shannon distance, with one bucket per value, including null. Each input
    is scanned once, and a column may have as many distinct values as rows.
    """
    features = [
        name
        for name in columns_except(baseline, metadata_cols)
        if name in current.columns
    ]
    if not features:
        raise ValueError("The tables share no column to monitor")
    counts = stage_as_parquet(_count_values(baseline, current, features))
    totals = [F.sum(side).alias(f"all_{side}") for side in SIDES]
    feature_stats = counts.groupBy("place").agg(
        F.min(VALUE).alias("low"), F.max(VALUE).alias("high"), *totals
    )
    counts_with_stats = counts.join(
        broadcast_if_small(checkpoint_dataframe(feature_stats), len(features)), "place"
    )

    numeric_counts = counts.filter(F.col(VALUE).isNotNull())
    numeric_drift = compare_distributions(
        numeric_counts, ["place"], compute_range_cuts(numeric_counts, VALUE)
    )
    js_terms = js_term(*(F.try_divide(side, f"all_{side}") for side in SIDES))
    categorical_drift = (
        counts_with_stats.filter(F.col(VALUE).isNull())
        .groupBy("place")
        .agg(js_distance(F.sum(js_terms)))
    )
    distances = checkpoint_dataframe(
        numeric_drift.select("place", "distance").union(categorical_drift)
    )
    return (
        counts_with_stats.groupBy("place", _bucket(bins).alias("bucket"))
        .agg(*sum_columns(*SIDES))
        .join(broadcast_if_small(distances, len(features)), "place")
        .select(
            F.get(F.lit(features), "place").alias("feature"),
            "bucket",
            *(F.col(side).alias(f"{side}_count") for side in SIDES),
            "distance",
            has_drifted(threshold=threshold).alias("drifted"),
        )
    )


def _count_values(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count each sample's rows by feature index (`place`) and numeric `value` or category."""

    def build_entry(name: str) -> Column:
        dtypes = (df.schema[name].dataType for df in (baseline, current))
        is_float = any(isinstance(dtype, (FloatType, DoubleType)) for dtype in dtypes)
        value, category = (
            (named(name), F.lit(None)) if is_float else (F.lit(None), named(name))
        )
        return F.struct(
            value.try_cast("double").alias(VALUE),
            category.cast("string").alias(_CATEGORY),
            F.lit(is_float).alias("is_number"),
        )

    entries = F.posexplode(F.array(*map(build_entry, features))).alias("place", "entry")
    baseline_entries, current_entries = (
        df.select(entries).withColumns(side_weights(F.lit(is_baseline)))
        for df, is_baseline in [(baseline, True), (current, False)]
    )
    combined_df = baseline_entries.union(current_entries).select(
        "place", "entry.*", *SIDES
    )
    valid_df = combined_df.filter(~F.col("is_number") | is_finite(VALUE))
    return valid_df.groupBy("place", VALUE, _CATEGORY).agg(*sum_columns(*SIDES))


def _bucket(bins: int) -> Column:
    value, low = F.col(VALUE), F.col("low")
    scaled_value = F.coalesce(
        F.try_divide(bins * (value - low), F.col("high") - low), F.lit(0)
    )
    bin_label = F.floor(F.least(scaled_value, F.lit(bins - 1))).cast("string")
    return F.when(value.isNull(), F.col(_CATEGORY)).otherwise(bin_label)
