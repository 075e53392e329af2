"""Data drift queries, using the impression archive as the baseline."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.bids import decide_bid
from bidloom.functions.impressions import (
    LABEL_COL,
    NUMERIC_FEATURES,
    PRICE_COL,
    USER_CTR_COL,
)
from bidloom.functions.numeric import is_finite
from bidloom.functions.times import truncate_to_day
from bidloom.jobs.monitoring import run_column_monitor, run_drift_report
from bidloom.operators.bidding import build_serving_features
from bidloom.operators.distributions import VALUE
from bidloom.operators.drift import (
    BINARY_COLUMNS,
    compute_categorical_drift,
    summarize_drift,
    has_drifted,
    compute_histograms,
    compute_numeric_drift,
    compute_range_coverage,
)
from bidloom.operators.features import normalize_case, with_flags
from bidloom.operators.metrics import is_probability
from bidloom.operators.period_drift import (
    approx_ks_by_period,
    detect_binary_drift_by_period,
    detect_numeric_drift_by_period,
)
from bidloom.operators.two_samples import compare_samples, union_samples, side_weights
from bidloom.sources.storage import new_staging_path
from bidloom.sources.tables import load, table_path

CATEGORY_COLUMNS = ("segment", "device_type", "site_category", "hour_of_day", LABEL_COL)
# Features derived from user profiles at serving time, but read from impressions in training.
PROFILE_INPUTS = (
    USER_CTR_COL,
    "intent_electronics",
    "intent_automotive",
    "is_shopping_site",
)


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the baseline and current impressions, adding a `day` column to the latter."""
    current = load(spark, data_dir, "impressions").withColumn(
        "day", truncate_to_day("event_timestamp")
    )
    return load(spark, data_dir, "impression_archive"), current


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift for each model feature, the label and the dataset as a whole."""
    return run_drift_report(
        spark,
        table_path(data_dir, "impression_archive"),
        table_path(data_dir, "impressions"),
        new_staging_path(spark, "drift-report"),
    )


def monitor_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift status and chart data for both tables' columns and flags, except `user_id`."""
    paths = [
        table_path(data_dir, name) for name in ("impression_archive", "impressions")
    ]
    return run_column_monitor(
        spark, *paths, new_staging_path(spark, "column-drift"), ["user_id"]
    )


def numeric_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact Kolmogorov-Smirnov and Wasserstein tests on price and user click-through rate."""
    statistic_cols = ["ks", "p_value", "wasserstein", "distance", "drifted"]
    report = compute_numeric_drift(
        *_load_baseline_and_current(spark, data_dir), NUMERIC_FEATURES
    )
    return report.select("feature", "baseline_count", "current_count", *statistic_cols)


def categorical_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square and Jensen-Shannon tests on the raw categorical columns."""
    baseline, current = (
        normalize_case(df, ["device_type"])
        for df in _load_baseline_and_current(spark, data_dir)
    )
    return compute_categorical_drift(baseline, current, CATEGORY_COLUMNS)


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and current histograms over ten shared bins, for drift charts."""
    return compute_histograms(
        *_load_baseline_and_current(spark, data_dir), NUMERIC_FEATURES
    )


def daily_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feature-level and dataset-level drift for each day."""
    baseline, current = (
        with_flags(df) for df in _load_baseline_and_current(spark, data_dir)
    )
    numeric_drift_df = detect_numeric_drift_by_period(
        baseline, current, NUMERIC_FEATURES, "day"
    )
    binary_drift_df = detect_binary_drift_by_period(
        baseline, current, BINARY_COLUMNS, "day"
    )
    return summarize_drift(numeric_drift_df.unionByName(binary_drift_df), ["day"])


def approx_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily Kolmogorov-Smirnov statistic for each numeric feature in one pass."""
    return approx_ks_by_period(
        *_load_baseline_and_current(spark, data_dir), NUMERIC_FEATURES, "day"
    )


def price_drift_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price drift for each segment and site category pair against its own baseline."""
    keys = ["segment", "site_category"]
    prices = union_samples(
        *_load_baseline_and_current(spark, data_dir), *keys, PRICE_COL
    ).filter(is_finite(PRICE_COL))
    report = compare_samples(prices.withColumnRenamed(PRICE_COL, VALUE), keys)
    return report.drop("wasserstein", "spread").withColumn("drifted", has_drifted())


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and serving distributions of the profile-derived features."""
    training_df = with_flags(load(spark, data_dir, "impression_archive"))
    serving_df = build_serving_features(load(spark, data_dir, "bid_requests"))
    report = compute_range_coverage(
        training_df, serving_df, PROFILE_INPUTS, Fraction(99, 100)
    )
    return report.toDF(
        "feature", "training_mean", "serving_mean", "ks", "above_p99_share"
    )


def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the served probabilities. Requires no labels."""
    scores = load(spark, data_dir, "serving_log").filter(is_probability())
    scores = scores.select(
        truncate_to_day("ts").alias("day"), F.col("proba").alias(VALUE)
    )
    daily_stats_df = scores.groupBy("day").agg(
        F.count("*").alias("scored"),
        F.avg(decide_bid(VALUE).cast("int")).alias("bid_share"),
    )
    # Each score belongs to its own day's current sample and to the next day's baseline.
    samples_df = scores.withColumn("lag", F.explode(F.lit([0, 1]))).withColumns(
        {"day": F.date_add("day", "lag"), **side_weights(F.col("lag") == 1)}
    )
    drift_df = compare_samples(samples_df, ["day"])
    return daily_stats_df.join(drift_df.select("day", "ks", "wasserstein"), "day")
