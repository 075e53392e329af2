"""Impression reports: click-through rate (CTR), prices and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.impressions import (
    DEVICES,
    PRICE_COL,
    SEGMENTS,
    SITE_CATEGORIES,
    USER_CTR_COL,
    click_counts,
    click_rate,
    is_labelled,
)
from bidloom.functions.numeric import finite_or_null, holds, is_finite, present
from bidloom.functions.times import truncate_to_day
from bidloom.operators.distributions import (
    merge_sketches,
    build_quantile_sketches,
    sketch_quantiles,
)
from bidloom.operators.features import (
    IMPRESSION_ID,
    impute_median,
    normalize_case,
    with_flags,
)
from bidloom.operators.quantiles import exact_medians, median_by
from bidloom.operators.summaries import click_rates_by_slice
from bidloom.sources.tables import load

ROLLING_DAYS = 7
ROLLING_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _load_priced_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    priced_df = load(spark, data_dir, "impressions").filter(is_finite(PRICE_COL))
    return priced_df.withColumn("day", truncate_to_day("event_timestamp"))


def segment_peak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CTR and mean price (after median imputation) by segment and peak-hour flag."""
    imputed_df = impute_median(load(spark, data_dir, "impressions"), [PRICE_COL])
    group_cols = ["segment", "is_peak_hour"]
    return (
        with_flags(imputed_df)
        .groupBy(*group_cols)
        .agg(*click_counts(), F.avg(finite_or_null(PRICE_COL)).alias("mean_cpm"))
        .select(
            *group_cols, "impressions", "clicks", click_rate().alias("ctr"), "mean_cpm"
        )
    )


def ctr_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and CTR overall and by segment, device and site category."""
    impressions = normalize_case(load(spark, data_dir, "impressions"), ["device_type"])
    return click_rates_by_slice(
        impressions, ["segment", "device_type", "site_category"]
    )


def median_price_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median prices by day, peak-hour flag and mobile flag.

    `premium` is the ratio of each group's median to the overall median.
    """
    priced_df = with_flags(_load_priced_impressions(spark, data_dir))
    overall_median = F.lit(exact_medians(priced_df, [PRICE_COL])[PRICE_COL]).cast(
        "double"
    )
    return (
        median_by(priced_df, ["day", "is_peak_hour", "is_mobile"], PRICE_COL)
        .withColumnsRenamed({"rows": "prices", "median": "median_cpm"})
        .withColumn("premium", F.try_divide("median_cpm", overall_median))
    )


def approx_rolling_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles over a trailing 7-day window, within 1% rank error.

    Each price is added to one daily sketch. Only the sketches are replicated and merged per window.
    """
    priced_df = _load_priced_impressions(spark, data_dir).withColumnRenamed(
        "day", "own_day"
    )
    daily_sketches = build_quantile_sketches(
        priced_df, ["own_day"], PRICE_COL, count="prices"
    )
    window_ends = F.sequence("own_day", F.date_add("own_day", ROLLING_DAYS - 1))
    rolling_df = (
        daily_sketches.withColumn("day", F.explode(window_ends))
        .groupBy("day")
        .agg(
            F.max("own_day").alias("last_day"),
            F.sum("prices").alias("prices"),
            sketch_quantiles(
                merge_sketches("sketch"), ROLLING_QUANTILES.values()
            ).alias("found"),
        )
    )
    quantile_cols = [
        F.col("found")[i].alias(name) for i, name in enumerate(ROLLING_QUANTILES)
    ]
    return rolling_df.filter("last_day = day").select("day", "prices", *quantile_cols)


def impression_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily duplicates and data quality issues that the feature pipeline would mask."""
    day = truncate_to_day("event_timestamp")
    quality_flags = {
        "late": truncate_to_day("logged_at") > day,
        "missing_price": present(PRICE_COL).isNull(),
        "missing_ctr": present(USER_CTR_COL).isNull(),
        "unlabelled": ~holds(is_labelled()),
        "bad_hour": ~holds(F.col("hour_of_day").between(0, 23)),
        "bad_segment": ~holds(F.col("segment").isin(*SEGMENTS)),
        "bad_device": ~holds(F.lower("device_type").isin(*DEVICES)),
        "bad_site": ~holds(F.col("site_category").isin(*SITE_CATEGORIES)),
    }
    return (
        load(spark, data_dir, "impressions")
        .withColumns({"day": day, **quality_flags})
        .groupBy(IMPRESSION_ID, "day", *quality_flags)
        .agg(F.count("*").alias("copies"))
        .groupBy("day")
        .agg(
            F.sum("copies").alias("delivered"),
            F.count("*").alias("impressions"),
            *(F.count_if(flag).alias(flag) for flag in quality_flags),
        )
    )
