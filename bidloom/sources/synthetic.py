"""Synthetic impressions with known click rates, for testing pipeline stages at any scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.impressions import (
    LABEL_COL,
    PRICE_COL,
    SITE_CATEGORIES,
    USER_CTR_COL,
    peak_hour_flag,
)
from bidloom.functions.numeric import DEFAULT_SEED, uniform

DEFAULT_ROWS = 100_000

# Distribution parameters for the generated traffic. Ranges are half-open: [low, high).
USER_ID_RANGE = (100_000, 999_999)
SEGMENT_SHARES = {"electronics": 0.2, "automotive": 0.2, "general": 0.6}
SEGMENT_CTR_RANGES = {
    "electronics": (0.05, 0.15),
    "automotive": (0.03, 0.10),
    "general": (0.001, 0.001),
}
DEVICE_VARIANTS = ("MOBILE", "mobile", "Desktop", "tablet")
PRICE_RANGE = (1.0, 5.0)
MISSING_PRICE_RATE = 0.05
CLICKS_PER_CTR = 0.7
PEAK_HOUR_LIFT = 0.02


def generate_impressions(
    spark: SparkSession,
    num_rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate raw impressions. Each row depends only on its `impression_id` and the seed."""

    def sample_uniform(salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        return uniform(seed, salt, "impression_id") * (high - low) + low

    def sample_choice(salt: str, choices: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(choices)), sample_uniform(salt, 0, len(choices)).cast("int")
        )

    segment_cases, cumulative_share = [], 0.0
    for segment, share in SEGMENT_SHARES.items():
        cumulative_share += share
        segment_cases.append(F.when(F.col("_segment_draw") < cumulative_share, segment))
    ctr_cases = [
        F.when(F.col("segment") == segment, sample_uniform("ctr", *ctr_range))
        for segment, ctr_range in SEGMENT_CTR_RANGES.items()
    ]
    click_prob = (
        F.col(USER_CTR_COL) * CLICKS_PER_CTR
        + peak_hour_flag("hour_of_day") * PEAK_HOUR_LIFT
    )
    return (
        spark.range(0, num_rows, numPartitions=partitions)
        .toDF("impression_id")
        .withColumn("_segment_draw", sample_uniform("segment"))
        .select(
            "impression_id",
            F.floor(sample_uniform("user", *USER_ID_RANGE)).alias("user_id"),
            F.coalesce(*segment_cases).alias("segment"),
            sample_choice("device", DEVICE_VARIANTS).alias("device_type"),
            sample_choice("site", SITE_CATEGORIES).alias("site_category"),
            F.floor(sample_uniform("hour", 0, 24)).alias("hour_of_day"),
            F.when(
                sample_uniform("gap") >= MISSING_PRICE_RATE,
                sample_uniform("price", *PRICE_RANGE),
            ).alias(PRICE_COL),
        )
        .withColumn(USER_CTR_COL, F.coalesce(*ctr_cases))
        .withColumn(LABEL_COL, (sample_uniform("click") < click_prob).cast("long"))
    )
