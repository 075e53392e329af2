"""Batch jobs that generate synthetic impressions and build feature tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from bidloom.functions.impressions import PRICE_COL
from bidloom.functions.numeric import DEFAULT_SEED
from bidloom.jobs.defaults import FEATURES_PATH, RAW_PATH
from bidloom.operators.features import (
    IMPRESSION_ID,
    build_event_features,
    build_feature_table,
    build_feature_vectors,
)
from bidloom.operators.quantiles import exact_medians
from bidloom.sources.daily_table import DailyTable
from bidloom.sources.replay import split_by_calendar_period
from bidloom.sources.schemas import EVENT_FEATURES, IMPRESSIONS, RAW_IMPRESSIONS
from bidloom.sources.synthetic import DEFAULT_ROWS, generate_impressions
from bidloom.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


def run_synthesis(
    spark: SparkSession,
    rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
    output_path: str = RAW_PATH,
) -> DataFrame:
    """Generate synthetic raw impressions with known click rates and overwrite the output table."""
    return write_table(generate_impressions(spark, rows, seed), output_path)


def run_feature_build(
    spark: SparkSession, raw_path: str = RAW_PATH, output_path: str = FEATURES_PATH
) -> DataFrame:
    """Build features from raw impressions and overwrite the feature table."""
    features = build_feature_table(read_table(spark, raw_path, RAW_IMPRESSIONS))
    return write_table(features, output_path, protect=[raw_path])


def run_matrix_export(
    spark: SparkSession, impressions_path: str, output_path: str
) -> DataFrame:
    """Export labelled impressions as framework-agnostic feature vectors, with feature names."""
    vectors = build_feature_vectors(read_table(spark, impressions_path, IMPRESSIONS))
    return write_table(vectors, output_path, protect=[impressions_path])


def get_baseline_median_price(spark: SparkSession, baseline_path: str) -> float | None:
    """Return the baseline's median price, an imputation value that is independent of batching."""
    return exact_medians(
        read_table(spark, baseline_path, RAW_IMPRESSIONS), [PRICE_COL]
    )[PRICE_COL]


def daily_feature_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the feature table keyed by impression id and partitioned by event date."""
    return DailyTable(spark, path, EVENT_FEATURES, IMPRESSION_ID)


def run_daily_load(
    spark: SparkSession,
    impressions_path: str,
    baseline_path: str,
    output_path: str,
    days_per_load: int = 7,
) -> DataFrame:
    """Incrementally merge impressions into the daily feature table, batched by arrival time.

    Late-arriving rows go to their event date's partition, and duplicates are dropped. Batches
    align with calendar periods, so completed loads are skipped even if the log has grown.
    """
    impressions = read_table(spark, impressions_path, IMPRESSIONS)
    fill_price = get_baseline_median_price(spark, baseline_path)
    table = daily_feature_table(spark, output_path)
    for load_name, batch in split_by_calendar_period(
        impressions, "logged_at", days_per_load
    ).items():
        was_merged = table.load(build_event_features(batch, fill_price), load_name)
        logger.info("%s the load %s", "Merged" if was_merged else "Skipped", load_name)
    return table.read()
