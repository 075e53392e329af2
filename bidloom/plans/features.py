"""Feature engineering and training data preparation queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.impressions import LABEL_COL, NUMERIC_FEATURES
from bidloom.functions.numeric import flag, present
from bidloom.functions.times import timestamp_ntz_literal
from bidloom.jobs.features import (
    run_daily_load,
    run_feature_build,
    run_matrix_export,
    run_synthesis,
)
from bidloom.operators.features import (
    IMPRESSION_ID,
    deduplicate_impressions,
    drop_unlabeled,
    fill_missing,
)
from bidloom.operators.history import compute_prior_click_rates
from bidloom.operators.quantiles import approx_median, exact_medians
from bidloom.operators.sampling import is_held_out, sample_fraction, stored_row_keys
from bidloom.sources.storage import new_staging_path, stage_as_parquet
from bidloom.sources.synthetic import DEFAULT_ROWS
from bidloom.sources.tables import load, table_path

TRAINING_CUTOFF = datetime(2025, 11, 24)


def synthesize_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic impressions with known click rates, at least as many as in the archive."""
    num_rows = max(DEFAULT_ROWS, load(spark, data_dir, "impression_archive").count())
    return run_synthesis(spark, num_rows, output_path=new_staging_path(spark, "raw"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's feature table: imputed price, CTR, five flags, label and load time."""
    raw_path = table_path(data_dir, "impression_archive")
    return run_feature_build(spark, raw_path, new_staging_path(spark, "features"))


def load_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily feature table incrementally, imputing missing values from the archive."""
    return run_daily_load(
        spark,
        table_path(data_dir, "impressions"),
        table_path(data_dir, "impression_archive"),
        new_staging_path(spark, "daily-features"),
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled impression as an imputed seven-feature vector and a label."""
    source_path = table_path(data_dir, "impressions")
    return run_matrix_export(spark, source_path, new_staging_path(spark, "matrix"))


def backfill_historical_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each impression's historical CTR from its user's earlier impressions."""
    return compute_prior_click_rates(load(spark, data_dir, "impressions"))


def impute_from_training_period(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing numeric features with training-period medians to avoid data leakage."""
    features_df = stage_as_parquet(
        deduplicate_impressions(
            load(spark, data_dir, "impressions"),
            (F.col("event_timestamp") < timestamp_ntz_literal(training_ends)).alias(
                "is_training"
            ),
            *NUMERIC_FEATURES,
            sum(flag(present(name).isNull()) for name in NUMERIC_FEATURES).alias(
                "gaps"
            ),
        )
    )
    return fill_missing(
        features_df, exact_medians(features_df.filter("is_training"), NUMERIC_FEATURES)
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's missing count and approximate median in a single pass."""
    return approx_median(load(spark, data_dir, "impressions"), NUMERIC_FEATURES)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled impression to the `train` or `test` split used in training."""
    labeled_df = deduplicate_impressions(
        drop_unlabeled(load(spark, data_dir, "impressions")), LABEL_COL
    )
    subset = F.when(is_held_out([IMPRESSION_ID]), "test").otherwise("train")
    return labeled_df.withColumn("subset", subset)


def sample_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 50% sample of the archive as a smaller drift baseline."""
    archive_df = load(spark, data_dir, "impression_archive")
    return sample_fraction(archive_df, stored_row_keys(archive_df))
