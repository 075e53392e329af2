"""Online and point-in-time queries for the user feature view."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.impressions import LABEL_COL
from bidloom.functions.times import truncate_to_day, epoch_micros
from bidloom.jobs.stores import run_materialization
from bidloom.operators.feature_views import (
    USER_AD_CONTEXT,
    apply_feature_view,
    get_features_as_of,
    online_join,
    point_in_time_join,
    with_prior_features,
)
from bidloom.operators.features import IMPRESSION_ID, drop_unlabeled, with_flags
from bidloom.operators.timelines import as_of_join
from bidloom.sources.storage import new_staging_path
from bidloom.sources.tables import load, table_path

VIEW = USER_AD_CONTEXT
SNAPSHOT_TIME = datetime(2025, 11, 24)


def _load_view_rows(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return apply_feature_view(
        with_flags(load(spark, data_dir, "impressions")), VIEW, keep
    )


def feature_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline table: deduplicated impressions of known users, in the view's schema."""
    return (
        _load_view_rows(spark, data_dir)
        .dropna(subset=[VIEW.entity])
        .dropDuplicates([VIEW.row_id])
    )


def materialize_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest impression into a copy of the online store and return it."""
    store_df = run_materialization(
        spark,
        table_path(data_dir, "impressions"),
        new_staging_path(spark, "online-store"),
        seed_path=table_path(data_dir, "online_features"),
    )
    return store_df.select(VIEW.entity, VIEW.time, *VIEW.fields, VIEW.row_id)


def online_snapshot(
    spark: SparkSession, data_dir: str, at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each user's latest unexpired feature values as of `at`."""
    snapshot_df = get_features_as_of(_load_view_rows(spark, data_dir), VIEW, at)
    return snapshot_df.select(VIEW.entity, VIEW.row_id, VIEW.time, *VIEW.fields)


def online_feature_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup to the online store, with a status that explains any miss."""
    lookups_df = load(spark, data_dir, "feature_lookups")
    joined_df = online_join(
        lookups_df, load(spark, data_dir, "online_features"), VIEW, "lookup_id"
    )
    return joined_df.select(*lookups_df.columns, "status", *VIEW.fields)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup to its user's feature values as of the lookup timestamp."""
    lookups_df = load(spark, data_dir, "feature_lookups")
    return point_in_time_join(
        lookups_df, _load_view_rows(spark, data_dir), VIEW
    ).select(
        *lookups_df.columns,
        VIEW.row_id,
        F.col(VIEW.time).alias("feature_ts"),
        *VIEW.fields,
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labeled impression to its user's feature values from strictly before it."""
    joined_df = with_prior_features(
        _load_view_rows(spark, data_dir, LABEL_COL), VIEW, "source"
    )
    return drop_unlabeled(joined_df).select(
        IMPRESSION_ID,
        LABEL_COL,
        F.col(f"source.{VIEW.row_id}").alias("source_id"),
        *(f"source.{name}" for name in VIEW.fields),
    )


def feature_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookups with fresh, expired or missing features, to help tune the TTL."""
    events_df = load(spark, data_dir, "impressions").select(VIEW.entity, VIEW.time)
    lookups_df = load(spark, data_dir, "feature_lookups")
    feature_ts = F.col(f"match.{VIEW.time}")
    is_fresh = VIEW.is_live(feature_ts, "ts")
    age_seconds = (epoch_micros("ts") - epoch_micros(feature_ts)) / 1e6
    return (
        as_of_join(lookups_df, events_df, VIEW.entity, "ts", VIEW.time)
        .groupBy(truncate_to_day("ts").alias("day"))
        .agg(
            F.count("*").alias("lookups"),
            F.count_if(is_fresh).alias("fresh"),
            F.count_if(~is_fresh).alias("expired"),
            F.count_if(feature_ts.isNull()).alias("unseen"),
            F.avg(F.when(is_fresh, age_seconds)).alias("mean_age_seconds"),
        )
    )
