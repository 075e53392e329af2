"""Queries for user intents and the profiles derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.intent import CATEGORIES, hash_identity
from bidloom.jobs.stores import run_profile_upsert
from bidloom.operators.profiles import (
    compute_audience_sizes,
    build_final_profiles,
    find_saturation_points,
    with_previous_category,
    with_running_profile,
    with_saved_profile,
)
from bidloom.operators.requests import (
    filter_valid_requests,
    find_keyword_matches,
    tag_requests,
)
from bidloom.operators.summaries import find_frequent_values, request_and_user_counts
from bidloom.sources.storage import new_staging_path
from bidloom.sources.tables import load, table_path

HEAVY_HITTER_SHARE = 0.0015


def _load_tagged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_requests(filter_valid_requests(load(spark, data_dir, "bid_requests")))


def tag_request_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every request in the log with its hashed email and the intent of its search query."""
    tagged_df = tag_requests(load(spark, data_dir, "bid_requests"))
    return tagged_df.select("request_id", "ts", "uid", "intent")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's final scores and top category from the full request log."""
    return build_final_profiles(_load_tagged_requests(spark, data_dir))


def running_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's scores and top category after each request, applied in timestamp order."""
    profiles_df = with_running_profile(_load_tagged_requests(spark, data_dir))
    return profiles_df.select("request_id", "uid", *CATEGORIES, "category")


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid request to its user's stored profile without updating the profile."""
    stored_df = load(spark, data_dir, "stored_profiles")
    joined_df = with_saved_profile(_load_tagged_requests(spark, data_dir), stored_df)
    return joined_df.select("request_id", "uid", "known", *CATEGORIES, "category")


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the request log to a copy of the stored profiles as a single batch upsert."""
    return run_profile_upsert(
        spark,
        table_path(data_dir, "bid_requests"),
        new_staging_path(spark, "profiles"),
        seed_path=table_path(data_dir, "stored_profiles"),
    )


def daily_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active users by their top category at the end of each day."""
    return compute_audience_sizes(_load_tagged_requests(spark, data_dir))


def category_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and users per top-category transition, including unchanged categories."""
    profiles_df = with_running_profile(_load_tagged_requests(spark, data_dir))
    return (
        with_previous_category(profiles_df, "from_category")
        .groupBy("from_category", F.col("category").alias("to_category"))
        .agg(*request_and_user_counts())
    )


def profile_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each user's intent score reached the cap and stopped reflecting new requests."""
    return find_saturation_points(_load_tagged_requests(spark, data_dir))


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words matching each keyword to expose false positives such as `scarf` for `car`.

    `overruled` counts the requests assigned to a higher-priority category by another keyword.
    """
    matches_df = find_keyword_matches(
        filter_valid_requests(load(spark, data_dir, "bid_requests"))
    )
    return matches_df.groupBy("keyword", "word", "category").agg(
        *request_and_user_counts("email"),
        F.count_if(F.col("intent") != F.col("category")).alias("overruled"),
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared accounts or bots: all users above 0.2% of requests, none below 0.1%."""
    heavy_hitters_df = find_frequent_values(
        filter_valid_requests(load(spark, data_dir, "bid_requests")),
        "email",
        HEAVY_HITTER_SHARE,
    )
    return heavy_hitters_df.withColumn("email", hash_identity("email")).toDF(
        "uid", "requests", "total"
    )
