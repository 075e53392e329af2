"""Queries for making bid decisions and reporting on the live service's decisions."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidloom.functions.bids import decide_bid, total_spend, win_rate
from bidloom.functions.impressions import (
    MODEL_FEATURES,
    click_counts,
    click_rate,
    is_click,
)
from bidloom.functions.payloads import ERROR
from bidloom.functions.times import truncate_to_day
from bidloom.jobs.bidding import run_bidding, run_validation
from bidloom.models.registry import Registry
from bidloom.operators.bidding import (
    build_dashboard,
    build_serving_features,
    with_bid_response,
)
from bidloom.operators.binning import with_bins
from bidloom.operators.distributions import sketch_merge_salt
from bidloom.operators.summaries import (
    request_and_user_counts,
    compute_subtotals,
    sum_columns,
)
from bidloom.sources.storage import join_path, new_staging_path
from bidloom.sources.tables import load, table_path

THRESHOLD_PERCENTS = range(101)
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
REACH_SKETCH_BITS = 14


def _load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_bid_response(load(spark, data_dir, "serving_log")).withColumn(
        "day", truncate_to_day("ts")
    )


def validate_bid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's decoded email and query, or the reason it was quarantined."""
    output_path = join_path(new_staging_path(spark, "validation"), "requests")
    requests, quarantine_df = run_validation(
        spark, table_path(data_dir, "bid_payloads"), output_path
    )
    decoded_df = requests.select(
        F.col("request_id").alias("payload_id"), "email", "query"
    )
    return decoded_df.unionByName(
        quarantine_df.select("payload_id", ERROR), allowMissingColumns=True
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven model features for each valid request, starting from the saved profiles."""
    saved_profiles = load(spark, data_dir, "stored_profiles")
    features_df = build_serving_features(
        load(spark, data_dir, "bid_requests"), saved_profiles
    )
    return features_df.select("request_id", *MODEL_FEATURES)


def serve_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid decision for each valid logged request, using the latest finished model."""
    output_path = join_path(new_staging_path(spark, "bidding"), "decisions")
    return run_bidding(
        spark, table_path(data_dir, "bid_requests"), data_dir, output_path
    )


def serve_bids_from_saved_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve bids like `serve_bids`, but resume from saved user profiles as a recurring job does."""
    return run_bidding(
        spark,
        requests_path=table_path(data_dir, "bid_requests"),
        registry_path=data_dir,
        output_path=join_path(new_staging_path(spark, "bidding"), "decisions"),
        profiles_path=table_path(data_dir, "stored_profiles"),
    )


def bid_changes_between_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and users by category and by the previous and latest models' decisions."""
    new_model, old_model = Registry(spark, data_dir).newest_models(2)
    return (
        build_serving_features(load(spark, data_dir, "bid_requests"))
        .withColumns(
            {
                "old_bid": decide_bid(old_model.proba()),
                "new_bid": decide_bid(new_model.proba()),
            }
        )
        .groupBy("category", "old_bid", "new_bid")
        .agg(*request_and_user_counts())
    )


def decide_and_price_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid decision, price and ad markup for each scored auction."""
    return _load_decisions(spark, data_dir).select("auction_id", "bid", "price", "adm")


def bid_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest decisions formatted for display, with the overall metrics on each row."""
    return build_dashboard(_load_decisions(spark, data_dir))


def daily_bid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up auctions, bids, spend and cost per click by day and category, by day, and overall."""
    base_agg_df = (
        _load_decisions(spark, data_dir)
        .groupBy("day", "category")
        .agg(
            F.count("*").alias("total"),
            F.count_if("bid").alias("bids"),
            total_spend("bid").alias("spend"),
            F.count_if(F.col("bid") & is_click()).alias("clicks"),
        )
    )
    grouping_sets = [["day", "category"], ["day"], []]
    # Prices are per thousand impressions (CPM).
    cost_per_click = F.try_divide("spend", 1000 * F.col("clicks")).alias(
        "cost_per_click"
    )
    return compute_subtotals(
        base_agg_df, grouping_sets, sum_columns("total", "bids", "spend", "clicks")
    ).select(
        *grouping_sets[0],
        "total",
        "bids",
        win_rate().alias("win_rate"),
        "spend",
        "clicks",
        cost_per_click
    )


def bid_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bids, spend and clicks that each whole-percent bid threshold would have produced.

    Each auction is counted once, at the highest threshold it exceeds, or at -1 if it exceeds none.
    A descending cumulative sum over those 102 rows then gives the metrics for every threshold.
    """
    cuts = [math.nextafter(percent / 100, math.inf) for percent in THRESHOLD_PERCENTS]
    highest_exceeded = (F.coalesce("cleared", F.lit(0)) - 1).alias("threshold_pct")
    bin_totals_df = (
        with_bins(load(spark, data_dir, "serving_log"), {"cleared": ("proba", cuts)})
        .groupBy(highest_exceeded)
        .agg(*click_counts(), total_spend(F.lit(True)).alias("spend"))
        .withColumnRenamed("impressions", "bids")
    )
    thresholds_df = spark.range(-1, len(cuts), numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    descending_window = Window.orderBy(F.desc("threshold_pct"))
    metric_cols = ("bids", "labelled", "clicks", "spend")
    cumulative_sums = {
        name: F.sum(name).over(descending_window) for name in metric_cols
    }
    return (
        thresholds_df.join(bin_totals_df, "threshold_pct", "left")
        .fillna(0)
        .withColumns(
            {
                **cumulative_sums,
                "all_clicks": F.sum("clicks").over(Window.partitionBy()),
            }
        )
        .filter("threshold_pct >= 0")
        .select(
            "threshold_pct",
            "bids",
            "spend",
            "clicks",
            click_rate().alias("click_rate"),
            F.try_divide("clicks", "all_clicks").alias("click_share"),
        )
    )


def approx_bid_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids and estimate distinct users reached, by day and category and in total.

    HyperLogLog sketches of the users are built once per day and category, then merged for totals.
    """
    base_agg_df = (
        _load_decisions(spark, data_dir)
        .filter("bid")
        .groupBy("day", "category", sketch_merge_salt())
        .agg(
            F.count("*").alias("bids"),
            F.hll_sketch_agg(F.xxhash64("uid"), REACH_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("day", "category")
        .agg(*sum_columns("bids"), F.hll_union_agg("sketch").alias("sketch"))
    )
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
    grouping_sets = [["day", "category"], ["day"], ["category"], []]
    return compute_subtotals(
        base_agg_df, grouping_sets, [*sum_columns("bids"), approx_users]
    )
