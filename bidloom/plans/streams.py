"""Backfill the streaming jobs from stored logs.

Each log is replayed in batches, with the stream restarting from its checkpoint between batches.
Each query returns the job's output table after all input has been processed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.impressions import PRICE_COL
from bidloom.jobs.features import get_baseline_median_price, daily_feature_table
from bidloom.jobs.shared_bidding import SHARED_DECISIONS_SCHEMA, run_shared_bidding
from bidloom.jobs.stores import online_store
from bidloom.operators.bidding import DECISION_COLUMNS
from bidloom.operators.feature_views import USER_AD_CONTEXT
from bidloom.operators.period_drift import BinnedBaseline
from bidloom.sources.replay import replay
from bidloom.sources.schemas import PROFILES_SCHEMA
from bidloom.sources.storage import join_path, new_staging_path
from bidloom.sources.tables import load, read_or_empty, read_table, table_path
from bidloom.streaming.bidding import (
    get_bid_counters_table,
    get_recent_decisions_table,
    start_bid_counters,
    start_bidding,
    start_newest_decisions,
    start_shared_bidding,
)
from bidloom.streaming.impressions import (
    get_hourly_ctr_table,
    get_price_alerts_table,
    start_feature_build,
    start_hourly_ctr,
    start_online_features,
    start_price_alerts,
)
from bidloom.streaming.profiles import (
    PROFILE_HISTORY_SCHEMA,
    get_current_profiles_table,
    start_profile_history,
    start_profile_store,
)

ARRIVAL_ORDER = {
    "impressions": "impression_id",
    "bid_payloads": "payload_id",
    "bid_requests": "request_id",
    "serving_log": "auction_id",
}


def _backfill(
    spark: SparkSession,
    data_dir: str,
    log: str,
    job: Callable[..., StreamingQuery],
    **options,
) -> str:
    """Replay a log through a streaming job in a new workspace and return the output path."""
    workspace = new_staging_path(spark, "stream")
    paths = {
        f"{name}_path": join_path(workspace, name)
        for name in ("source", "output", "checkpoint")
    }
    replay(
        load(spark, data_dir, log),
        ARRIVAL_ORDER[log],
        paths["source_path"],
        lambda: job(spark, **paths, **options),
    )
    return paths["output_path"]


def stream_serve_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bid decisions for the raw payloads, updating profiles in arrival order."""
    output_path = _backfill(
        spark, data_dir, "bid_payloads", start_bidding, registry_path=data_dir
    )
    return read_table(spark, output_path).select("payload_id", *DECISION_COLUMNS)


def bid_with_shared_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two batches, then a stream, on one profile store and return decisions and scores."""
    workspace = new_staging_path(spark, "shared-bidding")
    paths = {f"{name}_path": join_path(workspace, name) for name in ("store", "output")}
    paths |= {
        "registry_path": data_dir,
        "seed_path": table_path(data_dir, "stored_profiles"),
    }
    midpoint = F.expr("min(request_id) div 2 + max(request_id) div 2")
    for until_id in (
        load(spark, data_dir, "bid_requests").agg(midpoint).first()[0],
        None,
    ):
        run_shared_bidding(
            spark, table_path(data_dir, "bid_requests"), until_id=until_id, **paths
        )

    source_path = join_path(workspace, "inbox")
    checkpoint_path = join_path(workspace, "checkpoint")
    start_stream = partial(
        start_shared_bidding,
        spark,
        source_path,
        checkpoint_path=checkpoint_path,
        **paths,
    )
    replay(
        load(spark, data_dir, "bid_payloads"), "payload_id", source_path, start_stream
    )
    decisions = read_or_empty(spark, paths["output_path"], SHARED_DECISIONS_SCHEMA)
    return decisions.select(
        "source", "arrival_id", *PROFILES_SCHEMA.names, "category", "proba", "bid"
    )


def stream_running_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's profile scores after each valid request, applied in arrival order."""
    output_path = _backfill(spark, data_dir, "bid_requests", start_profile_history)
    return read_table(spark, output_path, PROFILE_HISTORY_SCHEMA)


def stream_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profiles table, seeded from the stored profiles."""
    seed_path = table_path(data_dir, "stored_profiles")
    output_path = _backfill(
        spark, data_dir, "bid_requests", start_profile_store, seed_path=seed_path
    )
    return get_current_profiles_table(spark, output_path).read()


def stream_bid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's auction count, bid count and win rate, per category and overall."""
    output_path = _backfill(spark, data_dir, "serving_log", start_bid_counters)
    return get_bid_counters_table(spark, output_path).read()


def stream_recent_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent bid decisions for monitoring."""
    output_path = _backfill(spark, data_dir, "serving_log", start_newest_decisions)
    return get_recent_decisions_table(spark, output_path).read()


def stream_build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated impression features, imputing missing prices with the archive median."""
    median_price = get_baseline_median_price(
        spark, table_path(data_dir, "impression_archive")
    )
    output_path = _backfill(
        spark, data_dir, "impressions", start_feature_build, fill_price=median_price
    )
    return daily_feature_table(spark, output_path).read().drop("day")


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest features, with a `live` flag as of the store's latest timestamp."""
    view = USER_AD_CONTEXT
    output_path = _backfill(spark, data_dir, "impressions", start_online_features)
    features_df = online_store(spark, output_path).read()
    is_live = view.is_live(view.time, features_df.agg(F.max(view.time)).scalar())
    return features_df.select(
        view.entity, view.row_id, view.time, *view.fields, is_live.alias("live")
    )


def stream_hourly_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct impression counts and CTR per hour and segment, including late data."""
    output_path = _backfill(spark, data_dir, "impressions", start_hourly_ctr)
    return get_hourly_ctr_table(spark, output_path).read()


def stream_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's price distribution with the archive's deciles and flag drift."""
    baseline = BinnedBaseline.of(load(spark, data_dir, "impression_archive"), PRICE_COL)
    output_path = _backfill(
        spark, data_dir, "impressions", start_price_alerts, baseline=baseline
    )
    return get_price_alerts_table(spark, output_path).read()
