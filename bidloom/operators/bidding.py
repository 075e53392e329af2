"""Bid decisions and reporting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.bids import (
    BID_MARKUP,
    BID_THRESHOLD,
    CREATIVE_TEMPLATE,
    decide_bid,
    format_percent,
    compute_bid_price,
    render_creative,
    win_rate,
)
from bidloom.functions.impressions import PRICE_COL, USER_CTR_COL, peak_hour_flag
from bidloom.functions.intent import AUTOMOTIVE, CATEGORIES, ELECTRONICS, GENERAL
from bidloom.functions.numeric import flag
from bidloom.operators.profiles import to_start_scores, with_running_profile
from bidloom.operators.requests import filter_valid_requests, tag_requests
from bidloom.sources.storage import stage_as_parquet

# Requests have no price or device information, so the model uses these defaults.
DEFAULT_PRICE = 2.5
DEFAULT_IS_MOBILE = 1
DASHBOARD_ROW_LIMIT = 15
DECISION_IDS = ("payload_id", "request_id", "arrival_id")
DECISION_COLUMNS = ("ts", "uid", "category", "proba", "bid", "price", "adm")


@dataclass(frozen=True)
class BidPolicy:
    """Bidding settings: probability threshold, markup on the floor price and creative template."""

    threshold: float = BID_THRESHOLD
    markup: float = BID_MARKUP
    creative: str = CREATIVE_TEMPLATE


def with_serving_features(
    profiled_df: DataFrame,
    price: float | Column = DEFAULT_PRICE,
    is_mobile: int | Column = DEFAULT_IS_MOBILE,
) -> DataFrame:
    """Add the seven model features to requests that have a `ts`, scores and a top `category`."""
    category = F.col("category")
    return profiled_df.withColumns(
        {
            PRICE_COL: F.lit(price),
            USER_CTR_COL: F.greatest(*CATEGORIES),
            "is_peak_hour": peak_hour_flag(F.hour("ts")),
            "is_mobile": F.lit(is_mobile),
            "intent_electronics": flag(category == ELECTRONICS),
            "intent_automotive": flag(category == AUTOMOTIVE),
            "is_shopping_site": flag(category != GENERAL),
        }
    )


def build_serving_features(
    requests: DataFrame, saved_profiles: DataFrame | None = None
) -> DataFrame:
    """Return each valid request with its user's profile and the derived model features.

    Profiles resume from `saved_profiles`, if given. Computing running profiles scans the input
    several times, so untagged requests are first staged as narrow tagged rows to hash them only
    once.
    """
    start_scores = None if saved_profiles is None else to_start_scores(saved_profiles)
    tagged_df = (
        requests
        if "intent" in requests.columns
        else stage_as_parquet(tag_requests(filter_valid_requests(requests)))
    )
    return with_serving_features(with_running_profile(tagged_df, opening=start_scores))


def with_bid_response(
    scored_df: DataFrame, policy: BidPolicy = BidPolicy()
) -> DataFrame:
    """Add `bid`, `price` and `adm` to rows with a `proba`, a `floor_price` and a `category`."""
    return scored_df.withColumn(
        "bid", decide_bid("proba", policy.threshold)
    ).withColumns(
        {
            "price": compute_bid_price("bid", "floor_price", policy.markup),
            "adm": render_creative("category", policy.creative),
        }
    )


def score_bids(
    requests: DataFrame,
    proba: Column,
    policy: BidPolicy = BidPolicy(),
    saved_profiles: DataFrame | None = None,
) -> DataFrame:
    """Compute bid decisions for a request log. `proba` is any expression over model features."""
    decisions = with_bid_response(
        build_serving_features(requests, saved_profiles).withColumn("proba", proba),
        policy,
    )
    return decisions.select("request_id", *DECISION_COLUMNS)


def normalize_decisions(df: DataFrame) -> DataFrame:
    """Populate `auction_id` and `bid` in a serving log or any bidding job's output."""
    id_cols = [name for name in ("auction_id", *DECISION_IDS) if name in df.columns]
    bid = F.coalesce("bid", decide_bid()) if "bid" in df.columns else decide_bid()
    if not id_cols:
        raise ValueError("The decisions have no id")
    return df.withColumns({"auction_id": F.coalesce(*id_cols), "bid": bid})


def summarize_bids(decisions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate batch or streaming decisions into `total` auctions, `bids` and `win_rate`."""
    counts = decisions.groupBy(*keys).agg(
        F.count("*").alias("total"), F.count_if("bid").alias("bids")
    )
    return counts.withColumn("win_rate", win_rate())


def get_recent_decisions(
    decisions: DataFrame, id_col: str = "auction_id", n: int = DASHBOARD_ROW_LIMIT
) -> DataFrame:
    """Return the latest n decisions with their `position`. Each task emits only its local top n."""
    newest_first = [F.desc("ts"), F.desc(id_col)]
    position = F.row_number().over(Window.orderBy(*newest_first))
    return (
        decisions.orderBy(*newest_first)
        .limit(n)
        .select(position.alias("position"), "*")
    )


def format_decisions(decisions: DataFrame) -> DataFrame:
    """Add the dashboard display columns: `clock`, `user_prefix`, `result` and `confidence`."""
    formatted_time = F.format_string(
        "%02d:%02d:%02d", F.hour("ts"), F.minute("ts"), F.second("ts")
    )
    return decisions.withColumns(
        {
            "clock": formatted_time,
            "user_prefix": F.substring("uid", 1, 8),
            "result": F.when(F.col("bid"), "WON").otherwise("PASS"),
            "confidence": format_percent("proba"),
        }
    )


def build_dashboard(decisions: DataFrame, id_col: str = "auction_id") -> DataFrame:
    """Format the latest decisions for display, with the `summarize_bids` totals on each row."""
    display_cols = ["clock", "user_prefix", "category", "result", "confidence"]
    return (
        format_decisions(get_recent_decisions(decisions, id_col))
        .withColumn("overall", summarize_bids(decisions).select(F.struct("*")).scalar())
        .select("position", id_col, *display_cols, "overall.*")
    )
