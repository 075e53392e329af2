"""Build user intent profiles from tagged requests (valid requests with a `uid` and an `intent`).

A score depends only on the number of requests with its intent, so these operators aggregate
counts instead of replaying requests sequentially.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.intent import (
    CATEGORIES,
    GENERAL,
    SCORE_CAP,
    SCORE_INCREMENTS,
    INITIAL_SCORE,
    dominant_category,
    argmax_category,
    increment_score,
)
from bidloom.functions.numeric import flag
from bidloom.functions.times import truncate_to_day, epoch_micros
from bidloom.operators.skew import estimate_distribution, salted_left_join, task_count
from bidloom.operators.timelines import Timelines

# Column names for each category's request count and starting score.
COUNT_COLUMNS = {category: f"{category}_requests" for category in CATEGORIES}
START_SCORE_COLUMNS = {category: f"{category}_start" for category in CATEGORIES}


def _score_columns() -> dict[str, Column]:
    return {
        category: increment_score(category, COUNT_COLUMNS[category])
        for category in CATEGORIES
    }


def _incremental_score_columns() -> dict[str, Column]:
    return {
        c: increment_score(c, COUNT_COLUMNS[c], F.col(START_SCORE_COLUMNS[c]))
        for c in CATEGORIES
    }


def to_start_scores(profiles_df: DataFrame) -> DataFrame:
    """Convert saved profiles to starting scores for an incremental update."""
    return profiles_df.select("uid", *CATEGORIES).withColumnsRenamed(
        START_SCORE_COLUMNS
    )


def _request_counts() -> list[Column]:
    return [
        F.count("intent").alias("requests"),
        *(
            F.count_if(F.col("intent") == c).alias(count_col)
            for c, count_col in COUNT_COLUMNS.items()
        ),
    ]


def count_intents(requests_df: DataFrame, *keys: str) -> DataFrame:
    """Count requests by user and `keys`, in total (`requests`) and per intent (`COUNT_COLUMNS`)."""
    return requests_df.groupBy("uid", *keys).agg(*_request_counts())


def build_final_profiles(requests_df: DataFrame) -> DataFrame:
    """Return each user's `requests` count, scores and top `category` after all their requests."""
    scored_df = count_intents(requests_df).withColumns(_score_columns())
    return scored_df.select(
        "uid", "requests", *CATEGORIES, dominant_category().alias("category")
    )


def update_profiles(requests_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return updated scores for every user in either input. Supports batch and streaming.

    The result also includes the `requests` count, `last_ts` and whether the user was already
    `known`. Using a single aggregation reduces hot keys on the map side, before the shuffle.
    """
    start_scores = [
        F.max(start_col).alias(start_col) for start_col in START_SCORE_COLUMNS.values()
    ]
    return (
        requests_df.unionByName(to_start_scores(profiles_df), allowMissingColumns=True)
        .groupBy("uid")
        .agg(*_request_counts(), F.max("ts").alias("last_ts"), *start_scores)
        .withColumns(
            {
                **_incremental_score_columns(),
                "known": F.col(START_SCORE_COLUMNS[GENERAL]).isNotNull(),
            }
        )
    )


def with_running_profile(
    requests_df: DataFrame,
    request_id_col: str = "request_id",
    time: str | None = "ts",
    opening: DataFrame | None = None,
    has_totals: bool = False,
) -> DataFrame:
    """Add the user's running counts, scores and top `category` after each request.

    Args:
        requests_df: Tagged requests.
        request_id_col: Non-null column giving the arrival order, used to break timestamp ties.
        time: Timestamp column to order requests by, or None to use arrival order.
        opening: Initial state, with one row per known user holding either prior request counts
            (`COUNT_COLUMNS`) or saved scores (see `to_start_scores`). These rows are prepended to
            the timelines to avoid a skewed join.
        has_totals: Whether `requests_df` also has one row per user with a null request ID and the
            user's final `COUNT_COLUMNS`. Running counts are then computed in reverse, by
            subtracting later requests from those totals. Only supported with arrival order.
    """
    if has_totals and (time or opening is not None):
        raise ValueError(
            "Counting back from totals takes neither a time nor opening rows"
        )
    deltas = {
        count_col: flag(F.col("intent") == c).cast("long")
        for c, count_col in COUNT_COLUMNS.items()
    }
    sort_key = epoch_micros(time) if time else F.col(request_id_col)
    if has_totals:
        # Unlike negation, bitwise NOT reverses the order of all longs without overflow.
        sort_key = F.bitwise_not(sort_key)
        deltas = {
            count_col: F.coalesce(count_col, -delta)
            for count_col, delta in deltas.items()
        }
    is_request = F.col(request_id_col).isNotNull()
    events_df = requests_df.withColumns({"_at": sort_key, **deltas})
    timeline_df = (
        events_df
        if opening is None
        else events_df.unionByName(opening, allowMissingColumns=True)
    )
    start_cols = [
        name for name in START_SCORE_COLUMNS.values() if name in timeline_df.columns
    ]
    aggregations = dict.fromkeys(deltas, F.sum) | dict.fromkeys(start_cols, F.max)
    return (
        Timelines.of(
            events_df.filter(is_request) if has_totals else events_df,
            "uid",
            "_at",
            request_id_col,
        )
        .running(timeline_df, aggregations, skip_current=has_totals)
        .filter(is_request)
        .withColumns(_incremental_score_columns() if start_cols else _score_columns())
        .withColumn("category", dominant_category())
        .drop("_at", *start_cols)
    )


def with_saved_profile(
    requests_df: DataFrame, profiles_df: DataFrame, request_id_col: str = "request_id"
) -> DataFrame:
    """Add `known`, the saved scores and the top `category`. Unknown users get `INITIAL_SCORE`."""
    known_profiles_df = profiles_df.withColumn("known", F.lit(True))
    joined_df = salted_left_join(requests_df, known_profiles_df, "uid", request_id_col)
    filled_scores = {
        category: F.coalesce(category, F.lit(INITIAL_SCORE)) for category in CATEGORIES
    }
    filled_df = joined_df.withColumns(
        {"known": F.col("known").isNotNull(), **filled_scores}
    )
    return filled_df.withColumn("category", argmax_category())


def with_previous_category(
    df: DataFrame, output_col: str, default_category: str = "none"
) -> DataFrame:
    """Add the user's top category before each request.

    Expects `with_running_profile` output computed without saved scores. Subtracting the current
    request from its running counts avoids a second window.
    """
    prior_counts = {
        c: F.col(count_col) - flag(F.col("intent") == c)
        for c, count_col in COUNT_COLUMNS.items()
    }
    prior_scores = {
        f"_{c}": increment_score(c, count) for c, count in prior_counts.items()
    }
    prior_category = F.when(
        sum(prior_counts.values()) == 0, default_category
    ).otherwise(dominant_category(list(prior_scores)))
    return (
        df.withColumns(prior_scores)
        .withColumn(output_col, prior_category)
        .drop(*prior_scores)
    )


def compute_audience_sizes(requests_df: DataFrame) -> DataFrame:
    """Count `users` and `active_users` by end-of-day top category, for each day with requests.

    Each user-day contributes only a membership delta, and the deltas are accumulated over time,
    avoiding a cross join of users and days. Both windows run over daily aggregates, not requests.
    """
    user_window = Window.partitionBy("uid").orderBy("day")
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    user_days_df = (
        count_intents(requests_df.withColumn("day", truncate_to_day("ts")), "day")
        .withColumns(
            {
                count_col: F.sum(count_col).over(cumulative_window)
                for count_col in COUNT_COLUMNS.values()
            }
        )
        .withColumns(_score_columns())
        .withColumn("joined", dominant_category())
        .withColumn("left", F.lag("joined").over(user_window))
    )
    membership_changes = [
        F.struct(
            F.lit(category).alias("category"),
            F.count_if(F.col("joined") == category).alias("active_users"),
            F.count_if(F.col("left") == category).alias("departures"),
        )
        for category in CATEGORIES
    ]
    daily_df = user_days_df.groupBy("day").agg(
        F.array(*membership_changes).alias("moves")
    )
    category_window = Window.partitionBy("category").orderBy("day")
    audience_size = F.sum(F.col("active_users") - F.col("departures")).over(
        category_window
    )
    return daily_df.select("day", F.inline("moves")).select(
        "day", "category", audience_size.alias("users"), "active_users"
    )


def find_saturation_points(
    requests_df: DataFrame, request_id_col: str = "request_id"
) -> DataFrame:
    """Find the request, if any, at which each user's score for an intent reaches the cap.

    `first_ts` is the time of the intent's first request, and `later_requests` counts its requests
    after the cap. Filtering on a constant rank lets Spark apply a per-group limit before the
    shuffle. Hot keys have such rows in every input file, so they are prefiltered in a salted window.
    """
    requests_to_cap = {
        c: math.ceil((SCORE_CAP - INITIAL_SCORE) / increment)
        for c, increment in SCORE_INCREMENTS.items()
    }
    saturation_rank = F.coalesce(
        *(F.when(F.col("intent") == c, n) for c, n in requests_to_cap.items())
    )

    def get_earliest_requests(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy("uid", "intent", *keys).orderBy(
            "ts", request_id_col
        )
        ranked_df = df.withColumn("_rank", F.row_number().over(window))
        return ranked_df.filter(F.col("_rank") <= max(requests_to_cap.values()))

    candidates_df = requests_df
    distribution = estimate_distribution(requests_df, key="uid")
    if distribution.hot_keys:
        salt = F.pmod(
            F.hash(request_id_col), F.lit(task_count(requests_df.sparkSession))
        )
        prefiltered_df = get_earliest_requests(
            requests_df.filter(distribution.is_hot()).withColumn("_salt", salt), "_salt"
        )
        candidates_df = requests_df.filter(~distribution.is_hot()).union(
            prefiltered_df.select(requests_df.columns)
        )
    saturation_df = (
        get_earliest_requests(candidates_df)
        .filter(F.col("_rank") == saturation_rank)
        .select("uid", "intent", request_id_col, "ts")
    )
    totals_df = (
        requests_df.groupBy("uid", "intent")
        .agg(
            F.min("ts").alias("first_ts"),
            (F.count("*") - saturation_rank).alias("later_requests"),
        )
        .filter(F.col("later_requests") >= 0)
    )
    return saturation_df.join(totals_df, ["uid", "intent"])
