"""Test profiles and bids against sequential request processing. Email addresses are synthetic."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bidloom.functions.intent import CATEGORIES
from bidloom.operators.bidding import (
    BidPolicy,
    summarize_bids,
    get_recent_decisions,
    score_bids,
)
from bidloom.operators.profiles import build_final_profiles, with_running_profile
from tests.comparing import assert_same_rows, physical_plan
from tests.tables import MONDAY

TAGGED_REQUESTS_SCHEMA = "request_id long, ts timestamp_ntz, uid string, intent string"
REQUESTS_SCHEMA = (
    "request_id long, ts timestamp_ntz, email string, query string, floor_price double"
)


def test_running_profiles_match_sequential_float_accumulation(frame):
    rng = random.Random(5)
    users = rng.choices(range(25), [12] + [1] * 24, k=4000)
    intents = rng.choices(range(3), [1, 1, 30], k=4000)
    rows, expected = [], []
    profiles = defaultdict(lambda: [0.005] * 3)
    for request_id, (user, intent) in enumerate(zip(users, intents)):
        ts = MONDAY + timedelta(seconds=request_id // 3)
        rows.append((request_id, ts, str(user), CATEGORIES[intent]))
        scores = profiles[user]
        scores[intent] = min(1.0, scores[intent] + (0.2, 0.2, 0.01)[intent])
        expected.append((request_id, *scores, CATEGORIES[scores.index(max(scores))]))
    rng.shuffle(rows)
    profiles_df = with_running_profile(frame(TAGGED_REQUESTS_SCHEMA, rows))
    assert_same_rows(
        profiles_df.select("request_id", *CATEGORIES, "category").collect(), expected
    )


@pytest.mark.parametrize(
    "counts, category",
    [
        ((0, 1, 0), "automotive"),
        ((1, 1, 0), "electronics"),
        ((1, 0, 19), "electronics"),
        ((1, 0, 20), "general"),
        ((0, 4, 80), "general"),
        ((5, 5, 100), "electronics"),
        ((0, 5, 100), "automotive"),
    ],
)
def test_top_category_tie_breaking(frame, counts, category):
    intents = [
        intent for intent, count in zip(CATEGORIES, counts) for _ in range(count)
    ]
    requests_df = frame(
        TAGGED_REQUESTS_SCHEMA,
        [(n, MONDAY, "user", intent) for n, intent in enumerate(intents)],
    )
    assert build_final_profiles(requests_df).first().category == category


def test_late_request_is_applied_in_event_time_or_arrival_order(frame):
    rows = [
        (1, MONDAY, "user", "general"),
        (2, MONDAY - timedelta(hours=1), "user", "automotive"),
    ]

    def get_categories(time_col):
        profiles_df = with_running_profile(
            frame(TAGGED_REQUESTS_SCHEMA, rows), time=time_col
        )
        return [row.category for row in profiles_df.orderBy("request_id").collect()]

    assert get_categories("ts") == ["automotive", "automotive"]
    assert get_categories(None) == ["general", "automotive"]


def test_score_bids_accepts_custom_expression_and_policy(frame):
    rows = [
        (1, MONDAY, "a@example.com", "light laptop", 2.0),
        (2, MONDAY, "b@example.com", "rain boots", 2.0),
        (3, MONDAY, "b@example.com", None, 2.0),
    ]
    policy = BidPolicy(threshold=0.1, markup=2.0, creative="[{category}]")
    decisions_df = score_bids(
        frame(REQUESTS_SCHEMA, rows), F.col("historical_user_ctr"), policy
    )
    assert "Python" not in physical_plan(decisions_df)
    assert_same_rows(
        decisions_df.select("request_id", "proba", "bid", "price", "adm").collect(),
        [(1, 0.205, True, 4.0, "[ELECTRONICS]"), (2, 0.015, False, None, "[GENERAL]")],
    )


def test_recent_decisions_returns_latest_fifteen_without_full_sort(frame):
    decisions_df = frame(
        "auction_id long, ts timestamp_ntz", [(n, MONDAY) for n in range(1, 21)]
    )
    recent_df = get_recent_decisions(decisions_df.repartition(3))
    assert sorted(row[:2] for row in recent_df.collect()) == list(
        zip(range(1, 16), range(20, 5, -1))
    )
    assert "TakeOrderedAndProject" in physical_plan(recent_df)


def test_bid_summary_is_zero_for_empty_input(frame):
    assert summarize_bids(frame("bid boolean", [])).collect() == [(0, 0, 0.0)]
