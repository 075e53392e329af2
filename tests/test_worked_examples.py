"""Tests for report queries on small synthetic inputs, with hand-calculated expected results."""

from datetime import timedelta

import pytest

from bidloom.models.trees import Node
from bidloom.plans import bidding, drift, feature_store, profiles, traffic
from tests.comparing import assert_same_rows
from tests.tables import DAY, MONDAY, NAN, email_to_uid, write_tables

SECOND = timedelta(seconds=1)
TICK = timedelta(microseconds=1)
TUESDAY = MONDAY + DAY


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **tables)
    ).collect()


def make_records(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_search_requests(*rows):
    """Build requests from (email, query[, ts]) tuples, by default one second apart on Monday."""
    timestamped_rows = (
        (n, *row, MONDAY + n * SECOND)[:4] for n, row in enumerate(rows)
    )
    return make_records("request_id email query ts", timestamped_rows)


def test_keyword_rule_audit(run):
    requests = make_search_requests(
        ("a", "Scarf, scarf"), ("a", "scarf phone"), ("b", "cárcar9"), (None, "car")
    )
    assert sorted(run(profiles.keyword_rule_audit, bid_requests=requests)) == [
        ("car", "rcar", "automotive", 1, 1, 0),
        ("car", "scarf", "automotive", 2, 1, 1),
        ("phone", "phone", "electronics", 1, 1, 0),
    ]


def test_daily_audience_sizes(run):
    requests = make_search_requests(
        ("a", "news"),
        ("b", "car"),
        ("a", "laptop", TUESDAY),
        ("c", None, TUESDAY + DAY),
    )
    assert sorted(run(profiles.daily_audience_sizes, bid_requests=requests)) == [
        (MONDAY.date(), "automotive", 1, 1),
        (MONDAY.date(), "electronics", 0, 0),
        (MONDAY.date(), "general", 1, 1),
        (TUESDAY.date(), "automotive", 1, 0),
        (TUESDAY.date(), "electronics", 1, 1),
        (TUESDAY.date(), "general", 0, 0),
    ]


def test_category_switches(run):
    requests = make_search_requests(
        ("a", "car"), ("a", "phone"), *[("a", "news")] * 20, ("b", "car")
    )
    assert sorted(run(profiles.category_switches, bid_requests=requests)) == [
        ("automotive", "electronics", 1, 1),
        ("electronics", "electronics", 19, 1),
        ("electronics", "general", 1, 1),
        ("none", "automotive", 2, 2),
    ]


def test_profile_saturation(run):
    requests = make_search_requests(
        *[("a", "car")] * 7, *[("a", "phone")] * 4, *[("b", "")] * 100
    )
    assert set(run(profiles.profile_saturation, bid_requests=requests)) == {
        (email_to_uid("a"), "automotive", 4, MONDAY + 4 * SECOND, MONDAY, 2),
        (
            email_to_uid("b"),
            "general",
            110,
            MONDAY + 110 * SECOND,
            MONDAY + 11 * SECOND,
            0,
        ),
    }


def test_bid_threshold_sweep(run):
    auctions = [(0.05, 2.0, 1), (0.5, 4.0, 0), (0.5, NAN, None), (NAN, 1.0, 1)]
    serving_log = make_records("proba floor_price is_clicked", auctions)
    sweep = sorted(run(bidding.bid_threshold_sweep, serving_log=serving_log))
    assert [row.threshold_pct for row in sweep] == list(range(101))
    expected = [
        (4, 3, 6.9, 1, 0.5, 0.5),
        (5, 2, 4.6, 0, 0.0, 0.0),
        (50, 0, 0.0, 0, None, 0.0),
    ]
    assert_same_rows([sweep[4], sweep[5], sweep[50]], expected)


def test_impression_quality_by_day(run):
    valid = (1, MONDAY, TUESDAY - TICK, "general", "MOBILE", "news", 23, 0.0, 0.1, 0)
    invalid = (2, MONDAY, TUESDAY, "General", " mobile", None, 24, NAN, None, 2)
    columns = (
        "impression_id event_timestamp logged_at segment device_type site_category hour_of_day"
        " ad_spend_cpm historical_user_ctr is_clicked"
    )
    report = run(
        traffic.impression_quality_by_day,
        impressions=make_records(columns, [valid, invalid, invalid]),
    )
    assert report == [(MONDAY.date(), 3, 2, *[1] * 8)]


def test_feature_coverage_by_day(run):
    lookups = [
        (1, MONDAY),
        (1, MONDAY + 3 * SECOND),
        (1, TUESDAY),
        (1, TUESDAY + TICK),
        (None, TUESDAY),
    ]
    report = run(
        feature_store.feature_coverage_by_day,
        impressions=make_records(
            "user_id event_timestamp", [(1, MONDAY), (None, MONDAY)]
        ),
        feature_lookups=make_records("user_id ts", [*lookups, (2, MONDAY)]),
    )
    assert sorted(report) == [
        (MONDAY.date(), 3, 2, 0, 1, 1.5),
        (TUESDAY.date(), 3, 1, 1, 1, 86400.0),
    ]


def test_online_feature_lookups(run):
    lookups = [
        (0, 1, MONDAY - TICK),
        (1, 1, TUESDAY),
        (2, 1, TUESDAY + TICK),
        (3, 2, MONDAY),
    ]
    results = run(
        feature_store.online_feature_lookups,
        online_features=make_records(
            "user_id event_timestamp ad_spend_cpm", [(1, MONDAY, 2.5)]
        ),
        feature_lookups=make_records("lookup_id user_id ts", lookups),
    )
    expected = [("later", None), ("live", 2.5), ("expired", None), ("missing", None)]
    assert [(row.status, row.ad_spend_cpm) for row in sorted(results)] == expected


def test_bid_changes_between_models(run):
    def make_stump(threshold):
        nodes = [
            Node("historical_user_ctr", threshold, 1, 2, 1),
            Node(leaf=-9.0),
            Node(leaf=0.0),
        ]
        return [node._asdict() for node in nodes]

    runs = [
        (run_id, "click_model", "FINISHED", ts)
        for run_id, ts in [("old", MONDAY), ("new", TUESDAY)]
    ]
    trees = [("old", 1, make_stump(0.2)), ("new", 1, make_stump(0.4))]
    changes = run(
        bidding.bid_changes_between_models,
        bid_requests=make_search_requests(
            ("a", "car"), ("a", "car"), ("a", "news"), ("b", ""), ("b", "car")
        ),
        training_runs=make_records("run_id experiment status start_time", runs),
        model_trees=make_records("run_id tree_no nodes", trees),
    )
    assert sorted(changes) == [
        ("automotive", True, False, 2, 2),
        ("automotive", True, True, 2, 1),
        ("general", False, False, 1, 1),
    ]


def test_training_serving_skew(run):
    training_rows = [
        (0.01, "electronics"),
        (0.02, "general"),
        (0.3, None),
        (NAN, "general"),
    ]
    report = run(
        drift.training_serving_skew,
        impression_archive=make_records("historical_user_ctr segment", training_rows),
        bid_requests=make_search_requests(("a", "phone"), ("a", "phone")),
    )
    expected = [
        ("historical_user_ctr", 0.11, 0.305, 2 / 3, 0.5),
        ("intent_electronics", 0.25, 1.0, 0.75, 0.0),
        ("intent_automotive", 0.0, 0.0, 0.0, 0.0),
        ("is_shopping_site", 0.0, 1.0, 1.0, 1.0),
    ]
    assert_same_rows(report, expected)
