"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from bidloom.functions.bids import (
    decide_bid,
    format_percent,
    compute_bid_price,
    render_creative,
    win_rate,
)
from bidloom.functions.impressions import Indicator, indicator_flags, peak_hour_flag
from bidloom.functions.intent import classify_intent, hash_identity, increment_score
from bidloom.functions.numeric import finite_or_null, present
from bidloom.functions.statistics import ks_p_value, log_loss_from_logit
from bidloom.functions.times import epoch_micros, truncate_to_hour, truncate_to_week
from tests.tables import INF, NAN


@pytest.fixture
def apply(frame):
    """Return a helper that evaluates an expression on rows or on a single column's values."""

    def evaluate(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [row[0] for row in frame(schema, rows).select(expression).collect()]

    return evaluate


def test_missing_and_infinite_values_become_null(apply):
    values = [1.5, None, NAN, INF, -INF]
    assert apply(present("x"), "x double", values) == [1.5, None, None, INF, -INF]
    assert apply(finite_or_null("x"), "x double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_peak_hour_bounds_are_inclusive(apply):
    assert apply(peak_hour_flag("h"), "h long", [16, 17, 21, 22, None]) == [
        0,
        1,
        1,
        0,
        0,
    ]


def test_only_device_flag_ignores_case_and_whitespace_is_not_trimmed(apply):
    flags = indicator_flags()
    assert apply(
        flags["is_mobile"], "device_type string", ["MOBILE", " mobile", None]
    ) == [1, 0, 0]
    sites = ["shopping", "Shopping", None]
    assert apply(flags["is_shopping_site"], "site_category string", sites) == [1, 0, 0]


def test_supports_custom_indicators(apply):
    (is_video,) = indicator_flags(
        {"is_video": Indicator("site", "video", True)}
    ).values()
    assert apply(is_video, "site string", ["Video", "news"]) == [1, 0]


def test_emails_are_hashed_without_normalization(apply):
    # Synthetic email addresses.
    emails = ["a@example.com", "A@example.com", None]
    lower, upper, missing = apply(hash_identity("e"), "e string", emails)
    assert lower.startswith("08168cd8") and upper != lower and missing is None


def test_intent_uses_first_matching_substring_rule(apply):
    cases = {
        "a new MacBook": "electronics",
        "car phone": "electronics",
        "HEADPHONES": "electronics",
        "tires for a tesla": "automotive",
        "scarf": "automotive",
        "rain boots": "general",
        "": "general",
        None: None,
    }
    assert apply(classify_intent("q"), "q string", cases) == list(cases.values())


def test_intent_rules_can_be_overridden(apply):
    intent = classify_intent("q", {"automotive": ["bike"]})
    assert apply(intent, "q string", ["E-Bike", "car"]) == ["automotive", "general"]


def test_scores_increment_until_capped(apply):
    scores = apply(
        increment_score("electronics", "n"), "n long", [0, 1, 2, 3, 4, 5, 10**15]
    )
    assert scores == [0.005, 0.205, 0.405, 0.605, 0.805, 1.0, 1.0]


def test_bid_requires_probability_strictly_above_threshold(apply):
    probabilities = [0.05, 0.0501, NAN, None]
    assert apply(decide_bid(), "proba double", probabilities) == [
        False,
        True,
        False,
        False,
    ]


def test_bid_price_is_null_without_bid_or_floor_price(apply):
    rows = [(True, 2.0), (True, 0.0), (True, NAN), (True, None), (False, 2.0)]
    prices = apply(compute_bid_price("bid"), "bid boolean, floor_price double", rows)
    assert prices == [2.3, 0.0, None, None, None]


def test_creative_template_renders_category(apply):
    creative = render_creative("c", "<b>5% off {category}</b>")
    assert apply(creative, "c string", ["general"]) == ["<b>5% off GENERAL</b>"]


def test_win_rate_rounds_half_to_even(apply):
    rows = [(0, 0), (1, 16), (3, 16), (3, 2000), (5, 5)]
    assert apply(win_rate(), "bids long, total long", rows) == [
        0.0,
        6.2,
        18.8,
        0.2,
        100.0,
    ]


def test_format_percent_matches_python_formatting(apply):
    ratios = [step / 10_000 for step in range(10_001)] + [-0.0625, 12.5]
    assert apply(format_percent("p"), "p double", ratios) == [
        f"{p * 100:.1f}%" for p in ratios
    ]
    assert apply(format_percent("p"), "p double", [None, NAN, INF, -0.0]) == [
        None
    ] * 3 + ["0.0%"]


def test_p_values_match_the_kolmogorov_distribution(apply):
    statistics = [0.0, 0.05, 0.13581, None]
    p_values = apply(ks_p_value("ks", F.lit(200), F.lit(200)), "ks double", statistics)
    assert p_values[:3] == pytest.approx([1.0, 0.96395, 0.05], abs=1e-5)
    assert p_values[3] is None


def test_log_loss_does_not_overflow_for_extreme_logits(apply):
    rows = [(1000.0, 0), (1000.0, 1), (-1000.0, 1)]
    assert apply(log_loss_from_logit("m", "y"), "m double, y int", rows) == [
        1000.0,
        0.0,
        1000.0,
    ]


def test_timestamp_functions_ignore_session_time_zone(apply):
    new_york_dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 7)
    results = F.struct(truncate_to_hour("t"), truncate_to_week("t"), epoch_micros("t"))
    assert apply(results, "t timestamp_ntz", [new_york_dst_gap_ts]) == [
        (datetime(2025, 3, 9, 2), date(2025, 3, 3), 1_741_487_400_000_007)
    ]
