"""Tests for drift statistics and drift detection."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidloom.operators.column_drift import compute_column_drift
from bidloom.operators.drift import (
    compute_categorical_drift,
    compute_feature_drift,
    compute_histograms,
    compute_numeric_drift,
)
from bidloom.operators.features import build_feature_table
from bidloom.operators.period_drift import (
    compute_wasserstein_by_period,
    detect_numeric_drift_by_period,
)
from bidloom.sources.synthetic import generate_impressions
from tests.brute_force import ks_and_wasserstein
from tests.comparing import physical_plan
from tests.tables import INF, NAN


@pytest.fixture(scope="module")
def features(spark):
    return build_feature_table(generate_impressions(spark, 3000))


def test_identical_tables_have_no_drift(features):
    report = compute_feature_drift(features, features).collect()
    assert len(report) == 8
    assert {row[1:] for row in report} == {(0.0, 0.0, False, False)}


def test_scaled_prices_flag_only_the_price_feature(features):
    scaled_df = features.withColumn("ad_spend_cpm", F.col("ad_spend_cpm") * 5)
    report = compute_feature_drift(features, scaled_df).collect()
    assert [(row.feature, row.ks) for row in report if row.drifted] == [
        ("ad_spend_cpm", 1.0)
    ]
    assert not any(row.dataset_drift for row in report)


def test_dataset_drift_is_flagged_when_half_the_columns_drift(features):
    flags = ("is_peak_hour", "is_mobile", "intent_electronics", "is_shopping_site")
    report = compute_feature_drift(
        features, features.withColumns(dict.fromkeys(flags, F.lit(1)))
    ).collect()
    assert all(row.dataset_drift for row in report)


def test_numeric_statistics_match_brute_force_with_large_offset(frame):
    rng = random.Random(4)
    baseline = [1e9 + rng.choice([0.5, rng.random()]) for _ in range(700)]
    current = [1e9 + rng.choice([0.5, 2 * rng.random()]) for _ in range(300)]
    dfs = (
        frame("x double", zip([*sample, None, NAN, INF]))
        for sample in (baseline, current)
    )
    row = compute_numeric_drift(*dfs, ["x"]).first()
    ks, wasserstein = ks_and_wasserstein(baseline, current)
    assert (row.baseline_count, row.current_count) == (700, 300)
    assert (row.ks, row.wasserstein) == pytest.approx((ks, wasserstein))
    assert row.distance == pytest.approx(wasserstein / np.std(baseline))


def test_statistics_are_null_when_a_sample_has_no_valid_values(frame):
    baseline_df, current_df = (
        frame("x double, y double", [row]) for row in [(1.0, None), (NAN, None)]
    )
    report = compute_numeric_drift(baseline_df, current_df, ["x", "y"]).collect()
    assert len(report) == 2
    assert {(r.ks, r.p_value, r.distance, r.drifted) for r in report} == {
        (None, None, None, False)
    }


def test_disjoint_categories_have_maximum_distance(frame):
    baseline_df = frame("c string", [("a",)] * 3)
    current_df = frame("c string", [(None,)] * 5)
    row = compute_categorical_drift(baseline_df, current_df, ["c"]).first()
    assert row[1:] == pytest.approx((2, 1, 8.0, math.sqrt(math.log(2)), True))


def test_constant_column_falls_into_first_bin(frame):
    df = frame("x double, y double", [(2.0, None), (2.0, INF)])
    bins = compute_histograms(df, df, ["x", "y"], bins=2).orderBy("bin").collect()
    assert bins == [("x", 0, 2.0, 2.0, 2, 2), ("x", 1, 2.0, 2.0, 0, 0)]


@pytest.mark.parametrize("bins", [2, 16, 1024])
def test_drift_flags_near_threshold_are_exact_for_any_bin_count(frame, bins):
    baseline = np.random.default_rng(6).exponential(size=3000)
    shifts = [0.0, 0.05, 0.0999, 0.1001, 0.2, 5.0]
    signed_std = np.sign(baseline - np.median(baseline)) * baseline.std()
    rows = [
        (i, float(x))
        for i, shift in enumerate(shifts)
        for x in baseline + shift * signed_std
    ]
    drift_df = detect_numeric_drift_by_period(
        frame("x double", zip(baseline.tolist())),
        frame("period int, x double", [*rows, (len(shifts), NAN)]),
        ["x"],
        "period",
        bins,
    )
    drifted = [row.drifted for row in drift_df.orderBy("period").collect()]
    assert drifted == [False, False, False, True, True, True, False]


def test_wasserstein_by_period_is_exact_without_joining_baseline(frame, written_plans):
    rng = np.random.default_rng(8)
    samples = {
        day: rng.normal(0.1, 1, rng.integers(1, 300)).round(1) for day in range(60)
    }
    samples[None] = rng.normal(size=2000).round(2)
    counts = [
        (d, "x", *item)
        for d, sample in samples.items()
        for item in Counter(sample.tolist()).items()
    ]
    counts_df = frame("day int, feature string, value double, rows long", counts)
    distances_df = compute_wasserstein_by_period(counts_df, "day")
    expected = {
        day: ks_and_wasserstein(samples[None], samples[day])[1] for day in range(60)
    }
    assert {row.day: row.area for row in distances_df.collect()} == pytest.approx(
        expected, rel=1e-9
    )
    assert not any(
        "Join" in plan for plan in [*written_plans, physical_plan(distances_df)]
    )


@pytest.mark.parametrize(
    "prices, filled",
    [
        ([1.0, 2.0, 3.0, 9.0, None, NAN], [1, 2, 2, 2, 3, 9]),
        ([-INF, 1.0, 5.0, INF, INF, None], [1, 5, 5]),
        ([-INF, 1.0, None], [1]),
        ([1.0, INF, INF, None], [1]),
    ],
)
def test_missing_values_are_imputed_with_median_only_if_finite(frame, prices, filled):
    dfs = (
        frame("ad_spend_cpm double", zip(sample))
        for sample in (prices, [0.0, 2.0, 4.0])
    )
    row = compute_feature_drift(
        *dfs, threshold=0.9, numeric=["ad_spend_cpm"], binary=[]
    ).first()
    ks, wasserstein = ks_and_wasserstein(filled, [0, 2, 4])
    assert (row.ks, row.distance) == pytest.approx(
        (ks, wasserstein / max(np.std(filled), 0.001))
    )
    assert row.drifted == (row.distance >= 0.9)


def test_arbitrarily_named_columns_get_drift_flags_and_histograms(frame):
    names = ["user_id", "it's a.`new` one", "value"]
    baseline_df, current_df = (
        frame("a long, b double, c boolean", rows).toDF(*names)
        for rows in ([(1, 0.0, True), (2, 2.0, None)], [(3, 1.0, True), (4, NAN, True)])
    )
    expected_distance = pytest.approx(math.sqrt(0.75 * math.log(4 / 3)))
    report_df = compute_column_drift(
        baseline_df.withColumn("retired", F.lit(1)), current_df, threshold=0.5
    )
    assert report_df.orderBy("feature", "bucket").collect() == [
        (names[1], "0", 1, 0, 1.0, True),
        (names[1], "5", 0, 1, 1.0, True),
        (names[1], "9", 1, 0, 1.0, True),
        ("value", None, 1, 0, expected_distance, False),
        ("value", "true", 1, 2, expected_distance, False),
    ]
