"""Tests that approximate queries match exact results within their error bounds."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from bidloom.plans.bidding import approx_bid_reach
from bidloom.plans.drift import approx_daily_drift
from bidloom.plans.features import approx_medians, build_features
from bidloom.plans.profiles import approx_heavy_users
from bidloom.plans.quality import approx_daily_roc_auc
from bidloom.plans.shared_sql import FLAGS, IS_BID, USABLE_PREDICTIONS, VALID_REQUESTS
from bidloom.plans.traffic import approx_rolling_price_quantiles
from bidloom.sources.tables import table_path
from tests.brute_force import auc, is_within_rank_error, ks_and_wasserstein
from tests.comparing import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write tables whose daily cardinality exceeds the capacity of every sketch."""
    data_dir = str(tmp_path_factory.mktemp("large"))
    df = spark.range(150_000, numPartitions=5).selectExpr(
        "id AS impression_id",
        "id AS user_id",
        "TIMESTAMP_NTZ '2025-11-03' + make_dt_interval(int(id % 3) * 4) AS ts",
        "ts AS event_timestamp",
        "if(id % 5 < 3, 0.06D, pow(rand(1), 3)) AS proba",
        "bigint(rand(2) < proba / 20) AS is_clicked",
        "exp(randn(3)) + id % 3 AS ad_spend_cpm",
        "proba AS historical_user_ctr",
        "string(id % 2) AS category",
        "string(int(exp(rand(4) * 14))) AS uid",
        "uid AS email",
        "'' AS query",
    )
    for name in ("impressions", "impression_archive", "serving_log", "bid_requests"):
        df.write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture(params=["sample_dir", "odd_dir", "large_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def column(data_dir, sql):
    return np.array(
        [row[0] for row in connect_duckdb(data_dir).sql(sql).fetchall()], dtype=float
    )


def collect_values_by_day(data_dir, name):
    sql = f"SELECT event_timestamp::DATE, list({name}) FILTER (isfinite({name})) FROM impressions"
    return {
        day: values or []
        for day, values in connect_duckdb(data_dir).sql(f"{sql} GROUP BY 1").fetchall()
    }


def test_medians(spark, any_dir):
    report = approx_medians(spark, any_dir).collect()
    assert [row.feature for row in report] == ["ad_spend_cpm", "historical_user_ctr"]
    for row in report:
        values = column(any_dir, f"SELECT {row.feature} FROM impressions")
        observed = values[~np.isnan(values)]
        assert (row.present, row.missing) == (
            len(observed),
            len(values) - len(observed),
        )
        assert is_within_rank_error(observed, row.median, 0.5)


def test_feature_table_imputes_missing_prices_with_single_median(spark, data_dir):
    features_df = build_features(spark, data_dir)
    prices = column(data_dir, "SELECT ad_spend_cpm FROM impression_archive")
    observed = prices[~np.isnan(prices)]
    (fill_value,) = Counter(
        row.ad_spend_cpm for row in features_df.collect()
    ) - Counter(observed.tolist())
    assert is_within_rank_error(observed, fill_value, 0.5)
    expected = connect_duckdb(data_dir).execute(
        f"""SELECT user_id, coalesce(nullif(ad_spend_cpm, 'NaN'), ?), historical_user_ctr, {FLAGS},
            try_cast(is_clicked AS INT) FROM impression_archive""",
        [fill_value],
    )
    assert_same_rows(features_df.drop("event_timestamp").collect(), expected.fetchall())
    ((timestamp,),) = features_df.select("event_timestamp").distinct().collect()
    assert timestamp is not None and features_df.dtypes[1] == (
        "event_timestamp",
        "timestamp",
    )


def test_rolling_quantiles(spark, any_dir):
    prices_by_day = {
        day: prices
        for day, prices in collect_values_by_day(any_dir, "ad_spend_cpm").items()
        if prices
    }
    report = approx_rolling_price_quantiles(spark, any_dir).collect()
    assert sorted(row.day for row in report) == sorted(prices_by_day)
    for row in report:
        window_prices = [
            price
            for lag in range(7)
            for price in prices_by_day.get(row.day - timedelta(lag), [])
        ]
        assert row.prices == len(window_prices) and row.p10 <= row.p50 <= row.p90
        assert all(
            is_within_rank_error(window_prices, *pair)
            for pair in zip(row[2:], (0.1, 0.5, 0.9))
        )


def test_daily_drift(spark, any_dir):
    report = approx_daily_drift(spark, any_dir).collect()
    for name in ("ad_spend_cpm", "historical_user_ctr"):
        baseline = column(
            any_dir, f"SELECT {name} FROM impression_archive WHERE isfinite({name})"
        )
        values_by_day, feature_rows = collect_values_by_day(any_dir, name), [
            row for row in report if row.feature == name
        ]
        assert sorted(row.day for row in feature_rows) == sorted(values_by_day)
        for row in feature_rows:
            values = values_by_day[row.day]
            assert (row.baseline_count, row.current_count) == (
                len(baseline),
                len(values),
            )
            exact = ks_and_wasserstein(baseline, values)[0] if values else None
            assert row.ks == pytest.approx(exact, abs=0.01)


def test_daily_roc_auc(spark, any_dir):
    groups = connect_duckdb(any_dir).sql(
        f"SELECT ts::DATE AS day, list(is_clicked), list(proba) FROM {USABLE_PREDICTIONS}"
        " GROUP BY ROLLUP (day)"
    )
    report = {row.day: row for row in approx_daily_roc_auc(spark, any_dir).collect()}
    assert len(report) == len(groups)
    for day, labels, scores in groups.fetchall():
        assert report[day][1:3] == (labels.count(1), labels.count(0))
        exact = auc(labels, scores) if 0 < sum(labels) < len(labels) else None
        assert report[day].roc_auc == pytest.approx(exact, abs=0.005)


def test_bid_reach(spark, any_dir):
    exact = connect_duckdb(any_dir).sql(
        "SELECT ts::DATE AS day, category, count(*), count(DISTINCT uid) FROM serving_log"
        f" WHERE {IS_BID} GROUP BY CUBE (day, category)"
    )
    report = {row[:2]: row for row in approx_bid_reach(spark, any_dir).collect()}
    assert len(report) == len(exact)
    for day, category, bids, users in exact.fetchall():
        assert report[day, category].bids == bids
        assert math.isclose(report[day, category].users, users, rel_tol=0.04, abs_tol=2)


def test_heavy_users(spark, any_dir):
    exact = connect_duckdb(any_dir).sql(
        f"SELECT sha256(email), count(*) FROM {VALID_REQUESTS} GROUP BY 1"
    )
    counts = dict(exact.fetchall())
    total = sum(counts.values())
    report = approx_heavy_users(spark, any_dir).collect()
    assert {row.uid for row in report} >= {
        uid for uid, n in counts.items() if n > 0.002 * total
    }
    for row in report:
        assert row.total == total and counts[row.uid] >= 0.001 * total
        assert abs(row.requests - counts[row.uid]) <= 0.001 * total
