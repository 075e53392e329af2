"""Check that physical plans avoid unnecessary scans and shuffles."""

import re

import pytest

from bidloom.plans import (
    bidding,
    drift,
    feature_store,
    features,
    profiles,
    quality,
    traffic,
)
from tests.comparing import physical_plan


def final_plan(df):
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        profiles.tag_request_intents,
        bidding.decide_and_price_bids,
        features.sample_baseline,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        traffic.ctr_by_slice,
        traffic.approx_rolling_price_quantiles,
        traffic.median_price_by_slice,
        bidding.daily_bid_summary,
        bidding.approx_bid_reach,
        bidding.bid_threshold_sweep,
        profiles.daily_audience_sizes,
        quality.roc_curve,
    ],
)
def test_multi_level_aggregations_scan_input_once(spark, sample_dir, query):
    assert final_plan(query(spark, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query", [drift.numeric_drift_tests, drift.price_drift_by_slice]
)
def test_two_sample_tests_scan_each_input_once(spark, sample_dir, query):
    assert final_plan(query(spark, sample_dir)).count("FileScan") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(quality.classification_metrics(spark, sample_dir))
    assert "ReadSchema: struct<run_id:string,proba:double,is_clicked:bigint>" in plan
    assert re.search(r"PushedFilters: \[[^\n]*In\(is_clicked", plan)


def test_saturation_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(profiles.profile_saturation(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)
    assert re.search(r"hashpartitioning\(uid#\d+, intent#\d+, _salt", plan)


@pytest.mark.parametrize(
    "query",
    [
        bidding.serving_features,
        feature_store.point_in_time_features,
        features.backfill_historical_ctr,
    ],
)
def test_temporal_queries_use_slices_without_joins_or_python_udfs(
    spark, sample_dir, query
):
    plan = physical_plan(query(spark, sample_dir))
    assert "_slice" in plan and "Join" not in plan and "Python" not in plan


def test_point_in_time_lookups_push_down_time_range_filters(spark, sample_dir, request):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.maxMetadataStringLength"))
    plan = physical_plan(feature_store.point_in_time_features(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "impressions.parquet" in line]
    filters = (
        "IsNotNull(user_id)",
        "GreaterThanOrEqual(event_time",
        "LessThanOrEqual(event_time",
    )
    assert scans and all(predicate in scan for scan in scans for predicate in filters)


@pytest.mark.parametrize(
    "query, step",
    [(bidding.serve_bids, "sha2("), (bidding.validate_bid_payloads, "decode_bodies(")],
)
def test_hashing_and_decoding_are_evaluated_once(
    spark, sample_dir, written_plans, query, step
):
    query(spark, sample_dir)
    assert sum(plan.count(step) for plan in written_plans) == 1


def test_drift_report_spark_job_count_is_bounded(spark, sample_dir, request):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "drift report")
    request.addfinalizer(lambda: sc.setLocalProperty("spark.jobGroup.id", None))
    drift.drift_report(spark, sample_dir)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("drift report")) <= 12


@pytest.mark.parametrize(
    "query",
    [
        drift.approx_daily_drift,
        traffic.approx_rolling_price_quantiles,
        quality.approx_daily_roc_auc,
        bidding.approx_bid_reach,
    ],
)
def test_sketches_use_two_stage_aggregation(spark, sample_dir, written_plans, query):
    plans = [physical_plan(query(spark, sample_dir)), *written_plans]
    assert any("SPARK_PARTITION_ID" in plan for plan in plans)
