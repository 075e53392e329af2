"""Tests for batch job outputs, failure handling and idempotency."""

import logging

import pytest

from bidloom.functions.impressions import MODEL_FEATURES
from bidloom.functions.times import timestamp_ntz_literal
from bidloom.jobs.bidding import run_bidding, run_validation
from bidloom.jobs.features import run_daily_load, run_feature_build, run_matrix_export
from bidloom.jobs.monitoring import run_column_monitor, run_dashboard, run_drift_report
from bidloom.jobs.stores import (
    run_feature_lookup,
    run_materialization,
    run_profile_upsert,
)
from bidloom.jobs.training import run_all_stages, run_scoring
from bidloom.models.registry import ModelNotFoundError
from bidloom.plans.bidding_sql import BID_DASHBOARD
from bidloom.plans.feature_store_sql import MERGED_ONLINE_STORE, POINT_IN_TIME_FEATURES
from bidloom.plans.features_sql import DAILY_FEATURES
from bidloom.plans.profiles_sql import UPSERTED_PROFILES
from bidloom.sources.tables import load, read_table, table_path, write_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import DAY, MONDAY, email_to_uid, write_tables


@pytest.fixture
def given(odd_dir):
    """Return a function that resolves a standard input table's path by name."""
    return lambda name: table_path(odd_dir, name)


@pytest.fixture
def scratch(tmp_path):
    """Return a function that builds a path under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


def test_missing_input_preserves_existing_features(spark, given, scratch):
    row_count = run_feature_build(
        spark, given("impression_archive"), scratch("features")
    ).count()
    with pytest.raises(FileNotFoundError):
        run_feature_build(spark, scratch("absent"), scratch("features"))
    assert read_table(spark, scratch("features")).count() == row_count


def test_jobs_with_missing_inputs_write_no_output(spark, given, scratch, tmp_path):
    for report_job in (run_drift_report, run_column_monitor):
        with pytest.raises(FileNotFoundError):
            report_job(
                spark, given("impression_archive"), scratch("absent"), scratch("report")
            )
    with pytest.raises(FileNotFoundError):
        output_paths = map(scratch, ("features", "registry", "scores"))
        run_all_stages(spark, given("impressions"), scratch("absent"), *output_paths)
    with pytest.raises(ModelNotFoundError):
        run_bidding(
            spark, given("bid_requests"), scratch("registry"), scratch("decisions")
        )
    assert list(tmp_path.iterdir()) == []


def test_jobs_raise_on_missing_model_features(spark, odd_dir, given, scratch):
    with pytest.raises(ValueError, match="ad_spend_cpm"):
        run_scoring(spark, given("feature_lookups"), odd_dir, scratch("scores"))
    with pytest.raises(ValueError, match="hour_of_day"):
        run_bidding(
            spark,
            given("bid_requests"),
            odd_dir,
            scratch("out"),
            experiment="Click_Model",
        )


def test_matrix_export_stores_feature_names_in_metadata(spark, given, scratch):
    run_matrix_export(spark, given("impressions"), scratch("matrix"))
    features_field = read_table(spark, scratch("matrix")).schema["features"]
    assert features_field.metadata["inputs"] == list(MODEL_FEATURES)


def test_daily_load_is_idempotent_across_batch_sizes(spark, odd_dir, given, scratch):
    paths = given("impressions"), given("impression_archive"), scratch("daily")
    for days_per_load in (14, 14, 1000):
        daily_df = run_daily_load(spark, *paths, days_per_load)
    assert_matches_sql(daily_df, DAILY_FEATURES, odd_dir)


def test_incremental_load_skips_completed_batches(
    spark, given, scratch, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "bidloom")
    times = [MONDAY + days * DAY for days in (0, 7, 14, 15, 21)]
    rows = [
        {"impression_id": n, "event_timestamp": t, "logged_at": t}
        for n, t in enumerate(times)
    ]
    for num_rows in (3, 5):
        caplog.clear()
        log_path = table_path(
            write_tables(tmp_path / str(num_rows), impressions=rows[:num_rows]),
            "impressions",
        )
        daily_df = run_daily_load(
            spark, log_path, given("impression_archive"), scratch("daily")
        )
    assert [line.split()[0] for line in caplog.messages] == [
        "Skipped",
        "Skipped",
        "Merged",
        "Merged",
    ]
    assert daily_df.count() == 5


def test_dashboard_from_serving_log_matches_sql(spark, odd_dir, given):
    assert_matches_sql(
        run_dashboard(spark, given("serving_log")), BID_DASHBOARD, odd_dir
    )


def test_materialization_is_idempotent(spark, odd_dir, given, scratch):
    paths = given("impressions"), scratch("store"), given("online_features")
    for _ in range(2):
        store_df = run_materialization(spark, *paths)
    expected_sql = f"SELECT {', '.join(store_df.columns)} FROM ({MERGED_ONLINE_STORE})"
    assert_matches_sql(store_df, expected_sql, odd_dir)


def test_feature_table_without_ids_can_be_materialized_and_scored(
    spark, odd_dir, given, scratch
):
    features_df = run_feature_build(
        spark, given("impression_archive"), scratch("features")
    )
    store_df = run_materialization(spark, scratch("features"), scratch("store"))
    assert store_df.count() == features_df.select("user_id").distinct().count()
    scores_df = run_scoring(spark, scratch("features"), odd_dir, scratch("scores"))
    assert scores_df.columns == [*features_df.columns, "run_id", "proba", "predicted"]
    assert scores_df.count() == features_df.count()


def test_feature_lookup_writes_point_in_time_matches(spark, odd_dir, given, scratch):
    paths = given("feature_lookups"), given("impressions"), scratch("found")
    result_df = run_feature_lookup(spark, *paths)
    expected_sql = f"SELECT lookup_id, impression_id FROM ({POINT_IN_TIME_FEATURES})"
    assert_matches_sql(
        result_df.select("lookup_id", "impression_id"), expected_sql, odd_dir
    )


def test_profile_upsert_applies_each_batch_exactly_once(
    spark, odd_dir, given, scratch, tmp_path
):
    paths = scratch("store"), given("stored_profiles")
    for _ in range(2):
        assert_matches_sql(
            run_profile_upsert(spark, given("bid_requests"), *paths),
            UPSERTED_PROFILES,
            odd_dir,
        )
    for i, action, score in [(1, "inserted", 0.205), (2, "updated", 0.405)]:
        # Synthetic request.
        request = {
            "request_id": i,
            "ts": MONDAY,
            "email": "new@example.com",
            "query": "car",
        }
        batch_dir = write_tables(tmp_path / f"batch{i}", bid_requests=[request])
        profiles_df = run_profile_upsert(
            spark, table_path(batch_dir, "bid_requests"), *paths
        )
        changed_df = profiles_df.filter("action <> 'kept'").select(
            "uid", "action", "automotive"
        )
        assert changed_df.collect() == [
            (email_to_uid("new@example.com"), action, score)
        ]


def test_invalid_payloads_are_quarantined_and_valid_ones_scored(
    spark, odd_dir, given, scratch
):
    valid_df, quarantine_df = run_validation(
        spark, given("bid_payloads"), scratch("requests")
    )
    raw_df = load(spark, odd_dir, "bid_payloads")
    invalid_df = raw_df.join(
        valid_df, raw_df.payload_id == valid_df.request_id, "left_anti"
    )
    assert_same_rows(quarantine_df.drop("error").collect(), invalid_df.collect())
    decisions_df = run_bidding(
        spark, scratch("requests"), odd_dir, scratch("decisions")
    )
    assert decisions_df.count() == valid_df.count()


def test_bidding_quarantines_invalid_requests_and_is_idempotent(
    spark, odd_dir, given, scratch
):
    paths = given("bid_requests"), odd_dir, scratch("decisions")
    first_run, second_run = (run_bidding(spark, *paths).collect() for _ in range(2))
    assert_same_rows(second_run, first_run)
    quarantined_rows = read_table(spark, scratch("decisions_rejected")).collect()
    assert (
        len(first_run) + len(quarantined_rows)
        == load(spark, odd_dir, "bid_requests").count()
    )
    assert {row.error for row in quarantined_rows} == {"bad_email", "bad_query"}


def test_bidding_resumed_from_profile_store_matches_full_run(
    spark, odd_dir, given, scratch
):
    requests_df = load(spark, odd_dir, "bid_requests")
    is_early = requests_df.ts < timestamp_ntz_literal(MONDAY)
    write_table(requests_df.filter(is_early), scratch("early"))
    write_table(requests_df.filter(~is_early), scratch("late"))
    store = scratch("store")
    run_profile_upsert(spark, scratch("early"), store)
    resumed_df = run_bidding(
        spark, scratch("late"), odd_dir, scratch("resumed"), profiles_path=store
    )
    full_df = run_bidding(spark, given("bid_requests"), odd_dir, scratch("whole"))
    assert_same_rows(
        resumed_df.collect(), [row for row in full_df.collect() if row.ts >= MONDAY]
    )
