"""Tests that reports still return their totals and fixed rows for empty input tables."""

import pytest

from bidloom.plans import (
    bidding,
    drift,
    features,
    profiles,
    quality,
    streams,
    traffic,
    training,
)
from tests.comparing import assert_matches_sql
from tests.statements import REFERENCE_SQL
from tests.tables import make_edge_case_tables, write_tables

REGISTRY_TABLES = ("training_runs", "model_trees")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {
        name: rows if name in REGISTRY_TABLES else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize(
    "query",
    [
        traffic.ctr_by_slice,
        bidding.daily_bid_summary,
        bidding.bid_threshold_sweep,
        bidding.serve_bids,
        drift.drift_report,
        drift.categorical_drift_tests,
        quality.evaluate_stored_models,
        quality.log_loss_by_tree_count,
        streams.stream_bid_summary,
    ],
)
def test_exact_queries_match_reference_sql_on_empty_input(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)


@pytest.mark.parametrize(
    "query, expected",
    [
        (bidding.approx_bid_reach, [(None, None, 0, 0)]),
        (quality.approx_daily_roc_auc, [(None, 0, 0, None)]),
        (profiles.approx_heavy_users, []),
        (features.sample_baseline, []),
        (training.fit_logistic_scorer, []),
        (training.backtest_weekly_retraining, []),
        (training.recalibrate_served_scores, []),
    ],
)
def test_approximate_and_training_queries_handle_empty_input(
    spark, empty_dir, query, expected
):
    assert query(spark, empty_dir).collect() == expected
