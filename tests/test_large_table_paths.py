"""Force the large-table optimizations on small inputs and check that results are unchanged."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidloom.operators import distributions, two_samples
from bidloom.operators.distributions import coarsen_slices
from bidloom.operators.drift import compute_max_feature_ks, compute_numeric_drift
from bidloom.operators.skew import estimate_distribution
from bidloom.plans import drift, traffic
from tests.brute_force import ks_and_wasserstein
from tests.comparing import assert_matches_sql
from tests.statements import REFERENCE_SQL


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(distributions, "MIN_ROWS_TO_COARSEN", 0)
    monkeypatch.setattr(distributions, "MAX_PICKED_SHARE", math.inf)


@pytest.mark.parametrize(
    "query",
    [
        drift.drift_report,
        drift.price_drift_by_slice,
        drift.daily_score_drift,
        traffic.median_price_by_slice,
    ],
)
def test_coarsened_queries_match_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    "shift, scale",
    [(0, 1), (0.5, 1), (0, 2), (50, 1)],
    ids=["same", "moved", "crossing", "apart"],
)
def test_coarsened_statistics_match_brute_force(frame, shift, scale):
    rng = np.random.default_rng(7)
    baseline = rng.normal(size=5000)
    current = rng.normal(shift, scale, size=3000).round(2)
    dfs = [frame("x double", zip(sample.tolist())) for sample in (baseline, current)]
    ks, wasserstein = ks_and_wasserstein(baseline, current)
    row = compute_numeric_drift(*dfs, ["x"]).first()
    actual = (
        compute_max_feature_ks(*dfs, ["x"]),
        row.ks,
        row.wasserstein,
        row.distance,
    )
    assert actual == pytest.approx(
        (ks, ks, wasserstein, wasserstein / baseline.std()), rel=1e-10
    )


def test_coarsening_aggregates_unselected_slices_unless_over_broadcast_limit(
    spark, monkeypatch
):
    df = spark.range(10_000).selectExpr("double(id) AS value", "1 AS n")
    distribution = estimate_distribution(df, ordered=["value"], slices=10)
    is_first = F.col("previous").isNull()
    coarsened_df = coarsen_slices(df, [], ["n"], distribution, is_first)
    row_count, total_weight = coarsened_df.agg(F.count("*"), F.sum("n")).first()
    assert row_count < 2000 and total_weight == 10_000
    monkeypatch.setattr(distributions, "MAX_BROADCAST_ROWS", 0)
    assert coarsen_slices(df, [], ["n"], distribution, is_first) is df


@pytest.mark.parametrize(
    "values",
    [
        [
            -1.7e308,
            -1.00001,
            -1.0,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            1e-323,
            1.0,
            1.00001,
            1.7e308,
        ],
        1e9 + np.arange(2000) / 7,
        -np.linspace(0.999, 1.001, 2000),
    ],
    ids=["extreme", "crowded", "negative"],
)
def test_max_ks_is_exact_for_closely_spaced_values(frame, monkeypatch, values):
    monkeypatch.setattr(two_samples, "MAX_UNCUT_VALUES", 5)
    baseline, current = np.random.default_rng(3).choice(values, size=(2, 1500))
    dfs = [frame("x double", zip(sample.tolist())) for sample in (baseline, current)]
    assert (
        compute_max_feature_ks(*dfs, ["x"]) == ks_and_wasserstein(baseline, current)[0]
    )


@pytest.mark.parametrize("known, scans", [(None, 2), (0.5, 1)])
def test_max_ks_rescans_only_if_result_could_change(spark, frame, known, scans):
    baseline, current = np.random.default_rng(5).uniform(1, 1.01, size=(2, 2000))
    rows = [(x, 1, 0) for x in baseline.tolist()] + [
        (x, 0, 1) for x in current.tolist()
    ]
    df = frame("value double, baseline int, current int", rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    actual = two_samples.compute_max_group_ks(
        df.mapInArrow(count_rows, df.schema), [], known
    )
    assert actual == (known or ks_and_wasserstein(baseline, current)[0])
    assert rows_read.value == scans * len(rows)
