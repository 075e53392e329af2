"""Tests for Shapley values against a brute-force average over all feature permutations."""

import random
from itertools import permutations
from statistics import fmean

import pytest

from bidloom.models import explaining
from bidloom.models.explaining import explain
from bidloom.models.trees import Node, TreeModel
from bidloom.plans.quality import explain_click_scores
from bidloom.plans.shared_sql import FLAGS, LATEST_RUN, RANKED_RUNS, tree_margin_ctes
from tests.brute_force import walk
from tests.comparing import connect_duckdb
from tests.tables import INF, NAN, random_tree

FEATURE_NAMES = ("a", "b", "c", "untested")
FEATURES_SCHEMA = "id long, " + ", ".join(f"{name} double" for name in FEATURE_NAMES)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(3)
    trees = [
        [Node(**node) for node in random_tree(rng, FEATURE_NAMES[:3], depth)]
        for depth in range(7)
    ]
    return TreeModel(FEATURE_NAMES, dict(enumerate(trees, start=1)))


def random_rows(seed, count):
    rng = random.Random(seed)
    values = [None, NAN, INF, -INF, 0.0, 0.1, 0.3, 0.5, 1.0, 2.5, 7.0]
    return [(i, *rng.choices(values, k=len(FEATURE_NAMES))) for i in range(count)]


def brute_force_shapley_values(model, row, baseline):
    def evaluate_coalition(coalition):
        hybrid_rows = (
            {
                n: (row if n in coalition else baseline_row)[1 + i]
                for i, n in enumerate(FEATURE_NAMES)
            }
            for baseline_row in baseline
        )
        return fmean(
            sum(walk(tree, features) for tree in model.trees.values())
            for features in hybrid_rows
        )

    def marginal_contribution(order, name):
        return evaluate_coalition(order[: order.index(name) + 1]) - evaluate_coalition(
            order[: order.index(name)]
        )

    values = [
        fmean(
            marginal_contribution(order, name) for order in permutations(FEATURE_NAMES)
        )
        for name in FEATURE_NAMES
    ]
    return row[0], evaluate_coalition(FEATURE_NAMES), evaluate_coalition(()), *values


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_shapley_values_match_brute_force(frame, model, monkeypatch, broadcast_rows):
    monkeypatch.setattr(explaining, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = random_rows(1, 25)
    baseline = random_rows(2, 20) + random_rows(2, 5)
    actual = sorted(
        explain(
            model, frame(FEATURES_SCHEMA, rows), frame(FEATURES_SCHEMA, baseline), "id"
        ).collect()
    )
    assert actual == [
        pytest.approx(brute_force_shapley_values(model, row, baseline), abs=1e-10)
        for row in rows
    ]
    assert {row.from_untested for row in actual} == {0}


def test_empty_baseline_returns_null_contributions(frame, model):
    (row,) = explain(
        model,
        frame(FEATURES_SCHEMA, random_rows(1, 1)),
        frame(FEATURES_SCHEMA, []),
        "id",
    ).collect()
    assert row.log_odds is not None and set(row[2:]) == {None}


def test_archive_base_value_plus_contributions_equals_log_odds(spark, data_dir):
    actual = explain_click_scores(spark, data_dir).toPandas().set_index("impression_id")
    archive_ctes = tree_margin_ctes(
        f"(SELECT *, {FLAGS} FROM impression_archive)", LATEST_RUN
    )
    base_value, impression_count = (
        connect_duckdb(data_dir)
        .sql(
            f"WITH RECURSIVE {RANKED_RUNS}, {archive_ctes}"
            " SELECT avg(margin), (SELECT count(DISTINCT impression_id) FROM impressions) FROM scored"
        )
        .fetchall()[0]
    )
    assert len(actual) == impression_count and list(set(actual.base)) == pytest.approx(
        [base_value]
    )
    assert (
        actual.drop(columns="log_odds").sum(axis=1) - actual.log_odds
    ).abs().max() < 1e-9
