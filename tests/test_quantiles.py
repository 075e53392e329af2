"""Tests for binning, cumulative sums and quantiles."""

import math
import random
from fractions import Fraction

import pytest

from bidloom.operators import quantiles
from bidloom.operators.binning import distinct_cuts, with_bins
from bidloom.operators.distributions import with_cumulative_weights
from bidloom.operators.features import impute_median
from bidloom.operators.quantiles import exact_medians, exact_quantiles, median_by
from tests.comparing import assert_same_rows
from tests.tables import INF, NAN


def test_bin_index_counts_cut_points_at_or_below_value(frame):
    values = [-INF, -0.0, 0.0, 0.5, 1.0, INF, NAN, None]
    cuts = distinct_cuts([1.0, -0.0, 1.0, INF, NAN, None])
    binned_df = with_bins(
        frame("x double", zip(values)), {"cut": ("x", cuts), "uncut": ("x", [])}
    )
    assert [row.cut for row in binned_df.collect()] == [0, 1, 1, 1, 2, 2, None, None]
    assert [row.uncut for row in binned_df.collect()] == [0, 0, 0, 0, 0, 0, None, None]


@pytest.mark.parametrize("cuts", [[], [2.0], [-5.0, 1.5, 1.6, 3.0, 99.0]])
def test_cumulative_sums_are_independent_of_cut_points(frame, cuts):
    rows = [("a", 3.0, 4), ("a", 1.0, 2), (None, 2.0, 7), ("a", 2.0, 1)]
    cumulative_df = with_cumulative_weights(
        frame("g string, value double, n long", rows), ["g"], ["n"], cuts
    )
    result_df = cumulative_df.select("g", "value", "previous", "n_upto", "n_total")
    expected = [("a", 1.0, None, 2, 7), ("a", 2.0, 1.0, 3, 7), ("a", 3.0, 2.0, 7, 7)]
    assert_same_rows(result_df.collect(), [*expected, (None, 2.0, None, 7, 7)])


@pytest.mark.parametrize("rel_err", [0, 0.01])
def test_imputes_missing_values_with_lower_median(frame, rel_err):
    df = frame(
        "x double, empty double", [(x, NAN) for x in (1.0, 2.0, 3.0, 4.0, None, NAN)]
    )
    imputed_rows = impute_median(df, ["x", "empty"], rel_err).collect()
    assert [row.x for row in imputed_rows] == [1, 2, 3, 4, 2, 2]
    assert {row.empty for row in imputed_rows} == {None}


def test_median_can_be_infinite(frame):
    df = frame("high double, low double", [(INF, -INF), (INF, -INF), (1.0, 1.0)])
    assert exact_medians(df, ["high", "low"]) == {"high": INF, "low": -INF}


@pytest.mark.parametrize(
    "most_uncut", [quantiles.MAX_UNCUT_VALUES, 0], ids=["small", "sliced"]
)
def test_quantiles_are_exact_despite_sketch_error(frame, monkeypatch, most_uncut):
    monkeypatch.setattr(quantiles, "MAX_UNCUT_VALUES", most_uncut)
    rng = random.Random(3)
    values = [
        rng.choice([1.0, rng.lognormvariate(0, 3), -rng.random()])
        for _ in range(30_011)
    ]
    probs = [
        Fraction(1, 30_011),
        Fraction(1, 10),
        Fraction(1, 2),
        Fraction(99, 100),
        Fraction(1),
    ]
    df = frame("x double", zip([*values, None, NAN])).repartition(7)
    expected = [sorted(values)[math.ceil(prob * len(values)) - 1] for prob in probs]
    assert exact_quantiles(df, ["x"], probs) == {"x": expected}


def test_computes_median_per_group(frame):
    rows = [("a", x) for x in (4.0, 1.0, 3.0, 2.0, NAN)] + [(None, 9.0), ("b", None)]
    medians_df = median_by(frame("g string, x double", rows), ["g"], "x")
    assert_same_rows(medians_df.collect(), [("a", 4, 2.0), (None, 1, 9.0)])
