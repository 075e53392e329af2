"""Tests for tree scoring, gradient boosting, logistic regression and calibration."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from bidloom.models.boosting import (
    BinnedInput,
    BoostingSettings,
    to_tree_model,
    boost,
    choose_bins,
    build_histogram,
    train_ctr_model,
    build_weighted_examples,
)
from bidloom.models.calibration import fit_calibration
from bidloom.models.evaluation import evaluate
from bidloom.models.logistic import fit_logistic
from bidloom.models.registry import Registry
from bidloom.models.trees import Node, TreeModel, predict_proba
from bidloom.operators.features import with_flags
from bidloom.operators.sampling import train_test_split
from bidloom.plans.shared_sql import USABLE_PREDICTIONS
from bidloom.sources.synthetic import generate_impressions
from bidloom.sources.tables import load
from tests.brute_force import auc, walk
from tests.comparing import connect_duckdb
from tests.tables import INF, NAN, random_tree

FAST_BOOSTING_SETTINGS = BoostingSettings(trees=8, max_depth=3)


@pytest.fixture(scope="module")
def split(spark):
    return train_test_split(
        with_flags(generate_impressions(spark, 50_000)), ["impression_id"]
    )


@pytest.mark.parametrize(
    "inputs, trees, depth",
    [(3, 5, 0), (3, 150, 3), (12, 4, 8)],
    ids=["leaves", "many", "deep"],
)
def test_scoring_matches_reference_tree_traversal(frame, inputs, trees, depth):
    rng = random.Random(depth)
    feature_names = tuple(f"x{i}" for i in range(inputs))
    forest = [
        [Node(**node) for node in random_tree(rng, feature_names, depth)]
        for _ in range(trees)
    ]
    model = TreeModel(feature_names, dict(enumerate(forest, start=1)))
    values = [None, NAN, INF, -INF, -0.0, 0.1, 0.3, 0.5, 1.0, 2.5, 7.0]
    rows = [rng.choices(values, k=inputs) for _ in range(400)]
    df = frame(", ".join(f"{name} double" for name in feature_names), rows)
    scored_rows = df.select(model.margin(), model.staged_margins()).collect()
    for row, (margin, staged_margins) in zip(rows, scored_rows, strict=True):
        expected = list(
            accumulate(walk(tree, dict(zip(feature_names, row))) for tree in forest)
        )
        assert [*staged_margins, margin] == pytest.approx(
            [*expected, expected[-1]], abs=1e-9
        )


def test_predict_proba_raises_on_missing_feature_column(frame):
    model = TreeModel(("x", "absent"), {1: [Node(leaf=0.0)]})
    with pytest.raises(ValueError, match="absent"):
        predict_proba(model, frame("x double", [(1.0,)]))


def test_root_split_is_optimal(spark):
    df = spark.range(3000).selectExpr(
        "id % 7 AS a", "id % 4 AS b", "int(id % 4 > 1) AS is_clicked"
    )
    stump = train_ctr_model(
        df, ["a", "b"], settings=BoostingSettings(trees=1, max_depth=1)
    )
    assert stump.trees[1][0] == Node("b", 2.0, below=1, above=2, missing=1)


def test_saved_model_matches_mllib_trained_on_histogram_and_raw_rows(
    spark, frame, tmp_path
):
    rng = np.random.default_rng(1)
    bins = rng.integers(-1, 4, size=(5000, 3))
    clicks = (rng.random(5000) < np.abs(bins).prod(axis=1) / 30).astype(int)
    df = frame(
        "a long, b long, c long, label long", np.column_stack([bins, clicks]).tolist()
    )
    examples_df = VectorAssembler(
        inputCols=list("abc"), outputCol="features"
    ).transform(df)
    examples_df = examples_df.withColumn("weight", F.lit(1.0)).replace(
        -1, None, list("abc")
    )

    inputs = [BinnedInput(name, [1.0, 2.0, 3.0]) for name in "abc"]
    histogram_model = boost(
        build_weighted_examples(build_histogram(examples_df, inputs, "label")),
        FAST_BOOSTING_SETTINGS,
    )
    registry = Registry(spark, str(tmp_path))
    with registry.start_runs("trial", {"trial": {}}) as (run,):
        run.model = to_tree_model(spark, histogram_model, inputs)
    scored_df = predict_proba(registry.newest_model("trial"), examples_df)
    for mllib_model in (histogram_model, boost(examples_df, FAST_BOOSTING_SETTINGS)):
        rows = mllib_model.transform(scored_df).collect()
        assert [row.proba for row in rows] == pytest.approx(
            [row.probability[1] for row in rows]
        )


def test_histogram_size_is_bounded_by_bin_count(spark):
    df = spark.range(200_000).selectExpr(
        "rand(1) AS x", "rand(2) AS y", "int(id % 2) AS label"
    )
    histogram_df = build_histogram(df, choose_bins(df, ["x", "y"], 8), "label")
    num_cells, num_rows, clicks = histogram_df.agg(
        F.count("*"), F.sum("rows"), F.sum("clicks")
    ).first()
    assert num_cells <= 9 * 9 and (num_rows, clicks) == (200_000, 100_000)


def test_default_model_meets_auc_threshold_on_synthetic_holdout(split):
    train_df, test_df = split
    model = train_ctr_model(train_df)
    assert len(model.trees) == 100 and max(map(len, model.trees.values())) <= 2**7 - 1
    scored_pdf = predict_proba(model, test_df).toPandas()
    metrics = evaluate([model], test_df).first()
    assert metrics.roc_auc > 0.78
    assert metrics.roc_auc == pytest.approx(
        auc(scored_pdf.is_clicked, scored_pdf.proba), abs=1e-12
    )
    assert metrics.accuracy == pytest.approx(
        (scored_pdf.predicted == scored_pdf.is_clicked).mean()
    )
    assert scored_pdf.proba.mean() == pytest.approx(0.0277, abs=0.003)


def test_training_is_independent_of_partitioning(split):
    train_df, _ = split
    shuffled_df = train_df.repartition(5).sortWithinPartitions("user_id")
    first, second = (
        train_ctr_model(df, settings=FAST_BOOSTING_SETTINGS)
        for df in (train_df, shuffled_df)
    )
    assert first == second


def test_model_imputes_median_price_and_learns_from_other_nulls(spark, frame):
    df = spark.range(9000).selectExpr(
        "double(id % 9) AS ad_spend_cpm",
        "if(id % 10 = 0, null, 1D) AS other",
        "int(id % 9 = 4 OR id % 10 = 0) AS is_clicked",
    )
    model = train_ctr_model(
        df, ["ad_spend_cpm", "other"], settings=BoostingSettings(20, 6, 1.0)
    )
    cases = [(None, 1.0), (4.0, 1.0), (3.0, 1.0), (3.0, None)]
    test_df = frame("ad_spend_cpm double, other double", cases)
    null_price, median, below_median, null_other = (
        r.proba for r in predict_proba(model, test_df).collect()
    )
    assert null_price == median > 0.99 and below_median < 0.01 and null_other > 0.99


def test_small_ensemble_mean_prediction_matches_click_rate(split):
    train_df, _ = split
    scored_df = predict_proba(
        train_ctr_model(train_df, settings=FAST_BOOSTING_SETTINGS), train_df
    )
    mean_proba, click_rate = scored_df.agg(F.avg("proba"), F.avg("is_clicked")).first()
    assert mean_proba == pytest.approx(click_rate, rel=0.01)


def test_training_raises_on_empty_input(split):
    with pytest.raises(ValueError, match="no labelled rows"):
        train_ctr_model(split[0].limit(0))


def test_logistic_fit_matches_mllib(split):
    feature_cols = ["ad_spend_cpm", "historical_user_ctr", "is_peak_hour"]
    df = split[1].dropna()
    model = fit_logistic(df, feature_cols)
    lr = LogisticRegression(
        labelCol="is_clicked", regParam=1e-4, standardization=False, tol=1e-14
    )
    expected = lr.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
    )
    actual = [model.intercept, *model.weights.values()]
    assert actual == pytest.approx(
        [expected.intercept, *expected.coefficients], rel=1e-4
    )


def test_logistic_fit_converges_on_separable_data_with_outlier(frame):
    rows = np.array([(x, 1.0, x > 2) for x in (0.0, 1.0, 2.0, 2.0, 2.0, 3.0, 1e4)])
    df = frame("x double, constant double, is_clicked double", rows.tolist())
    model = fit_logistic(df, ["x", "constant"])
    weights = np.array(list(model.weights.values()))
    errors = 1 / (1 + np.exp(-(rows[:, :2] @ weights + model.intercept))) - rows[:, 2]
    gradient = [errors.mean(), *(errors @ rows[:, :2] / len(rows) + 1e-4 * weights)]
    assert gradient == pytest.approx([0, 0, 0], abs=1e-9)


def test_logistic_fit_returns_none_for_single_class(frame):
    assert (
        fit_logistic(frame("x double, is_clicked int", [(1.0, 0), (2.0, 0)]), ["x"])
        is None
    )


def test_calibration_minimizes_regularized_loss_per_run(spark, data_dir):
    fits = fit_calibration(load(spark, data_dir, "serving_log"), "run_id").collect()
    pdf = (
        connect_duckdb(data_dir)
        .sql(f"FROM {USABLE_PREDICTIONS} WHERE proba > 0 AND proba < 1")
        .df()
    )
    assert sorted(fit.run_id for fit in fits) == sorted(set(pdf.run_id))
    for fit in fits:
        run_pdf = pdf[pdf.run_id == fit.run_id]
        x, y = np.log(run_pdf.proba / (1 - run_pdf.proba)), run_pdf.is_clicked
        margins = (x, fit.slope * x + fit.intercept)
        errors = np.exp(-np.logaddexp(0, -margins[1])) - y
        gradient = [errors @ x + fit.slope - 1, errors.sum() + fit.intercept]
        assert gradient == pytest.approx([0, 0], abs=1e-5)
        losses = [np.mean(np.logaddexp(0, margin) - y * margin) for margin in margins]
        assert [fit.scored, fit.loss_before, fit.loss_after] == pytest.approx(
            [len(run_pdf), *losses]
        )
        assert fit.loss_after <= fit.loss_before
