"""Test model quality metrics against hand-calculated values and MLlib."""

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bidloom.operators.metrics import (
    build_calibration_table,
    confusion_counts,
    log_loss,
    to_outcome_counts,
    roc_auc,
    with_class_metrics,
)
from tests import brute_force
from tests.tables import NAN

PREDICTIONS_SCHEMA = "is_clicked long, proba double"


def test_auc_counts_ties_as_half_and_skips_invalid_rows(frame):
    valid_rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]
    df = frame(
        PREDICTIONS_SCHEMA,
        valid_rows + [(None, 0.2), (2, 0.2), (1, NAN), (1, None), (1, 1.5)],
    )
    assert roc_auc(to_outcome_counts(df)).collect() == [(2, 2, 0.875)]


def test_auc_is_null_for_single_class(frame):
    assert roc_auc(
        to_outcome_counts(frame(PREDICTIONS_SCHEMA, [(0, 0.1), (0, 0.2)]))
    ).collect() == [(0, 2, None)]


def test_auc_matches_brute_force_and_mllib(frame):
    rng = random.Random(8)
    scores = [rng.choice([0.25, rng.random()]) for _ in range(2000)]
    labels = [int(rng.random() < score) for score in scores]
    df = frame(PREDICTIONS_SCHEMA, zip(labels, scores))
    actual = roc_auc(to_outcome_counts(df)).first().roc_auc
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="proba", labelCol="is_clicked", numBins=0
    )
    assert actual == pytest.approx(brute_force.auc(labels, scores), abs=1e-12)
    assert actual == pytest.approx(evaluator.evaluate(df), abs=1e-12)


def test_log_loss_is_finite_for_confident_misclassification(frame):
    loss = (
        to_outcome_counts(frame(PREDICTIONS_SCHEMA, [(1, 0.0), (0, 0.5)]))
        .agg(log_loss())
        .first()[0]
    )
    assert loss == pytest.approx((math.log(1e15) + math.log(2)) / 2)


def test_precision_recall_and_f1_are_zero_without_positive_predictions(frame):
    df = to_outcome_counts(
        frame(PREDICTIONS_SCHEMA, [(0, 0.1), (0, 0.2), (0, 0.3), (1, 0.5)])
    )
    metrics = with_class_metrics(
        df.agg(*confusion_counts(F.col("value") > 0.5))
    ).first()
    assert metrics == (0, 0, 1, 3, 0.75, 0.0, 0.0, 0.0)


def test_calibration_table_breaks_score_ties_by_id(frame):
    tied_rows = [("a", n, int(n < 3), 0.5) for n in range(8)]
    df = frame(f"run string, id long, {PREDICTIONS_SCHEMA}", tied_rows)
    result_df = build_calibration_table(
        to_outcome_counts(df, "run", "id"), "run", "id", groups=4
    ).orderBy("group")
    assert result_df.select("scored", "clicks", "gain").collect() == [
        (2, 2, 2 / 3),
        (2, 1, 1.0),
        (2, 0, 1.0),
        (2, 0, 1.0),
    ]
