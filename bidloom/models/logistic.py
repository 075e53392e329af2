"""Logistic regression CTR model, fitted with Newton's method.

A single aggregation computes the loss, gradient and Hessian, so fitting usually takes fewer than
ten passes, none of which shuffles the input rows. The step is halved whenever the loss increases.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.impressions import LABEL_COL, MODEL_FEATURES
from bidloom.functions.statistics import logistic, log_loss_from_logit
from bidloom.session import cached

DEFAULT_L2 = 1e-4
MAX_ITERATIONS = 200
# Convergence is quadratic, so the error after a step this small is roughly its square.
STEP_TOLERANCE = 1e-6
# Relative tolerance for floating-point differences caused by summation order.
LOSS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticModel:
    """Feature weights and an intercept. Predictions are native Spark expressions."""

    weights: Mapping[str, float]
    intercept: float

    def margin(self) -> Column:
        """Return the log odds of a click, or null if any feature is null."""
        terms = (
            f"{float(weight)!r}D * `{name}`" for name, weight in self.weights.items()
        )
        return F.expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))

    def proba(self) -> Column:
        """Return the predicted click probability."""
        return logistic(self.margin())


def fit_logistic(
    df: DataFrame,
    inputs: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL_COL,
    l2: float = DEFAULT_L2,
) -> LogisticModel | None:
    """Minimise the mean log loss plus `l2 / 2` times the squared weights. Features must be finite.

    Returns None unless both classes are present, because the intercept isn't regularised and no
    minimum exists otherwise.
    """

    def to_model(coefs: np.ndarray) -> LogisticModel:
        return LogisticModel(dict(zip(inputs, coefs[1:].tolist())), float(coefs[0]))

    penalty = np.array([0.0, *[l2] * len(inputs)])
    with cached(df.select(*inputs, label)) as examples:
        click_rate = examples.agg(F.avg(label)).first()[0]
        if click_rate in (None, 0, 1):
            return None
        best_coefs, best_loss = np.zeros(len(penalty)), np.inf
        step = np.array([np.log(click_rate / (1 - click_rate)), *[0.0] * len(inputs)])
        for _ in range(MAX_ITERATIONS):
            coefs = best_coefs + step
            loss, gradient, hessian = _compute_loss_and_derivatives(
                examples, to_model(coefs), label
            )
            loss += penalty @ coefs**2 / 2
            if not loss <= best_loss * (1 + LOSS_TOLERANCE):
                step /= 2
                continue
            best_coefs, best_loss = coefs, loss
            step = -np.linalg.solve(
                hessian + np.diag(penalty), gradient + penalty * coefs
            )
            feature_scales = np.sqrt(np.diag(hessian) / hessian[0, 0])
            if np.abs(step * np.maximum(feature_scales, 1)).max() < STEP_TOLERANCE:
                return to_model(best_coefs + step)
    raise ArithmeticError(
        f"The logistic fit did not converge in {MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    examples: DataFrame, model: LogisticModel, label: str
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian, with the intercept at index 0."""
    terms = ["1", *(f"`{name}`" for name in model.weights)]
    upper_idx = np.triu_indices(len(terms))
    gradient_sql = ", ".join(f"sum((_proba - `{label}`) * {term})" for term in terms)
    hessian_sql = ", ".join(
        f"sum(_bend * {terms[i]} * {terms[j]})" for i, j in zip(*upper_idx)
    )
    count, loss, gradient, upper_triangle = (
        examples.withColumn("_margin", model.margin())
        .withColumn("_proba", logistic("_margin"))
        .withColumn("_bend", F.expr("_proba * (1 - _proba)"))
        .agg(
            F.count("*"),
            F.sum(log_loss_from_logit("_margin", label)),
            F.expr(f"array({gradient_sql})"),
            F.expr(f"array({hessian_sql})"),
        )
        .first()
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_idx] = hessian.T[upper_idx] = upper_triangle
    return loss / count, np.array(gradient) / count, hessian / count
