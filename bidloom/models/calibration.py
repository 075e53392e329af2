"""Calibrate served probabilities with Platt scaling, fitting all keys with damped Newton steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.impressions import LABEL_COL, is_labelled
from bidloom.functions.statistics import logistic, logit, log_loss_from_logit
from bidloom.models.logistic import STEP_TOLERANCE, LOSS_TOLERANCE, MAX_ITERATIONS
from bidloom.operators.skew import broadcast_if_small
from bidloom.session import cached
from bidloom.sources.storage import checkpoint_dataframe

# The best coefficients found so far for a key, with their loss and objective.
_BEST_FIT_SCHEMA = (
    "struct<slope: double, intercept: double, loss: double, objective: double>"
)


def fit_calibration(
    predictions: DataFrame, key: str, proba_col: str = "proba", label: str = LABEL_COL
) -> DataFrame:
    """Fit a `slope` and `intercept` on the log odds for each key (Platt 1999).

    The total log loss has an L2 penalty of half the squared distance from the identity (slope 1,
    intercept 0), so keys with little data or a single class still have a solution. The result also
    includes `scored`, `loss_before` and `loss_after`. All keys are fitted in the same passes and
    their coefficients stay in a DataFrame, so any number of keys works. Keys must not be null.
    """
    is_valid = is_labelled(label) & (F.col(proba_col) > 0) & (F.col(proba_col) < 1)
    examples = (
        predictions.filter(is_valid)
        .select(key, logit(proba_col), label)
        .toDF(key, "x", "y")
    )
    with cached(examples):
        initial_df = examples.selectExpr("*", "1D AS try_slope", "0D AS try_intercept")
        initial_stats_df = _evaluate_trials(initial_df, key, []).withColumns(
            {
                "loss_before": F.col("loss") / F.col("scored"),
                "best": F.lit(None).cast(_BEST_FIT_SCHEMA),
            }
        )
        fits_df = checkpoint_dataframe(_compute_next_trials(initial_stats_df, key))
        for _ in range(MAX_ITERATIONS):
            num_keys, num_unconverged = fits_df.agg(
                F.count("*"), F.count_if("moving")
            ).first()
            if not num_unconverged:
                return fits_df.selectExpr(
                    key,
                    "scored",
                    "try_slope AS slope",
                    "try_intercept AS intercept",
                    "loss_before",
                    "least(best.loss / scored, loss_before) AS loss_after",
                )
            trials_df = examples.join(broadcast_if_small(fits_df, num_keys), key)
            stats_df = _evaluate_trials(trials_df, key, ["loss_before", "best"])
            fits_df = checkpoint_dataframe(_compute_next_trials(stats_df, key))
    raise ArithmeticError(
        f"The calibration did not converge in {MAX_ITERATIONS} passes"
    )


def _evaluate_trials(
    trials_df: DataFrame, key: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Compute each key's loss and regularised gradient and Hessian at the trial coefficients."""
    return (
        trials_df.withColumn("margin", F.expr("try_slope * x + try_intercept"))
        .withColumn("p", logistic("margin"))
        .groupBy(key, "try_slope", "try_intercept", *passthrough_cols)
        .agg(
            F.count("*").alias("scored"),
            F.sum(log_loss_from_logit("margin", "y")).alias("loss"),
            F.expr("sum((p - y) * x) + try_slope - 1 AS g_s"),
            F.expr("sum(p - y) + try_intercept AS g_i"),
            F.expr("sum(p * (1 - p) * x * x) + 1 AS h_ss"),
            F.expr("sum(p * (1 - p) * x) AS h_si"),
            F.expr("sum(p * (1 - p)) + 1 AS h_ii"),
        )
    )


def _compute_next_trials(stats_df: DataFrame, key: str) -> DataFrame:
    """Take a Newton step if the objective improved; otherwise backtrack halfway to the best fit."""
    return (
        stats_df.selectExpr(
            "*",
            "loss + (pow(try_slope - 1, 2) + pow(try_intercept, 2)) / 2 AS objective",
            "(h_si * g_i - h_ii * g_s) / (h_ss * h_ii - h_si * h_si) AS step_s",
            "(h_si * g_s - h_ss * g_i) / (h_ss * h_ii - h_si * h_si) AS step_i",
        )
        .selectExpr(
            "*",
            f"best IS NULL OR objective <= best.objective * (1 + {LOSS_TOLERANCE}) AS improved",
            "struct(try_slope AS slope, try_intercept AS intercept, loss, objective) AS tried",
        )
        .selectExpr(
            key,
            "scored",
            "loss_before",
            "if(improved, tried, best) AS best",
            "if(improved, try_slope + step_s, (try_slope + best.slope) / 2) AS try_slope",
            "if(improved, try_intercept + step_i, (try_intercept + best.intercept) / 2)"
            " AS try_intercept",
            f"NOT improved OR greatest(abs(step_s), abs(step_i)) >= {STEP_TOLERANCE} AS moving",
        )
    )
