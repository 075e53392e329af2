"""Evaluation metrics for click prediction.

Metrics take outcome counts: rows with a score `value` and the number of `positives` (clicks) and
`negatives` at that score. An individual prediction has a count of 1 in one and 0 in the other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.impressions import LABEL_COL, is_labelled
from bidloom.functions.numeric import ColumnLike, as_column, flag
from bidloom.functions.statistics import clipped_log_loss
from bidloom.operators.distributions import (
    VALUE,
    with_cumulative_weights,
    merge_sketches,
    build_quantile_sketches,
    sum_weights,
    evenly_spaced_quantiles,
)
from bidloom.operators.skew import compute_range_cuts
from bidloom.operators.summaries import sum_columns
from bidloom.operators.timelines import Timelines

CLASS_THRESHOLD = 0.5
POSITIVES, NEGATIVES = OUTCOMES = ("positives", "negatives")


def is_probability(proba: ColumnLike = "proba") -> Column:
    """Return whether the value is in [0, 1]. False for NaN."""
    return as_column(proba).between(0.0, 1.0)


def predict_label(
    proba: ColumnLike = "proba", threshold: float = CLASS_THRESHOLD
) -> Column:
    """Return the predicted class: 1 if the probability is strictly above the threshold, else 0."""
    return (as_column(proba) > threshold).cast("int")


def to_outcome_counts(
    predictions_df: DataFrame,
    *extra_cols: ColumnLike,
    proba_col: str = "proba",
    label_col: str = LABEL_COL,
) -> DataFrame:
    """Convert labeled predictions with a valid probability to outcome counts."""
    return predictions_df.filter(
        is_labelled(label_col) & is_probability(proba_col)
    ).select(
        *extra_cols,
        F.col(proba_col).alias(VALUE),
        F.col(label_col).cast("long").alias(POSITIVES),
        (1 - F.col(label_col)).cast("long").alias(NEGATIVES),
    )


def log_loss(proba: ColumnLike = VALUE) -> Column:
    """Return an aggregate expression for mean binary cross-entropy, null for empty input."""
    proba = as_column(proba)
    positives = F.col(POSITIVES)
    negatives = F.col(NEGATIVES)
    loss = positives * clipped_log_loss(proba) + negatives * clipped_log_loss(1 - proba)
    return F.try_divide(F.sum(loss), F.sum(positives + negatives))


def confusion_counts(predicts_click: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix: `tp`, `fp`, `fn` and `tn`."""
    cells = {
        "tp": (predicts_click, POSITIVES),
        "fp": (predicts_click, NEGATIVES),
        "fn": (~predicts_click, POSITIVES),
        "tn": (~predicts_click, NEGATIVES),
    }
    return [
        F.sum(F.when(condition, F.col(outcome)).otherwise(0)).alias(name)
        for name, (condition, outcome) in cells.items()
    ]


def with_class_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add `accuracy`, `precision`, `recall` and `f1`. A metric is 0 if its denominator is zero."""
    ratios = {
        "accuracy": "tp + tn, tp + fp + fn + tn",
        "precision": "tp, tp + fp",
        "recall": "tp, tp + fn",
        "f1": "2 * tp, 2 * tp + fp + fn",
    }
    return confusion_df.withColumns(
        {
            name: F.expr(f"coalesce(try_divide({ratio}), 0D)")
            for name, ratio in ratios.items()
        }
    )


def roc_auc(
    df: DataFrame, keys: Sequence[str] = (), cuts: Sequence[float] | None = None
) -> DataFrame:
    """Compute `positives`, `negatives` and exact `roc_auc` (null if a class is absent) per group.

    Each positive outranks the negatives with a lower score, and ties count as half, so a cumulative
    count avoids comparing all pairs. For `cuts`, see `with_cumulative_weights`.
    """
    cuts = compute_range_cuts(df, VALUE) if cuts is None else cuts
    outranked_negatives = F.col("negatives_upto") - F.col(NEGATIVES) / 2
    pair_count = F.sum(POSITIVES).cast("double") * F.sum(NEGATIVES)
    return (
        with_cumulative_weights(sum_weights(df, keys, OUTCOMES), keys, OUTCOMES, cuts)
        .groupBy(*keys)
        .agg(
            *(F.max(f"{outcome}_total").alias(outcome) for outcome in OUTCOMES),
            F.try_divide(
                F.sum(F.col(POSITIVES) * outranked_negatives), pair_count
            ).alias("roc_auc"),
        )
    )


def compute_roc_points(df: DataFrame) -> DataFrame:
    """Compute one ROC and precision-recall point per distinct score, ranked by descending score."""
    counts_df = sum_weights(df, [], OUTCOMES).withColumn(
        "scores", F.lit(1).cast("long")
    )
    cumulative_df = with_cumulative_weights(
        counts_df, [], [*OUTCOMES, "scores"], compute_range_cuts(df, VALUE)
    )

    def sum_at_or_above(weight_col: str) -> Column:
        return F.expr(f"{weight_col}_total - {weight_col}_upto + {weight_col}")

    tp = sum_at_or_above(POSITIVES)
    fp = sum_at_or_above(NEGATIVES)
    return cumulative_df.select(
        sum_at_or_above("scores").alias("position"),
        F.col(VALUE).alias("proba"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "positives_total").alias("tpr"),
        F.try_divide(fp, "negatives_total").alias("fpr"),
        F.try_divide(tp, tp + fp).alias("precision"),
    )


def build_score_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a score `sketch` and `rows` count per group and `outcome` from individual predictions."""
    outcome = F.when(F.col(POSITIVES) > 0, POSITIVES).otherwise(NEGATIVES)
    return build_quantile_sketches(
        df.withColumn("outcome", outcome), [*keys, "outcome"], VALUE, "rows"
    )


def approx_roc_auc(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate `roc_auc` per group to within 0.005, with exact outcome counts.

    `sketches_df` is the output of `build_score_sketches` at the same or a finer grain.
    """
    merged_df = sketches_df.groupBy(*keys, "outcome").agg(
        evenly_spaced_quantiles(merge_sketches("sketch"), F.sum("rows")).alias("points")
    )
    points_df = merged_df.withColumn(VALUE, F.explode("points"))
    outcome_weights = {name: flag(F.col("outcome") == name) for name in OUTCOMES}
    estimates_df = roc_auc(
        points_df.withColumns(outcome_weights), keys, cuts=[]
    ).select(*keys, "roc_auc")
    return (
        sketches_df.withColumns(
            {name: weight * F.col("rows") for name, weight in outcome_weights.items()}
        )
        .unionByName(estimates_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*sum_columns(*OUTCOMES), F.max("roc_auc").alias("roc_auc"))
    )


def build_calibration_table(
    df: DataFrame, key: str, row_id_col: str, groups: int = 10
) -> DataFrame:
    """Compare predicted and observed click rates in equal-frequency score bins for each key.

    Individual predictions are assigned a `group` by descending score, with ties broken by
    `row_id_col`. `gain` is the cumulative fraction of the key's clicks, including the current group.
    """
    timeline_df = df.withColumns({"_at": -F.col(VALUE), "_rank": F.lit(1).cast("long")})
    sizes_df = df.groupBy(key).agg(F.count("*").alias("_size"))
    seeded_df = timeline_df.unionByName(sizes_df, allowMissingColumns=True)
    ranked_df = (
        Timelines.of(timeline_df, key, "_at", row_id_col)
        .running(seeded_df, {"_rank": F.sum, "_size": F.max})
        .filter(F.col(VALUE).isNotNull())
    )
    calibration_df = ranked_df.groupBy(
        key, F.expr(f"int(1 + {groups} * (_rank - 1) div _size) AS group")
    ).agg(
        F.count("*").alias("scored"),
        F.sum(POSITIVES).alias("clicks"),
        F.avg(VALUE).alias("mean_proba"),
        F.avg(POSITIVES).alias("click_rate"),
    )
    key_window = Window.partitionBy(key)
    cumulative_clicks = F.sum("clicks").over(key_window.orderBy("group"))
    return calibration_df.withColumn(
        "gain", F.try_divide(cumulative_clicks, F.sum("clicks").over(key_window))
    )
