"""Evaluate tree models on labelled data.

Rows between the same split thresholds get the same prediction. They are first aggregated into grid
cells in the JVM, so only one representative per cell is scored and the metrics remain exact.
"""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.impressions import LABEL_COL
from bidloom.functions.numeric import ColumnLike, named
from bidloom.functions.statistics import logistic
from bidloom.models.trees import TreeModel
from bidloom.operators.binning import distinct_cuts, double_array, with_bins
from bidloom.operators.distributions import MAX_UNCUT_VALUES, VALUE
from bidloom.operators.metrics import (
    CLASS_THRESHOLD,
    NEGATIVES,
    OUTCOMES,
    POSITIVES,
    confusion_counts,
    log_loss,
    roc_auc,
    with_class_metrics,
)
from bidloom.sources.storage import checkpoint_dataframe

CELL = "cell"


@dataclass(frozen=True)
class Grid:
    """Per-feature split thresholds (`cuts`) of a set of models. Rows in a cell score the same."""

    cuts: dict[str, list[float]]

    @classmethod
    def of(cls, models: Sequence[TreeModel]) -> "Grid":
        """Build a grid from the union of the models' split thresholds."""
        cuts = {}
        for model in models:
            for name in model.signature:
                edges = (
                    sys.float_info.max if t == math.inf else t
                    for t in model.thresholds(name)
                )
                cuts[name] = distinct_cuts([*cuts.get(name, ()), *edges])
        return cls(cuts)

    def with_bins(self, df: DataFrame, *keep_cols: ColumnLike) -> DataFrame:
        """Select `keep_cols` followed by each feature's bin index (null for missing values)."""
        values = [
            named(name).alias(bin_name)
            for name, bin_name in zip(self.cuts, self.bin_names)
        ]
        bin_specs = {
            name: (name, cuts) for name, cuts in zip(self.bin_names, self.cuts.values())
        }
        return with_bins(df.select(*keep_cols, *values), bin_specs)

    def with_cell(self, df: DataFrame, *cols: str) -> DataFrame:
        """Select `cols` and a `cell` struct of bin indices."""
        return self.with_bins(df, *cols).select(
            *cols, F.struct(*self.bin_names).alias(CELL)
        )

    @property
    def bin_names(self) -> list[str]:
        """Positional bin column names, independent of the feature names."""
        return [f"bin_{i}" for i in range(len(self.cuts))]

    def stand_ins(self) -> dict[str, Column]:
        """Return a representative value within the row's `cell` for each feature."""
        return {
            name: F.get(double_array([-math.inf, *cuts]), F.col(CELL)[bin_name])
            for (name, cuts), bin_name in zip(self.cuts.items(), self.bin_names)
        }


def _count_outcomes_by_cell(df: DataFrame, grid: Grid, label: str) -> DataFrame:
    """Count positive and negative labels per `cell`."""
    return (
        grid.with_bins(df, named(label).alias("label"))
        .groupBy(*grid.bin_names)
        .agg(
            F.count_if(F.col("label") == 1).alias(POSITIVES),
            F.count_if(F.col("label") == 0).alias(NEGATIVES),
        )
        .withColumn(CELL, F.struct(*grid.bin_names))
    )


def evaluate(
    models: Sequence[TreeModel],
    df: DataFrame,
    label: str = LABEL_COL,
    rank_by: Callable[[Column], Column] = logistic,
) -> DataFrame:
    """Evaluate all models in a single pass; the `model` column is the index into `models`.

    The metrics are `scored`, `accuracy`, `precision`, `recall`, `f1`, `log_loss` and `roc_auc`.
    AUC ranks rows by `rank_by` applied to the margin. Empty input produces an empty result.
    """
    for model in models:
        model.check_inputs(df.columns)
    grid = Grid.of(models)
    margin_array = F.array(*(model.margin(grid.stand_ins()) for model in models))
    margins = F.posexplode(margin_array).alias("model", "margin")
    scored_df = checkpoint_dataframe(
        _count_outcomes_by_cell(df, grid, label).select(*OUTCOMES, margins)
    )

    proba = logistic("margin")
    metrics_df = scored_df.groupBy("model").agg(
        F.sum(F.col(POSITIVES) + F.col(NEGATIVES)).alias("scored"),
        log_loss(proba).alias("log_loss"),
        *confusion_counts(proba > CLASS_THRESHOLD),
    )
    is_low_cardinality = scored_df.count() <= MAX_UNCUT_VALUES * len(models)
    ranked_df = scored_df.withColumn(VALUE, rank_by(F.col("margin")))
    auc_df = roc_auc(ranked_df, ["model"], cuts=[] if is_low_cardinality else None)
    return (
        with_class_metrics(metrics_df)
        .join(auc_df, "model")
        .select(
            "model",
            "scored",
            "accuracy",
            "precision",
            "recall",
            "f1",
            "log_loss",
            "roc_auc",
        )
    )


def compute_learning_curve(
    model: TreeModel, df: DataFrame, label: str = LABEL_COL
) -> DataFrame:
    """Compute `log_loss` after each boosting stage (`tree_no`); it is null for empty input."""
    model.check_inputs(df.columns)
    grid = Grid.of([model])
    margins = F.posexplode(model.staged_margins(grid.stand_ins())).alias(
        "stage", "margin"
    )
    losses_df = (
        _count_outcomes_by_cell(df, grid, label)
        .select(*OUTCOMES, margins)
        .groupBy("stage")
        .agg(log_loss(logistic("margin")).alias("log_loss"))
    )
    tree_numbers = F.expr(f"array({', '.join(map(str, sorted(model.trees)))})")
    stages_df = df.sparkSession.tvf.posexplode(tree_numbers).toDF("stage", "tree_no")
    return stages_df.join(losses_df, "stage", "left").select("tree_no", "log_loss")
