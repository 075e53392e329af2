"""Train models, evaluate them on held-out data and record the runs."""

import json
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.impressions import LABEL_COL, MODEL_FEATURES
from bidloom.functions.numeric import DEFAULT_SEED, finite_or_null, named
from bidloom.models.boosting import BoostingSettings, train_ctr_model, train_ctr_models
from bidloom.models.evaluation import evaluate
from bidloom.models.registry import CLICK_EXPERIMENT, Registry, Run
from bidloom.models.trees import TreeModel
from bidloom.operators.features import (
    IMPRESSION_ID,
    drop_unlabeled,
    get_fill_values,
    select_features,
)
from bidloom.operators.sampling import TEST_SHARE, assign_fold, train_test_split
from bidloom.session import cached, map_concurrently


@dataclass(frozen=True)
class TrainingSettings:
    """Features, label, train/test split and hyperparameters for a training run."""

    inputs: Sequence[str] = MODEL_FEATURES
    label: str = LABEL_COL
    test_share: float = TEST_SHARE
    seed: int = DEFAULT_SEED
    boosting: BoostingSettings = BoostingSettings()
    experiment: str = CLICK_EXPERIMENT

    def params(self) -> dict[str, object]:
        """Return the parameters to log with a run."""
        split_params = {
            "label": self.label,
            "test_share": self.test_share,
            "seed": self.seed,
        }
        return split_params | asdict(self.boosting)


@dataclass(frozen=True)
class FitResult:
    """A trained and evaluated model that has not been registered yet."""

    model: TreeModel
    metrics: Mapping[str, float | None]
    input_example: str


def prepare_training_examples(df: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Select the labelled rows and training columns from an impressions or feature table.

    Rows are deduplicated by `impression_id` when that column is present.
    """
    key_cols = [name for name in (IMPRESSION_ID, "user_id") if name in df.columns][:1]
    passthrough_cols = [name for name in key_cols if name not in settings.inputs]
    features_df = select_features(
        df, settings.inputs, settings.label, *passthrough_cols
    )
    examples = drop_unlabeled(features_df, settings.label)
    return examples.dropDuplicates(key_cols) if IMPRESSION_ID in key_cols else examples


def _get_split_keys(examples: DataFrame, label: str) -> list[Column]:
    """Return the split keys: `impression_id` if present, otherwise all non-label columns."""
    names = [name for name in examples.columns if name != label]
    return [
        named(name) for name in ([IMPRESSION_ID] if IMPRESSION_ID in names else names)
    ]


def split_examples(
    examples: DataFrame, settings: TrainingSettings
) -> tuple[DataFrame, DataFrame]:
    """Split examples into train and test sets. Without IDs, duplicates stay in the same set."""
    split_keys = _get_split_keys(examples, settings.label)
    return train_test_split(examples, split_keys, settings.test_share, settings.seed)


def compute_run_metrics(
    models: Sequence[TreeModel], df: DataFrame, label: str = LABEL_COL
) -> list[dict]:
    """Return each model's metrics under their logged names, or empty dicts for empty input."""
    metrics_df = evaluate(models, df, label).withColumnRenamed("f1", "f1_score")
    metrics_by_index = {row.model: row.asDict() for row in metrics_df.collect()}
    return [metrics_by_index.get(i, {}) for i in range(len(models))]


def input_example(df: DataFrame, inputs: Sequence[str]) -> str:
    """Serialise one row of features as JSON to document the model's expected input."""
    sample = df.select(
        *(finite_or_null(named(name).cast("double")) for name in inputs)
    ).take(1)
    return json.dumps({"columns": list(inputs), "data": sample})


def fit_and_measure(
    examples: DataFrame, settings: TrainingSettings, refit: bool = False
) -> FitResult:
    """Fit on the training set and evaluate on the test set, scanning both several times.

    With `refit`, the returned model is trained with the same settings on both sets combined.
    """

    def fit(df: DataFrame) -> TreeModel:
        return train_ctr_model(df, settings.inputs, settings.label, settings.boosting)

    train_df, test_df = split_examples(examples, settings)
    if refit and train_df.isEmpty():
        train_df, test_df = test_df, train_df
    models = map_concurrently(
        examples.sparkSession, fit, [train_df, examples][: 1 + refit]
    )
    (metrics,) = compute_run_metrics(models[:1], test_df, settings.label)
    return FitResult(models[-1], metrics, input_example(train_df, settings.inputs))


def train_and_evaluate(
    examples: DataFrame,
    registry: Registry,
    settings: TrainingSettings = TrainingSettings(),
    run_name: str = "holdout",
    refit: bool = False,
    require_auc: bool = False,
    under_way: Future[FitResult] | None = None,
) -> Run:
    """Fit on the training set, evaluate on the test set and register the model.

    With `refit`, the registered model is trained on both sets combined. With `require_auc`, the
    run fails unless the test set contains both classes, which AUC requires. To reuse an in-flight
    `fit_and_measure` call with the same arguments, pass its future as `under_way`.
    """
    fill_params = {
        f"fill.{column}": value for column, value in get_fill_values(examples).items()
    }
    params = settings.params() | fill_params | {"refit": refit}
    with registry.start_runs(settings.experiment, {run_name: params}) as (run,):
        if under_way:
            fit_result = under_way.result()
        else:
            with cached(examples):
                fit_result = fit_and_measure(examples, settings, refit)
        run.metrics = fit_result.metrics
        if require_auc and run.metrics.get("roc_auc") is None:
            raise ValueError(
                "The held-out rows lack a label, so the model can't be measured"
            )
        run.model, run.input_example = fit_result.model, fit_result.input_example
    return run


def cross_validate(
    examples: DataFrame,
    candidates: Sequence[BoostingSettings],
    num_folds: int = 3,
    settings: TrainingSettings = TrainingSettings(),
) -> list[dict]:
    """Return each candidate's `validated` row count and mean `roc_auc`, `log_loss` and `accuracy`.

    All candidates share the same folds, including each fold's histogram and evaluation pass, so
    adding candidates requires no extra scans of the input.
    """
    fold = assign_fold(
        _get_split_keys(examples, settings.label), num_folds, settings.seed
    )

    def evaluate_fold(fold_index: int) -> list[dict]:
        train_df = examples.filter(fold != fold_index)
        test_df = examples.filter(fold == fold_index)
        models = train_ctr_models(train_df, candidates, settings.inputs, settings.label)
        return compute_run_metrics(models, test_df, settings.label)

    def average_metric(results: Sequence[Mapping], name: str) -> float | None:
        values = [result[name] for result in results if result.get(name) is not None]
        return fmean(values) if values else None

    with cached(examples):
        metrics_by_fold = map_concurrently(
            examples.sparkSession, evaluate_fold, range(num_folds)
        )
    return [
        {
            "validated": sum(result.get("scored", 0) for result in results),
            **{
                name: average_metric(results, name)
                for name in ("roc_auc", "log_loss", "accuracy")
            },
        }
        for results in zip(*metrics_by_fold)
    ]


def score_walk_forward(
    examples: DataFrame,
    period: str,
    arrival: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Score each period with a model trained only on data available before the period started.

    The `period` column holds the start date of an example's event period, and `arrival` that of
    the period by which it had also arrived. Periods whose history doesn't contain both classes are
    skipped. The result adds `proba` and `training_rows`. `examples` is scanned several times per
    period, so it should ideally be a materialised table partitioned by `period`.
    """
    counts = (
        examples.groupBy(period, arrival)
        .agg(F.count("*"), F.sum(settings.label))
        .collect()
    )
    training_counts = {}
    for start in sorted({row[period] for row in counts}):
        history = [
            (n, clicks) for _, arrival_date, n, clicks in counts if arrival_date < start
        ]
        num_rows = sum(n for n, _ in history)
        num_clicks = sum(n for _, n in history)
        if 0 < num_clicks < num_rows:
            training_counts[start] = num_rows
    if not training_counts:
        return examples.filter("false").selectExpr(
            "*", "0D AS proba", "0L AS training_rows"
        )

    def score_period(start: date) -> DataFrame:
        history_df = examples.filter((F.col(period) < start) & (F.col(arrival) < start))
        model = train_ctr_model(
            history_df, settings.inputs, settings.label, settings.boosting
        )
        return examples.filter(F.col(period) == start).withColumns(
            {
                "proba": model.proba(),
                "training_rows": F.lit(training_counts[start]).cast("long"),
            }
        )

    scored_dfs = map_concurrently(examples.sparkSession, score_period, training_counts)
    return reduce(DataFrame.unionByName, scored_dfs)
