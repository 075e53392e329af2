"""Jobs that train, tune and apply the click model."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from bidloom.functions.impressions import LABEL_COL
from bidloom.functions.numeric import named
from bidloom.jobs.defaults import FEATURES_PATH, RAW_PATH, REGISTRY_PATH, SCORES_PATH
from bidloom.jobs.features import run_feature_build
from bidloom.models.boosting import BoostingSettings
from bidloom.models.explaining import explain
from bidloom.models.registry import CLICK_EXPERIMENT, Registry, Run
from bidloom.models.training import (
    TrainingSettings,
    cross_validate,
    train_and_evaluate,
    prepare_training_examples,
)
from bidloom.models.trees import predict_proba
from bidloom.operators.features import (
    IMPRESSION_ID,
    METADATA_COLUMNS,
    columns_except,
    deduplicate_impressions,
    with_flags,
)
from bidloom.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, columns
from bidloom.sources.tables import from_records, read_table, write_table

logger = logging.getLogger(__name__)

ALL_COLUMNS_EXPERIMENT = f"{CLICK_EXPERIMENT}_all_columns"
TUNING_REPORT_SCHEMA = columns(
    max_depth=INT,
    learning_rate=DOUBLE,
    validated=LONG,
    roc_auc=DOUBLE,
    log_loss=DOUBLE,
    best=BOOLEAN,
)


def run_training(
    spark: SparkSession,
    table_path: str = FEATURES_PATH,
    registry_path: str = REGISTRY_PATH,
    settings: TrainingSettings = TrainingSettings(),
) -> Run:
    """Train the click model on a feature or impression table, and register it with its metrics."""
    examples = prepare_training_examples(read_table(spark, table_path), settings)
    run = train_and_evaluate(examples, Registry(spark, registry_path), settings)
    logger.info(
        "Run %s finished with a ROC AUC of %s", run.run_id, run.metrics.get("roc_auc")
    )
    return run


def run_training_on_all_columns(
    spark: SparkSession,
    table_path: str = FEATURES_PATH,
    registry_path: str = REGISTRY_PATH,
    label: str = LABEL_COL,
    metadata: Sequence[str] = METADATA_COLUMNS,
    experiment: str = ALL_COLUMNS_EXPERIMENT,
    boosting: BoostingSettings = BoostingSettings(),
) -> Run:
    """Train on all feature table columns except the label and metadata, in schema order.

    Columns added to the table are picked up by the next run. A run must produce a holdout accuracy
    and AUC to finish. It is logged to a separate experiment by default, because bidding can't
    supply new features.
    """
    df = read_table(spark, table_path)
    feature_cols = columns_except(df, [label, *metadata])
    supported_types = (NumericType, BooleanType)
    unsupported_cols = [
        name
        for name in feature_cols
        if not isinstance(df.schema[name].dataType, supported_types)
    ]
    if unsupported_cols or not feature_cols:
        raise ValueError(
            f"{table_path} needs numeric inputs; list others as metadata: {unsupported_cols}"
        )
    settings = TrainingSettings(
        feature_cols, label, boosting=boosting, experiment=experiment
    )
    examples = prepare_training_examples(df, settings)
    registry = Registry(spark, registry_path)
    return train_and_evaluate(examples, registry, settings, require_auc=True)


def run_scoring(
    spark: SparkSession,
    impressions_path: str,
    registry_path: str = REGISTRY_PATH,
    output_path: str = SCORES_PATH,
    experiment: str = CLICK_EXPERIMENT,
) -> DataFrame:
    """Score deduplicated impressions with the latest finished model, overwriting previous scores.

    The output includes the impression ID and, if present, the label for later evaluation. Inputs
    without an ID column, such as feature tables, are not deduplicated and keep all their columns.
    """
    registry = Registry(spark, registry_path)
    model = registry.newest_model(experiment)
    df = with_flags(read_table(spark, impressions_path))
    model.check_inputs(df.columns)
    passthrough_cols = df.columns
    if IMPRESSION_ID in passthrough_cols:
        passthrough_cols = [
            name for name in (IMPRESSION_ID, LABEL_COL) if name in passthrough_cols
        ]
        df = deduplicate_impressions(
            df, *passthrough_cols[1:], *map(named, model.signature)
        )
    run_id = F.lit(model.run_id).alias("run_id")
    scores_df = predict_proba(model, df).select(
        *map(named, passthrough_cols), run_id, "proba", "predicted"
    )
    return write_table(
        scores_df, output_path, protect=[impressions_path, *registry.table_paths]
    )


def run_explanation(
    spark: SparkSession,
    impressions_path: str,
    baseline_path: str,
    output_path: str,
    registry_path: str = REGISTRY_PATH,
    experiment: str = CLICK_EXPERIMENT,
) -> DataFrame:
    """Write feature attributions for deduplicated impressions, relative to the mean baseline score.

    Attributions are exact Shapley values of the latest finished model's log odds.
    """
    registry = Registry(spark, registry_path)
    model = registry.newest_model(experiment)
    impressions_df, baseline_df = (
        with_flags(read_table(spark, p)) for p in (impressions_path, baseline_path)
    )
    model.check_inputs(impressions_df.columns)
    deduplicated_df = deduplicate_impressions(
        impressions_df, *map(named, model.signature)
    )
    input_paths = [impressions_path, baseline_path, *registry.table_paths]
    return write_table(
        explain(model, deduplicated_df, baseline_df, IMPRESSION_ID),
        output_path,
        protect=input_paths,
    )


def run_all_stages(
    spark: SparkSession,
    impressions_path: str,
    raw_path: str = RAW_PATH,
    features_path: str = FEATURES_PATH,
    registry_path: str = REGISTRY_PATH,
    output_path: str = SCORES_PATH,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Build features from raw history, train on them, and score new impressions.

    The pipeline stops at the first failure. Stages share data only through persisted outputs, so
    each can be rerun independently. The feature table records its imputed price, and the model
    uses the same value for missing prices when scoring.
    """
    run_feature_build(spark, raw_path, features_path)
    run_training(spark, features_path, registry_path, settings)
    return run_scoring(
        spark, impressions_path, registry_path, output_path, settings.experiment
    )


def run_tuning(
    spark: SparkSession,
    impressions_path: str,
    registry_path: str = REGISTRY_PATH,
    depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.05, 0.1),
    folds: int = 3,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run a cross-validated grid search over tree depths and learning rates.

    Each combination is recorded as a run, and the one with the lowest log loss is marked `best`.
    These runs have no model, so they are logged to a separate experiment that serving never reads.
    """
    examples = prepare_training_examples(read_table(spark, impressions_path), settings)
    base_boosting = settings.boosting
    candidates = {
        f"depth {depth}, rate {rate}": replace(
            base_boosting, max_depth=depth, learning_rate=rate
        )
        for depth, rate in sorted(product(depths, learning_rates))
    }
    cv_params = {"folds": folds, "seed": settings.seed}
    params = {
        name: asdict(candidate) | cv_params for name, candidate in candidates.items()
    }
    registry = Registry(spark, registry_path)
    with registry.start_runs(f"{settings.experiment}_tuning", params) as runs:
        results = cross_validate(examples, list(candidates.values()), folds, settings)
        for run, metrics in zip(runs, results):
            run.metrics = metrics
    best_run = min(runs, key=lambda run: run.metrics["log_loss"])
    report_rows = (
        {**run.params, **run.metrics, "best": run is best_run} for run in runs
    )
    return from_records(spark, report_rows, TUNING_REPORT_SCHEMA)
