"""Training, tuning and comparing click models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.impressions import (
    LABEL_COL,
    MODEL_FEATURES,
    PRICE_COL,
    USER_CTR_COL,
)
from bidloom.functions.numeric import is_finite
from bidloom.functions.times import truncate_to_week
from bidloom.jobs.bidding import run_bidding
from bidloom.jobs.retraining import run_drift_retraining
from bidloom.jobs.training import (
    run_all_stages,
    run_training,
    run_training_on_all_columns,
    run_tuning,
)
from bidloom.models.boosting import train_ctr_model
from bidloom.models.calibration import fit_calibration
from bidloom.models.logistic import LogisticModel, fit_logistic
from bidloom.models.registry import Registry
from bidloom.models.training import (
    TrainingSettings,
    split_examples,
    train_and_evaluate,
    prepare_training_examples,
    score_walk_forward,
)
from bidloom.models.trees import predict_proba
from bidloom.operators.bidding import score_bids
from bidloom.operators.features import (
    IMPRESSION_ID,
    deduplicate_impressions,
    drop_unlabeled,
    impute_median,
)
from bidloom.session import cached, map_concurrently
from bidloom.sources.schemas import DOUBLE, TEXT, columns
from bidloom.sources.storage import join_path, new_staging_path, stage_as_parquet
from bidloom.sources.tables import from_records, load, table_path, write_table

# Feature sets for the three generations of the click model.
INPUT_SETS = (
    (PRICE_COL, "hour_of_day", "is_peak_hour", "is_mobile", "is_shopping_site"),
    tuple(name for name in MODEL_FEATURES if name != "is_mobile"),
    MODEL_FEATURES,
)


def _create_seeded_registry(
    spark: SparkSession, data_dir: str, workspace: str
) -> Registry:
    registry = Registry(spark, join_path(workspace, "registry"))
    registry.add_runs(Registry(spark, data_dir).runs())
    return registry


def _train_logistic_model(spark: SparkSession, data_dir: str) -> LogisticModel | None:
    valid_df = load(spark, data_dir, "impressions").filter(
        is_finite(PRICE_COL) & is_finite(USER_CTR_COL)
    )
    return fit_logistic(prepare_training_examples(valid_df, TrainingSettings()))


def train_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click model and return its holdout predictions with the run's metrics."""
    settings = TrainingSettings()
    examples = stage_as_parquet(
        prepare_training_examples(load(spark, data_dir, "impressions"), settings)
    )
    run = train_and_evaluate(
        examples, Registry(spark, new_staging_path(spark, "registry")), settings
    )
    _, holdout_df = split_examples(examples, settings)
    metric_cols = [
        F.lit(run.metrics.get(n)).cast("double").alias(n)
        for n in ("accuracy", "roc_auc")
    ]
    scored_df = predict_proba(run.model, holdout_df)
    return scored_df.select(
        IMPRESSION_ID, LABEL_COL, "proba", "predicted", *metric_cols
    )


def train_on_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all features in a table (the defaults plus `hour_of_day`) and score the holdout.

    Each row also includes the `signature` and metrics that the registry recorded for the run.
    """
    workspace = new_staging_path(spark, "all-columns")
    features_path = join_path(workspace, "features")
    registry_path = join_path(workspace, "registry")
    selected_cols = (
        "user_id",
        "event_timestamp",
        "hour_of_day",
        *MODEL_FEATURES,
        LABEL_COL,
    )
    deduped_df = stage_as_parquet(
        deduplicate_impressions(load(spark, data_dir, "impressions"), *selected_cols)
    )
    features_df = write_table(impute_median(deduped_df, [PRICE_COL]), features_path)
    model = run_training_on_all_columns(spark, features_path, registry_path).model

    run_struct = F.struct("signature", "metrics.accuracy", "metrics.roc_auc")
    run_metadata = (
        Registry(spark, registry_path).finished_runs().select(run_struct).scalar()
    )
    _, holdout_df = split_examples(drop_unlabeled(features_df), TrainingSettings())
    scored_df = predict_proba(model, holdout_df).withColumn("run", run_metadata)
    return scored_df.select(IMPRESSION_ID, LABEL_COL, "proba", "run.*")


def build_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the archive, register it and score all impressions."""
    workspace = new_staging_path(spark, "stages")
    scored_df = run_all_stages(
        spark,
        impressions_path=table_path(data_dir, "impressions"),
        raw_path=table_path(data_dir, "impression_archive"),
        features_path=join_path(workspace, "features"),
        registry_path=_create_seeded_registry(spark, data_dir, workspace).path,
        output_path=join_path(workspace, "scores"),
    )
    label = F.col(LABEL_COL).try_cast("int").alias(LABEL_COL)
    return scored_df.select(IMPRESSION_ID, label, "proba", "run_id")


def bid_with_fresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model on impressions, then return its decisions for the request log."""
    workspace = new_staging_path(spark, "fresh-model")
    registry = _create_seeded_registry(spark, data_dir, workspace)
    run = run_training(spark, table_path(data_dir, "impressions"), registry.path)
    requests_path = table_path(data_dir, "bid_requests")
    decisions = run_bidding(
        spark, requests_path, registry.path, join_path(workspace, "decisions")
    )
    return decisions.withColumn("run_id", F.lit(run.run_id))


def tune_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation metrics for a grid of two tree depths and two learning rates."""
    return run_tuning(
        spark, table_path(data_dir, "impressions"), new_staging_path(spark, "registry")
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the same holdout set with models trained on five, six and seven features."""
    settings = TrainingSettings(inputs=(*MODEL_FEATURES, "hour_of_day"))
    examples = prepare_training_examples(load(spark, data_dir, "impressions"), settings)
    train_df, holdout_df = split_examples(examples, settings)
    with cached(train_df):
        models = map_concurrently(
            spark, lambda features: train_ctr_model(train_df, features), INPUT_SETS
        )
    proba_cols = [
        model.proba().alias(f"proba_{len(model.signature)}") for model in models
    ]
    return holdout_df.select(IMPRESSION_ID, LABEL_COL, *proba_cols)


def backtest_weekly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's impressions, training only on data that arrived before its Monday start."""
    examples = deduplicate_impressions(
        drop_unlabeled(load(spark, data_dir, "impressions")),
        *MODEL_FEATURES,
        LABEL_COL,
        truncate_to_week("event_timestamp").alias("week_start"),
        truncate_to_week(F.greatest("event_timestamp", "logged_at")).alias("known_in"),
    )
    scored_df = score_walk_forward(
        stage_as_parquet(examples, "week_start"), "week_start", "known_in"
    )
    return scored_df.select(
        IMPRESSION_ID, "week_start", "training_rows", LABEL_COL, "proba"
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly feature drift, model performance and whether the model was retrained."""
    workspace = new_staging_path(spark, "retraining")
    report = run_drift_retraining(
        spark,
        table_path(data_dir, "impression_archive"),
        table_path(data_dir, "impressions"),
        join_path(workspace, "registry"),
        join_path(workspace, "weeks"),
    )
    return report.drop("run_id")


def fit_logistic_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic click model as an interpretable baseline and return its coefficients."""
    model = _train_logistic_model(spark, data_dir)
    coefficients = {"intercept": model.intercept, **model.weights} if model else {}
    records = (
        {"term": term, "coefficient": value} for term, value in coefficients.items()
    )
    return from_records(spark, records, columns(term=TEXT, coefficient=DOUBLE))


def bid_with_logistic_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's bid decisions for the request log, without Python UDFs.

    If no model can be fitted, every decision is a no-bid.
    """
    model = _train_logistic_model(spark, data_dir)
    proba = model.proba() if model else F.lit(None).cast("double")
    return score_bids(load(spark, data_dir, "bid_requests"), proba)


def recalibrate_served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probability calibration against observed clicks for each served model."""
    return fit_calibration(load(spark, data_dir, "serving_log"), "run_id")
