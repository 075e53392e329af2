"""Offline evaluation of stored models on current impressions, and live metrics of served models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.bids import BID_THRESHOLD
from bidloom.functions.impressions import (
    BINARY_FEATURES,
    LABEL_COL,
    NUMERIC_FEATURES,
    is_labelled,
)
from bidloom.functions.numeric import holds, present
from bidloom.functions.times import truncate_to_day
from bidloom.jobs.training import run_explanation, run_scoring
from bidloom.models.evaluation import evaluate, compute_learning_curve
from bidloom.models.registry import Registry, latest_run_order
from bidloom.models.trees import TreeModel
from bidloom.operators.distributions import VALUE, unpivot_columns
from bidloom.operators.features import (
    IMPRESSION_ID,
    deduplicate_impressions,
    drop_unlabeled,
)
from bidloom.operators.metrics import (
    CLASS_THRESHOLD,
    NEGATIVES,
    POSITIVES,
    approx_roc_auc,
    build_calibration_table,
    confusion_counts,
    is_probability,
    log_loss,
    to_outcome_counts,
    roc_auc,
    compute_roc_points,
    build_score_sketches,
    with_class_metrics,
)
from bidloom.sources.schemas import DOUBLE, INT, LONG, TEXT, columns
from bidloom.sources.storage import checkpoint_dataframe, new_staging_path
from bidloom.sources.tables import from_records, load, table_path

CUTOFFS = {"class": CLASS_THRESHOLD, "bid": BID_THRESHOLD}
MODEL_REPORT_SCHEMA = columns(
    run_id=TEXT,
    inputs=INT,
    scored=LONG,
    accuracy=DOUBLE,
    log_loss=DOUBLE,
    roc_auc=DOUBLE,
)


def _load_evaluation_examples(
    spark: SparkSession, data_dir: str, *models: TreeModel
) -> DataFrame:
    feature_cols = sorted({name for model in models for name in model.signature})
    return deduplicate_impressions(
        drop_unlabeled(load(spark, data_dir, "impressions")), *feature_cols, LABEL_COL
    )


def latest_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's latest finished run (the one to serve) and finished run count."""
    run_details = F.struct(
        "run_id",
        "start_time",
        "signature",
        *(present(f"metrics.{name}").alias(name) for name in ("accuracy", "roc_auc")),
    )
    return (
        Registry(spark, data_dir)
        .finished_runs()
        .groupBy("experiment")
        .agg(
            F.min_by(run_details, latest_run_order()).alias("newest"),
            F.count("*").alias("finished_runs"),
        )
        .select("experiment", "newest.*", "finished_runs")
    )


def score_with_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probability and class per distinct impression with the latest finished model."""
    source_path = table_path(data_dir, "impressions")
    return run_scoring(
        spark, source_path, data_dir, new_staging_path(spark, "scores")
    ).drop(LABEL_COL)


def explain_click_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each impression's served log odds into the archive mean and feature contributions.

    Every feature ever used by a click model gets a column, which is 0 if this model lacks it.
    """
    paths = [
        table_path(data_dir, name) for name in ("impressions", "impression_archive")
    ]
    explanations_df = run_explanation(
        spark, *paths, new_staging_path(spark, "explanations"), data_dir
    )
    contribution_cols = [
        f"from_{name}" for name in (*NUMERIC_FEATURES, "hour_of_day", *BINARY_FEATURES)
    ]
    zero_contribution = F.when(F.col("base").isNotNull(), 0.0)
    padded_df = explanations_df.withColumns(
        {
            name: zero_contribution
            for name in contribution_cols
            if name not in explanations_df.columns
        }
    )
    return padded_df.select(IMPRESSION_ID, "log_odds", "base", *contribution_cols)


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model from a finished run on the same labeled impressions.

    Margins are ranked at six decimals, so sums of the same leaves tie regardless of summation order.
    """
    reports = [from_records(spark, [], MODEL_REPORT_SCHEMA)]
    for models in Registry(spark, data_dir).finished_models():
        examples_df = _load_evaluation_examples(spark, data_dir, *models)
        metrics_df = evaluate(
            models, examples_df, rank_by=lambda margin: F.rint(margin * 1e6)
        )
        run_records = (
            {"model": index, "run_id": model.run_id, "inputs": len(model.signature)}
            for index, model in enumerate(models)
        )
        runs_df = from_records(
            spark, run_records, columns(model=INT, run_id=TEXT, inputs=INT)
        )
        reports.append(
            runs_df.join(metrics_df, "model", "left").select(*MODEL_REPORT_SCHEMA.names)
        )
    return reduce(DataFrame.unionByName, reports).fillna(0, ["scored"])


def log_loss_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's log loss after each added tree, to show where it stops improving."""
    model = Registry(spark, data_dir).newest_model()
    return compute_learning_curve(
        model, _load_evaluation_examples(spark, data_dir, model)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's confusion counts and metrics at the class and bid thresholds."""
    counts_per_cutoff = [
        F.struct(*confusion_counts(F.col(VALUE) > threshold)).alias(name)
        for name, threshold in CUTOFFS.items()
    ]
    predictions_df = to_outcome_counts(load(spark, data_dir, "serving_log"), "run_id")
    wide_df = predictions_df.groupBy("run_id").agg(*counts_per_cutoff)
    long_df = unpivot_columns(wide_df, list(CUTOFFS), "run_id", name="cutoff")
    return with_class_metrics(long_df.select("run_id", "cutoff", f"{VALUE}.*"))


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served model's exact live ROC AUC and the AUC recorded at training time."""
    live_auc_df = roc_auc(
        to_outcome_counts(load(spark, data_dir, "serving_log"), "run_id"), ["run_id"]
    )
    recorded_auc = present("metrics.roc_auc").alias("recorded_auc")
    return live_auc_df.join(
        Registry(spark, data_dir).runs().select("run_id", recorded_auc),
        "run_id",
        "left",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision curves over all served predictions."""
    return compute_roc_points(to_outcome_counts(load(spark, data_dir, "serving_log")))


def approx_daily_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall live ROC AUC in a single pass; the overall row has a null day."""
    predictions_df = to_outcome_counts(
        load(spark, data_dir, "serving_log"), truncate_to_day("ts").alias("day")
    )
    sketches_df = checkpoint_dataframe(build_score_sketches(predictions_df, ["day"]))
    daily_df = approx_roc_auc(sketches_df, ["day"])
    overall_df = approx_roc_auc(sketches_df, [])
    return daily_df.unionByName(overall_df, allowMissingColumns=True)


def daily_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's daily log loss, mean probability and observed click rate."""
    is_valid = holds(is_labelled() & is_probability())
    proba = F.when(is_valid, F.col("proba"))
    label = F.when(is_valid, F.col(LABEL_COL))
    return (
        load(spark, data_dir, "serving_log")
        .withColumns({VALUE: proba, POSITIVES: label, NEGATIVES: 1 - label})
        .groupBy(truncate_to_day("ts").alias("day"), "run_id")
        .agg(
            F.count_if(is_valid).alias("scored"),
            F.count_if(~is_valid).alias("skipped"),
            log_loss().alias("log_loss"),
            F.avg(VALUE).alias("mean_proba"),
            F.avg(POSITIVES).alias("click_rate"),
        )
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed CTR and cumulative gain per served model and score decile."""
    predictions_df = to_outcome_counts(
        load(spark, data_dir, "serving_log"), "run_id", "auction_id"
    )
    deciles_df = build_calibration_table(
        predictions_df, "run_id", "auction_id", groups=10
    )
    return deciles_df.withColumnRenamed("group", "decile")
