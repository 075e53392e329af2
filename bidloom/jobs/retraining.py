"""Batch job that checks each week for feature drift and retrains the click model as needed."""

import logging
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from datetime import date, timedelta
from functools import cached_property, partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.impressions import BINARY_FEATURES
from bidloom.functions.times import timestamp_ntz_literal, truncate_to_week
from bidloom.models.registry import Registry
from bidloom.models.training import (
    TrainingSettings,
    fit_and_measure,
    compute_run_metrics,
    train_and_evaluate,
)
from bidloom.models.trees import TreeModel
from bidloom.operators.drift import DRIFT_THRESHOLD, compute_max_feature_ks
from bidloom.operators.features import drop_unlabeled, select_features
from bidloom.session import in_background
from bidloom.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    IMPRESSIONS,
    RAW_IMPRESSIONS,
    TEXT,
    columns,
)
from bidloom.sources.storage import stage_as_parquet
from bidloom.sources.tables import append_once, from_records, read_or_empty, read_table

logger = logging.getLogger(__name__)

# `run_id` identifies the active model after the week has been processed.
WEEKLY_REPORT_SCHEMA = columns(
    week_start=DATE,
    trained_on=DATE,
    max_ks=DOUBLE,
    retrained=BOOLEAN,
    roc_auc=DOUBLE,
    run_id=TEXT,
)
# Maximum number of weeks in flight, which limits the work lost if the job is interrupted.
OPEN_WEEKS = 6


class _WeeklyExamples:
    """Labelled examples keyed by week start (Monday), with None as the key for the baseline.

    The examples are read repeatedly, so the required columns are staged once, partitioned by week.
    """

    def __init__(
        self,
        baseline: DataFrame,
        impressions: DataFrame,
        settings: TrainingSettings,
        start: Callable[..., Future],
    ):
        self.settings = settings
        self._baseline = baseline
        self._impressions = impressions
        self._start, self._fits = start, {}

    def _staged(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        selected = select_features(
            rows, self.settings.inputs, self.settings.label, *partition_cols
        )
        return stage_as_parquet(
            drop_unlabeled(selected, self.settings.label), *partition_cols
        )

    @cached_property
    def baseline(self) -> DataFrame:
        """The staged baseline examples."""
        return self._staged(self._baseline)

    @cached_property
    def weekly(self) -> DataFrame:
        """The staged examples for all weeks, partitioned by week."""
        with_week = self._impressions.withColumn(
            "week", truncate_to_week("event_timestamp")
        )
        return self._staged(with_week, "week")

    def of(self, week: date | None) -> DataFrame:
        """Return the examples for a week, or the baseline if `week` is None."""
        return (
            self.baseline if week is None else self.weekly.filter(F.col("week") == week)
        )

    def weeks(self) -> list[tuple[date, bool]]:
        """Return `(week, has_both_labels)` pairs in chronological order."""
        label = self.settings.label
        return sorted(
            self.weekly.groupBy("week").agg(F.min(label) < F.max(label)).collect()
        )

    def start_learning(self, week: date | None) -> None:
        """Start training a week's model in the background."""
        fit = partial(fit_and_measure, refit=True)
        self._fits[week] = self._start(fit, self.of(week), self.settings)

    def finish_learning(self, week: date | None, registry: Registry) -> TreeModel:
        """Register the model refit on the full week, with holdout metrics from before the refit."""
        run_name = f"learned from {week or 'the baseline'}"
        future = self._fits.pop(week)
        rows, settings = self.of(week), self.settings
        return train_and_evaluate(
            rows, registry, settings, run_name, refit=True, under_way=future
        ).model

    def checks(
        self, after: date, trained_on: date | None, threshold: float
    ) -> Iterator[dict]:
        """Yield a drift result for each week later than `after`, starting retraining on drift.

        Each week is compared with the most recent training data. Drift depends only on the data,
        so checks never have to wait for training to finish.
        """
        features = self.settings.inputs
        for week, has_both_labels in self.weeks():
            if week <= after:
                continue
            max_ks = compute_max_feature_ks(
                self.of(trained_on), self.of(week), features, BINARY_FEATURES
            )
            should_retrain = has_both_labels and (max_ks or 0.0) >= threshold
            drift_result = {
                "trained_on": trained_on,
                "max_ks": max_ks,
                "retrained": should_retrain,
            }
            if should_retrain:
                logger.info(
                    "Retraining on the week of %s, whose KS is %s", week, max_ks
                )
                self.start_learning(week)
                trained_on = week
            yield {"week_start": week, **drift_result}


def run_drift_retraining(
    spark: SparkSession,
    baseline_path: str,
    impressions_path: str,
    registry_path: str,
    output_path: str,
    threshold: float = DRIFT_THRESHOLD,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Compare each week with the current model's training data, and retrain on weeks that drifted.

    The initial model is trained on the baseline. Each report row holds the model's AUC for that
    week and the maximum Kolmogorov-Smirnov statistic across features. The report also acts as a
    checkpoint: the next run resumes after the last reported week, with the model that was active
    then. Only run the job once a week's data is complete.

    Training runs hundreds of small Spark jobs that leave most cores idle, so the next few weeks are
    checked and trained concurrently. Their runs and report rows are still recorded in order.
    """
    baseline = read_table(spark, baseline_path, RAW_IMPRESSIONS)
    impressions = read_table(spark, impressions_path, IMPRESSIONS)
    registry = Registry(spark, registry_path)

    last_processed_week = date.min
    trained_on = None
    model = None
    last_report = (
        read_or_empty(spark, output_path, WEEKLY_REPORT_SCHEMA)
        .orderBy(F.desc("week_start"))
        .first()
    )
    if last_report:
        last_processed_week = last_report.week_start
        model = registry.model(last_report.run_id)
        trained_on = (
            last_processed_week if last_report.retrained else last_report.trained_on
        )
        start_date = trained_on or last_processed_week + timedelta(weeks=1)
        impressions = impressions.filter(
            F.col("event_timestamp") >= timestamp_ntz_literal(start_date)
        )

    with in_background(spark) as submit:
        examples = _WeeklyExamples(baseline, impressions, settings, submit)
        if not model:
            examples.start_learning(None)
        drift_results = examples.checks(last_processed_week, trained_on, threshold)
        pending = deque(islice(drift_results, OPEN_WEEKS))
        model = model or examples.finish_learning(None, registry)
        while pending:
            drift_result = pending.popleft()
            week = drift_result["week_start"]
            (metrics,) = compute_run_metrics([model], examples.of(week), settings.label)
            if drift_result["retrained"]:
                model = examples.finish_learning(week, registry)
            record = {
                "roc_auc": metrics["roc_auc"],
                "run_id": model.run_id,
                **drift_result,
            }
            append_once(
                from_records(spark, [record], WEEKLY_REPORT_SCHEMA),
                output_path,
                str(week),
            )
            pending.extend(islice(drift_results, 1))
    return read_or_empty(spark, output_path, WEEKLY_REPORT_SCHEMA)
