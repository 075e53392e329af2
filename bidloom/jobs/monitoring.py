"""Batch jobs for drift reports and the bidding dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidloom.functions.impressions import NUMERIC_FEATURES
from bidloom.jobs.defaults import DECISIONS_PATH, DRIFT_REPORT_PATH
from bidloom.operators.bidding import normalize_decisions, build_dashboard
from bidloom.operators.column_drift import compute_column_drift
from bidloom.operators.drift import (
    DRIFT_THRESHOLD,
    compute_feature_drift,
    compute_histograms,
)
from bidloom.operators.features import METADATA_COLUMNS, with_flags
from bidloom.sources.tables import read_table, write_table


def run_drift_report(
    spark: SparkSession,
    baseline_path: str,
    current_path: str,
    output_path: str = DRIFT_REPORT_PATH,
    histograms_path: str | None = None,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute drift between two impression or feature tables and overwrite the report.

    If `histograms_path` is set, also write histograms of the numeric features for charting.
    """
    input_paths = [baseline_path, current_path]
    baseline, current = (read_table(spark, path) for path in input_paths)
    report = compute_feature_drift(baseline, current, threshold)
    if histograms_path:
        histograms = compute_histograms(baseline, current, NUMERIC_FEATURES)
        write_table(histograms, histograms_path, protect=[*input_paths, output_path])
    return write_table(report, output_path, protect=input_paths)


def run_column_monitor(
    spark: SparkSession,
    baseline_path: str,
    current_path: str,
    output_path: str = DRIFT_REPORT_PATH,
    metadata: Sequence[str] = METADATA_COLUMNS,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Write the drift status and chart data for every column common to two tables.

    Only the `metadata` columns are excluded, so new features are monitored automatically.
    Flag columns are first added to raw impressions. Any existing report is overwritten.
    """
    input_paths = [baseline_path, current_path]
    baseline, current = (with_flags(read_table(spark, path)) for path in input_paths)
    return write_table(
        compute_column_drift(baseline, current, metadata, threshold),
        output_path,
        protect=input_paths,
    )


def run_dashboard(
    spark: SparkSession, decisions_path: str = DECISIONS_PATH
) -> DataFrame:
    """Show the auction count, win rate and latest decisions from a serving log, job or stream."""
    return build_dashboard(normalize_decisions(read_table(spark, decisions_path)))
