"""Tests for the training queries: output rows and model quality on held-out data."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from threading import Barrier

import numpy as np
import pytest

from bidloom.functions.impressions import MODEL_FEATURES
from bidloom.jobs import retraining
from bidloom.jobs.training import (
    run_all_stages,
    run_scoring,
    run_training,
    run_training_on_all_columns,
    run_tuning,
)
from bidloom.models import boosting
from bidloom.models.boosting import BoostingSettings
from bidloom.models.registry import Registry
from bidloom.models.training import TrainingSettings
from bidloom.plans import training
from bidloom.plans.shared_sql import DISTINCT_IMPRESSIONS, FLAGS, VALID_REQUESTS
from bidloom.sources.tables import table_path
from tests.brute_force import auc, ks_and_wasserstein
from tests.comparing import connect_duckdb
from tests.tables import MONDAY, write_tables

FAST_TRAINING_SETTINGS = TrainingSettings(
    boosting=BoostingSettings(trees=3, max_depth=2)
)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, odd_dir):
    """Return a query result lookup. Queries run concurrently as they mostly wait on small jobs."""
    shared_queries = [training.backtest_weekly_retraining, training.train_click_model]
    sample_queries = [
        training.retrain_on_drift,
        training.tune_click_model,
        training.compare_feature_sets,
        training.build_train_and_score,
        training.bid_with_fresh_model,
        training.bid_with_logistic_scorer,
        training.train_on_all_columns,
    ]
    cases = [(q, sample_dir) for q in sample_queries + shared_queries] + [
        (q, odd_dir) for q in shared_queries
    ]
    with ThreadPoolExecutor(len(cases)) as pool:
        futures = {
            (query, path): pool.submit(query, spark, path) for query, path in cases
        }
    return lambda query, data_dir: futures[query, data_dir].result()


def load_labelled_rows(data_dir):
    week_expr = "date_trunc('week', event_timestamp)::DATE::VARCHAR AS week"
    relation = connect_duckdb(data_dir).sql(
        f"SELECT *, {week_expr} FROM {DISTINCT_IMPRESSIONS}"
    )
    return relation.filter("is_clicked IN (0, 1)").df().set_index("impression_id")


def join_labelled_inputs(result, data_dir):
    scored = (
        result.drop("is_clicked")
        .toPandas()
        .set_index("impression_id", verify_integrity=True)
    )
    return scored.join(load_labelled_rows(data_dir), how="inner")


def assert_auc_comparable_to_baseline(pdf, proba_col):
    assert pdf[proba_col].between(0, 1).all()
    baseline_auc = auc(pdf.is_clicked, pdf.historical_user_ctr.fillna(0))
    assert auc(pdf.is_clicked, pdf[proba_col]) > baseline_auc - 0.05


def test_recorded_metrics_match_holdout(trained, data_dir):
    pdf = join_labelled_inputs(trained(training.train_click_model, data_dir), data_dir)
    labelled_count = len(load_labelled_rows(data_dir))
    assert abs(len(pdf) - 0.2 * labelled_count) < 2 * np.sqrt(labelled_count)
    assert list(set(pdf.roc_auc)) == pytest.approx([auc(pdf.is_clicked, pdf.proba)])
    assert list(set(pdf.accuracy)) == pytest.approx(
        [(pdf.predicted == pdf.is_clicked).mean()]
    )
    assert (pdf.predicted == (pdf.proba > 0.5)).all()


@pytest.mark.parametrize(
    "query", [training.train_click_model, training.train_on_all_columns]
)
def test_holdout_auc_is_comparable_to_historical_ctr_baseline(
    trained, sample_dir, query
):
    pdf = join_labelled_inputs(trained(query, sample_dir), sample_dir)
    assert_auc_comparable_to_baseline(pdf, "proba")
    assert pdf.proba.mean() == pytest.approx(
        load_labelled_rows(sample_dir).is_clicked.mean(), abs=0.003
    )


def test_training_on_all_columns_reports_signature_and_holdout_metrics(
    trained, sample_dir
):
    pdf = join_labelled_inputs(
        trained(training.train_on_all_columns, sample_dir), sample_dir
    )
    assert set(map(tuple, pdf.signature)) == {("hour_of_day", *MODEL_FEATURES)}
    assert list(set(pdf.roc_auc)) == pytest.approx([auc(pdf.is_clicked, pdf.proba)])
    assert list(set(pdf.accuracy)) == pytest.approx(
        [((pdf.proba > 0.5) == pdf.is_clicked).mean()]
    )


def test_training_on_all_columns_supports_arbitrary_column_names(spark, tmp_path):
    column_names = ["user_id", "label", "bin_0", "it's a.`new` one", "is_clicked"]
    features_df = (
        spark.range(500)
        .selectExpr("id", "id % 3", "id % 7", "id % 2 = 1", "id % 2")
        .toDF(*column_names)
    )
    paths = [str(tmp_path / name) for name in ("features", "registry", "scores")]
    features_df.write.parquet(paths[0])
    run = run_training_on_all_columns(
        spark, *paths[:2], boosting=FAST_TRAINING_SETTINGS.boosting
    )
    assert (run.model.signature, run.metrics["roc_auc"]) == (
        tuple(column_names[1:4]),
        1.0,
    )
    scores = run_scoring(spark, *paths, run.experiment).collect()
    assert all(row.predicted == row.is_clicked for row in scores)


def test_training_on_all_columns_fails_when_auc_is_undefined(spark, tmp_path):
    paths = str(tmp_path / "features"), str(tmp_path / "registry")
    spark.range(50).selectExpr("id", "0 AS is_clicked").write.parquet(paths[0])
    with pytest.raises(ValueError, match="lack a label"):
        run_training_on_all_columns(
            spark, *paths, boosting=FAST_TRAINING_SETTINGS.boosting
        )
    assert [run.status for run in Registry(spark, paths[1]).runs().collect()] == [
        "FAILED"
    ]


def test_missing_price_is_imputed_with_full_archive_median(spark, tmp_path):
    labelled_ads = [
        {"ad_spend_cpm": n % 10, "is_clicked": int(n % 10 > 6)} for n in range(200)
    ]
    ads = labelled_ads + [{"ad_spend_cpm": 8.0}] * 300
    data_dir = write_tables(
        tmp_path / "data",
        impression_archive=[{"user_id": n, **ad} for n, ad in enumerate(ads)],
        impressions=[
            {"impression_id": n, "ad_spend_cpm": p}
            for n, p in enumerate([None, 8.0, 4.0])
        ],
    )
    impressions, archive = (
        table_path(data_dir, n) for n in ("impressions", "impression_archive")
    )
    features, *outputs = (
        str(tmp_path / name) for name in ("features", "registry", "scores")
    )
    scores = sorted(
        run_all_stages(
            spark, impressions, archive, features, *outputs, FAST_TRAINING_SETTINGS
        ).collect()
    )
    assert scores[0].proba == scores[1].proba > scores[2].proba
    assert sorted(run_scoring(spark, impressions, *outputs).collect()) == scores
    assert (
        Registry(spark, outputs[0]).runs().first().params["fill.ad_spend_cpm"] == "8.0"
    )


def test_run_records_signature_input_example_and_params(spark, odd_dir, tmp_path):
    run_training(
        spark, table_path(odd_dir, "impressions"), str(tmp_path), FAST_TRAINING_SETTINGS
    )
    (run,) = Registry(spark, str(tmp_path)).runs().collect()
    example = json.loads(run.input_example)
    assert (run.status, run.experiment, run.params["trees"]) == (
        "FINISHED",
        "click_model",
        "3",
    )
    assert run.signature == example["columns"] == list(MODEL_FEATURES)
    assert [len(row) for row in example["data"]] == [7]


def test_model_trained_on_archive_scores_every_impression(trained, sample_dir):
    scores = trained(training.build_train_and_score, sample_dir)
    assert [dtype for _, dtype in scores.dtypes] == [
        "bigint",
        "int",
        "double",
        "string",
    ]
    assert scores.count() == len(
        connect_duckdb(sample_dir).sql(f"FROM {DISTINCT_IMPRESSIONS}")
    )
    pdf = join_labelled_inputs(scores, sample_dir)
    assert_auc_comparable_to_baseline(pdf, "proba")
    assert pdf.groupby(list(MODEL_FEATURES), dropna=False).proba.nunique().max() == 1
    (run_id,) = set(pdf.run_id)
    assert (run_id,) not in connect_duckdb(sample_dir).sql(
        "SELECT run_id FROM training_runs"
    ).fetchall()


def test_larger_feature_sets_outperform_smallest(trained, sample_dir):
    pdf = join_labelled_inputs(
        trained(training.compare_feature_sets, sample_dir), sample_dir
    )
    for proba_col in ("proba_6", "proba_7"):
        assert_auc_comparable_to_baseline(pdf, proba_col)
        assert (
            auc(pdf.is_clicked, pdf[proba_col]) > auc(pdf.is_clicked, pdf.proba_5) + 0.1
        )


def test_tuning_validates_every_row_once_and_selects_lowest_log_loss(
    trained, sample_dir
):
    report = trained(training.tune_click_model, sample_dir).toPandas()
    pdf = load_labelled_rows(sample_dir)
    grid = [(3, 0.05), (3, 0.1), (6, 0.05), (6, 0.1)]
    assert list(zip(report.max_depth, report.learning_rate)) == grid
    assert set(report.validated) == {len(pdf)}
    assert list(report.index[report.best]) == [report.log_loss.idxmin()]
    baseline_auc = auc(pdf.is_clicked, pdf.historical_user_ctr.fillna(0))
    assert report[report.best].roc_auc.item() > baseline_auc - 0.05


def test_tuning_runs_are_recorded_outside_serving_experiment(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "impressions")
    report = run_tuning(
        spark, source, str(tmp_path), [1, 2], [0.1], 2, FAST_TRAINING_SETTINGS
    ).collect()
    runs = Registry(spark, str(tmp_path)).runs().orderBy("run_name").collect()
    assert {run.experiment for run in runs} == {"click_model_tuning"}
    assert [run.metrics.log_loss for run in runs] == [row.log_loss for row in report]


def test_backtest_trains_only_on_data_available_before_each_week(trained, data_dir):
    pdf = join_labelled_inputs(
        trained(training.backtest_weekly_retraining, data_dir), data_dir
    )
    labelled = load_labelled_rows(data_dir)
    assert (pdf.week_start.astype(str) == pdf.week).all()
    for week, test_pdf in labelled.groupby("week"):
        cutoff = np.datetime64(week, "us")
        train_pdf = labelled[
            (labelled.event_timestamp < cutoff) & (labelled.logged_at < cutoff)
        ]
        scored = pdf[pdf.week == week]
        assert len(scored) == (
            len(test_pdf) if train_pdf.is_clicked.nunique() == 2 else 0
        )
        assert (scored.training_rows == len(train_pdf)).all()
        if min(train_pdf.is_clicked.sum(), test_pdf.is_clicked.sum()) >= 100:
            assert_auc_comparable_to_baseline(scored, "proba")


def test_model_is_retrained_exactly_in_weeks_with_drift(trained, sample_dir):
    conn = connect_duckdb(sample_dir)
    archive = conn.sql(
        f"SELECT *, {FLAGS} FROM impression_archive WHERE is_clicked IN (0, 1)"
    )
    labelled = conn.sql(
        f"SELECT *, {FLAGS}, date_trunc('week', event_timestamp) AS week FROM impressions"
        " WHERE is_clicked IN (0, 1)"
    ).df()
    report = (
        trained(training.retrain_on_drift, sample_dir).orderBy("week_start").collect()
    )
    training_week, reference = None, archive.df()
    for report_row, (week, current) in zip(
        report, labelled.groupby("week"), strict=True
    ):
        ks = max(
            ks_and_wasserstein(reference[x].dropna(), current[x].dropna())[0]
            for x in MODEL_FEATURES
        )
        assert report_row[:4] == (
            week.date(),
            training_week,
            pytest.approx(ks),
            ks >= 0.1,
        )
        assert report_row.roc_auc > 0.6
        if report_row.retrained:
            training_week, reference = week.date(), current
    assert training_week is not None


def test_retraining_resumes_after_last_completed_week(spark, tmp_path, monkeypatch):
    def make_ads(price, **fields):
        rows = ({"historical_user_ctr": n / 60, "is_clicked": n % 2} for n in range(60))
        return [{"ad_spend_cpm": price, **row, **fields} for row in rows]

    weeks = [MONDAY + timedelta(weeks=n) for n in range(2)]
    data_dir = write_tables(
        tmp_path / "data",
        impression_archive=make_ads(1.0),
        impressions=[
            ad for week in weeks for ad in make_ads(9.0, event_timestamp=week)
        ],
    )
    input_paths = [
        table_path(data_dir, name) for name in ("impression_archive", "impressions")
    ]
    paths = [*input_paths, str(tmp_path / "registry"), str(tmp_path / "report")]
    original_append_once = retraining.append_once

    def append_then_interrupt(*args):
        original_append_once(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(retraining, "append_once", append_then_interrupt)
        retraining.run_drift_retraining(spark, *paths, settings=FAST_TRAINING_SETTINGS)
    report = retraining.run_drift_retraining(
        spark, *paths, settings=FAST_TRAINING_SETTINGS
    ).orderBy("week_start")
    week1, week2 = (week.date() for week in weeks)
    expected = [(week1, None, 1.0, True), (week2, week1, 0.0, False)]
    assert [row[:4] for row in report.collect()] == expected
    runs = Registry(spark, paths[2]).finished_runs().collect()
    assert len(runs) == 2 and all(None not in run.metrics for run in runs)


def test_weekly_models_are_fitted_concurrently_and_recorded_in_order(
    spark, tmp_path, monkeypatch
):
    def make_ads(price, **fields):
        rows = ({"historical_user_ctr": n / 60, "is_clicked": n % 2} for n in range(60))
        return [{"ad_spend_cpm": price, **row, **fields} for row in rows]

    prices = {
        MONDAY + timedelta(weeks=n): price for n, price in enumerate([5.0, 9.0, 9.0])
    }
    data_dir = write_tables(
        tmp_path / "data",
        impression_archive=make_ads(1.0),
        impressions=[
            ad
            for ts, price in prices.items()
            for ad in make_ads(price, event_timestamp=ts)
        ],
    )
    input_paths = [
        table_path(data_dir, name) for name in ("impression_archive", "impressions")
    ]
    paths = [*input_paths, str(tmp_path / "registry"), str(tmp_path / "report")]
    original_boost, fit_barrier = boosting.boost, Barrier(
        6, timeout=120
    )  # 3 models, 2 fits each

    def synchronized_boost(*args):
        fit_barrier.wait()
        return original_boost(*args)

    monkeypatch.setattr(boosting, "boost", synchronized_boost)
    monkeypatch.setattr(retraining, "OPEN_WEEKS", 2)
    report = sorted(
        retraining.run_drift_retraining(
            spark, *paths, settings=FAST_TRAINING_SETTINGS
        ).collect()
    )
    week1, week2, week3 = (week.date() for week in prices)
    expected = [
        (week1, None, 1.0, True),
        (week2, week1, 1.0, True),
        (week3, week2, 0.0, False),
    ]
    assert [row[:4] for row in report] == expected
    runs = Registry(spark, paths[2]).finished_runs().orderBy("start_time").collect()
    sources = ("the baseline", week1, week2)
    assert [run.run_name for run in runs] == [
        f"learned from {source}" for source in sources
    ]
    assert [row.run_id for row in report] == [runs[i].run_id for i in (1, 2, 2)]


def test_failed_fit_is_recorded_and_later_weeks_are_not(spark, tmp_path):
    ads = [
        {"ad_spend_cpm": 9.0, "is_clicked": n % 2, "event_timestamp": MONDAY}
        for n in range(9)
    ]
    data_dir = write_tables(
        tmp_path / "data", impression_archive=[{"is_clicked": None}], impressions=ads
    )
    input_paths = [
        table_path(data_dir, name) for name in ("impression_archive", "impressions")
    ]
    paths = [*input_paths, str(tmp_path / "registry"), str(tmp_path / "report")]
    with pytest.raises(ValueError, match="no labelled rows"):
        retraining.run_drift_retraining(spark, *paths, settings=FAST_TRAINING_SETTINGS)
    assert [run.status for run in Registry(spark, paths[2]).runs().collect()] == [
        "FAILED"
    ]
    assert not (tmp_path / "report").exists()


def test_logistic_scorer_minimises_regularised_loss(spark, data_dir):
    coefs = dict(training.fit_logistic_scorer(spark, data_dir).collect())
    data = load_labelled_rows(data_dir)[[*MODEL_FEATURES, "is_clicked"]].to_numpy(
        dtype=float
    )
    data = data[np.isfinite(data).all(axis=1)]
    weights = np.array([coefs[name] for name in MODEL_FEATURES])
    errors = (
        1 / (1 + np.exp(-(data[:, :-1] @ weights + coefs["intercept"]))) - data[:, -1]
    )
    gradient = [errors.mean(), *(errors @ data[:, :-1] / len(data) + 1e-4 * weights)]
    assert gradient == pytest.approx([0] * 8, abs=1e-10)


@pytest.mark.parametrize(
    "query", [training.bid_with_fresh_model, training.bid_with_logistic_scorer]
)
def test_new_model_returns_decision_for_every_valid_request(trained, sample_dir, query):
    decisions = trained(query, sample_dir).toPandas()
    valid_pdf = (
        connect_duckdb(sample_dir).sql(f"SELECT request_id FROM {VALID_REQUESTS}").df()
    )
    assert sorted(decisions.request_id) == sorted(valid_pdf.request_id)
    assert (decisions.bid == (decisions.proba > 0.05)).all()
    bid_rates = decisions.groupby("category").bid.mean()
    assert bid_rates["electronics"] > bid_rates["general"]


def test_recalibration_reduces_loss_for_every_served_model(spark, sample_dir):
    fits = training.recalibrate_served_scores(spark, sample_dir).collect()
    assert fits and all(fit.loss_after < fit.loss_before for fit in fits)
