"""Tests for run tracking and model loading in the model registry."""

import pytest

from bidloom.models.registry import ModelNotFoundError, Registry
from bidloom.models.trees import Node, TreeModel

STUMP = TreeModel(
    ("b", "a"), {1: [Node("a", 0.5, 1, 2, 1), Node(leaf=-1.0), Node(leaf=2.0)]}
)


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path))


def test_loads_latest_finished_runs_by_exact_experiment_name(spark, odd_dir):
    assert [model.run_id for model in Registry(spark, odd_dir).newest_models(2)] == [
        "new",
        "old",
    ]


def test_loading_raises_when_finished_run_or_trees_are_missing(
    spark, odd_dir, registry
):
    with pytest.raises(ModelNotFoundError, match="0 finished runs"):
        registry.newest_model()
    with pytest.raises(ModelNotFoundError, match="no model for the run lost"):
        Registry(spark, odd_dir).newest_models(3)


def test_saved_model_round_trips_and_becomes_latest(spark, odd_dir, registry):
    registry.add_runs(Registry(spark, odd_dir).runs().replace("finished", "FINISHED"))
    with registry.start_runs("", {"trial": {"depth": 1}}) as (run,):
        run.model, run.metrics = STUMP, {"roc_auc": 0.75}
    assert registry.newest_model("") == TreeModel(
        STUMP.signature, STUMP.trees, run.run_id
    )
    saved_run = registry.runs().filter("run_name = 'trial'").first()
    assert (saved_run.metrics.roc_auc, saved_run.params) == (0.75, {"depth": "1"})


def test_training_error_marks_run_as_failed(registry):
    with pytest.raises(RuntimeError), registry.start_runs("click_model", {"trial": {}}):
        raise RuntimeError("training broke")
    assert [run.status for run in registry.runs().collect()] == ["FAILED"]


def test_model_save_error_marks_run_as_failed(registry, monkeypatch):
    def raise_disk_full(_trees):
        raise OSError("the disk is full")

    monkeypatch.setattr(registry, "add_trees", raise_disk_full)
    with pytest.raises(OSError), registry.start_runs("click_model", {"trial": {}}) as (
        run,
    ):
        run.model = STUMP
    assert [run.status for run in registry.runs().collect()] == ["FAILED"]


def test_finished_models_are_loaded_in_batches(spark, odd_dir):
    batches = list(Registry(spark, odd_dir).finished_models(max_nodes=1))
    assert sorted([model.run_id for model in batch] for batch in batches) == [
        ["new"],
        ["old"],
        ["other"],
    ]


def test_loading_model_over_node_limit_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="over 3 nodes"):
        Registry(spark, odd_dir, max_nodes=3).newest_model()


def test_saving_model_over_node_limit_marks_run_as_failed(spark, tmp_path):
    registry = Registry(spark, str(tmp_path), max_nodes=2)
    with pytest.raises(ValueError), registry.start_runs(
        "click_model", {"trial": {}}
    ) as (run,):
        run.model = STUMP
    assert [run.status for run in registry.runs().collect()] == ["FAILED"]
