"""Registry of training runs and their saved models."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.times import epoch_micros
from bidloom.models.trees import Node, TreeModel
from bidloom.sources.schemas import MODEL_TREES_SCHEMA, TRAINING_RUNS_SCHEMA
from bidloom.sources.tables import from_records, read_or_empty, table_path

CLICK_EXPERIMENT = "click_model"
FINISHED, FAILED = "FINISHED", "FAILED"
# Loaded models are sent to every task. This limit fits about 40 full-size CTR models.
MAX_LOADED_NODES = 500_000


class ModelNotFoundError(LookupError):
    """Raised when no matching run exists or its saved model is missing."""


def latest_run_order() -> Column:
    """Return a sort key that orders runs by descending start time, breaking ties by run ID."""
    return F.struct((-epoch_micros("start_time")).alias("age"), F.col("run_id"))


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    """An active training run. The caller sets `metrics`, `model` and `input_example`."""

    experiment: str
    name: str
    params: Mapping[str, object]
    start_time: datetime
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    metrics: Mapping[str, float | None] | None = None
    model: TreeModel | None = None
    input_example: str | None = None


class Registry:
    """A single-writer registry backed by the append-only `training_runs` and `model_trees` tables.

    A model is saved before its run is recorded, so runs finished here always have their model.
    At most `max_nodes` nodes are loaded at once, and larger models are rejected on save.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_nodes: int = MAX_LOADED_NODES
    ):
        self.spark = spark
        self.path = path
        self.max_nodes = max_nodes
        self._runs_path = table_path(path, "training_runs")
        self._trees_path = table_path(path, "model_trees")
        self.table_paths = (self._runs_path, self._trees_path)

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        return read_or_empty(self.spark, self._runs_path, TRAINING_RUNS_SCHEMA)

    def finished_runs(self) -> DataFrame:
        """Return the runs that finished successfully."""
        return self.runs().filter(F.col("status") == FINISHED)

    def trees(self) -> DataFrame:
        """Return all saved trees."""
        return read_or_empty(self.spark, self._trees_path, MODEL_TREES_SCHEMA)

    def add_runs(self, runs_df: DataFrame) -> None:
        """Append run records, e.g. from another registry."""
        runs_df.write.mode("append").parquet(self._runs_path)

    def add_trees(self, trees_df: DataFrame) -> None:
        """Append saved trees, e.g. from another registry."""
        trees_df.write.mode("append").parquet(self._trees_path)

    def newest_model(self, experiment: str = CLICK_EXPERIMENT) -> TreeModel:
        """Load the serving model: the latest finished run by start time, regardless of metrics."""
        return self.newest_models(1, experiment)[0]

    def newest_models(
        self, count: int, experiment: str = CLICK_EXPERIMENT
    ) -> list[TreeModel]:
        """Load the models of the latest `count` finished runs, newest first."""
        candidates_df = self.finished_runs().filter(F.col("experiment") == experiment)
        runs = (
            candidates_df.orderBy(latest_run_order())
            .select("run_id", "signature")
            .take(count)
        )
        if len(runs) < count:
            raise ModelNotFoundError(
                f"{self.path} has {len(runs)} finished runs of {experiment}, but {count} are needed"
            )
        return self._load(runs)

    def model(self, run_id: str) -> TreeModel:
        """Load the model for the given run."""
        runs = (
            self.runs()
            .filter(F.col("run_id") == run_id)
            .select("run_id", "signature")
            .take(1)
        )
        if not runs:
            raise ModelNotFoundError(f"{self.path} has no run {run_id}")
        return self._load(runs)[0]

    def finished_models(
        self, max_nodes: int = MAX_LOADED_NODES
    ) -> Iterator[list[TreeModel]]:
        """Yield the saved models of all finished runs, batched by node count to bound memory."""
        sizes_df = (
            self.trees().groupBy("run_id").agg(F.sum(F.size("nodes")).alias("nodes"))
        )
        runs = (
            self.finished_runs()
            .join(sizes_df, "run_id")
            .select("run_id", "signature", "nodes")
        )
        batch, node_count = [], 0
        for run in runs.toLocalIterator():
            if batch and node_count + run.nodes > min(max_nodes, self.max_nodes):
                yield self._load(batch)
                batch, node_count = [], 0
            batch.append(run)
            node_count += run.nodes
        if batch:
            yield self._load(batch)

    def _load(self, runs: Sequence[Row]) -> list[TreeModel]:
        trees_by_run = {run.run_id: {} for run in runs}
        node_rows = (
            self.trees()
            .filter(F.col("run_id").isin(list(trees_by_run)))
            .select("run_id", "tree_no", F.posexplode("nodes"))
            .take(self.max_nodes + 1)
        )
        if len(node_rows) > self.max_nodes:
            raise ValueError(
                f"The models {list(trees_by_run)} have over {self.max_nodes} nodes"
            )
        for run_id, tree_no, _, node in sorted(node_rows, key=lambda row: row[:3]):
            trees_by_run[run_id].setdefault(tree_no, []).append(Node(*node))
        models = []
        for run in runs:
            trees = trees_by_run[run.run_id]
            if not trees:
                raise ModelNotFoundError(
                    f"{self.path} has no model for the run {run.run_id}"
                )
            features = sorted(
                {node.feature for tree in trees.values() for node in tree} - {None}
            )
            models.append(
                TreeModel(tuple(run.signature or features), trees, run.run_id)
            )
        return models

    @contextmanager
    def start_runs(
        self, experiment: str, params_by_name: Mapping[str, Mapping[str, object]]
    ) -> Iterator[list[Run]]:
        """Yield new runs and record them as finished after saving their models, or failed on error.

        Start times are always later than those of existing runs, even with clock skew, so the new
        runs sort as the latest.
        """
        latest_start = self.runs().agg(F.max("start_time")).first()[0] or datetime.min
        start = max(_utc_now(), latest_start + timedelta(microseconds=1))
        runs = [
            Run(experiment, name, params, start)
            for name, params in params_by_name.items()
        ]
        status = FAILED
        try:
            yield runs
            for run in runs:
                if run.model is not None:
                    run.model = replace(run.model, run_id=run.run_id)
                    self._save(run.model)
            status = FINISHED
        finally:
            records = [self._record(run, status) for run in runs]
            self.add_runs(
                from_records(self.spark, records, TRAINING_RUNS_SCHEMA).coalesce(1)
            )

    def _save(self, model: TreeModel) -> None:
        if sum(map(len, model.trees.values())) > self.max_nodes:
            raise ValueError(
                f"A model of over {self.max_nodes} nodes could never be served"
            )
        records = (
            {
                "run_id": model.run_id,
                "tree_no": tree_no,
                "nodes": [n._asdict() for n in nodes],
            }
            for tree_no, nodes in model.trees.items()
        )
        trees_df = from_records(self.spark, records, MODEL_TREES_SCHEMA)
        self.add_trees(
            trees_df.withColumn("tree_id", F.xxhash64("run_id", "tree_no")).coalesce(1)
        )

    @staticmethod
    def _record(run: Run, status: str) -> dict:
        return {
            "run_id": run.run_id,
            "experiment": run.experiment,
            "run_name": run.name,
            "status": status,
            "start_time": run.start_time,
            "end_time": max(_utc_now(), run.start_time),
            "metrics": run.metrics,
            "signature": list(run.model.signature) if run.model else None,
            "input_example": run.input_example,
            "params": {name: str(value) for name, value in run.params.items()},
        }
