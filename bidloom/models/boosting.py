"""Train gradient-boosted CTR models at scale with MLlib's distributed trainer.

Level-wise training scans its input once per level of each tree, about 600 times in total. To keep
this cheap, rows are first aggregated into a histogram with one cell per combination of feature
bins. All rows in a cell reach the same leaf of every tree, so MLlib can train on the cells as
weighted examples. The raw rows are scanned twice and never shuffled.
"""

import math
from bisect import bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.impressions import (
    BINARY_FEATURES,
    LABEL_COL,
    MODEL_FEATURES,
    PRICE_COL,
)
from bidloom.functions.numeric import DEFAULT_SEED, named, present
from bidloom.models.trees import Node, TreeModel
from bidloom.operators.binning import distinct_cuts, with_bins
from bidloom.operators.distributions import VALUE, with_cumulative_weights
from bidloom.operators.features import get_fill_values
from bidloom.session import map_concurrently
from bidloom.sources.storage import checkpoint_dataframe, join_path, new_staging_path

MISSING_BIN = -1
_LOG_BUCKETS_PER_OCTAVE = 256
# Every MLlib pass incurs per-partition overhead, so avoid small partitions.
_EXAMPLES_PER_PARTITION = 50_000
_LOG_ODDS_DIGITS = 2
_CALIBRATION_ITERATIONS = 20


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting and feature binning."""

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    bins: int = 64


@dataclass(frozen=True)
class BinnedInput:
    """A binned feature. A value's bin index is the number of `cuts` at or below it.

    Missing values are imputed with `fill` if set; otherwise they get a bin below all others.
    """

    name: str
    cuts: Sequence[float]
    fill: float | None = None

    @property
    def gap_bin(self) -> int:
        """The bin index for missing values (null and NaN)."""
        return MISSING_BIN if self.fill is None else bisect_right(self.cuts, self.fill)

    def split(self, last_left_bin: int, below: int, above: int) -> Node:
        """Build the tree node that splits this feature after the given bin."""
        threshold = (
            -math.inf if last_left_bin == MISSING_BIN else self.cuts[last_left_bin]
        )
        missing_child = below if self.gap_bin <= last_left_bin else above
        return Node(self.name, threshold, below, above, missing_child)


def train_ctr_model(
    rows: DataFrame,
    inputs: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL_COL,
    settings: BoostingSettings = BoostingSettings(),
) -> TreeModel:
    """Fit boosted trees with logistic loss to rows labelled 0 or 1."""
    return train_ctr_models(rows, [settings], inputs, label)[0]


def train_ctr_models(
    rows: DataFrame,
    settings: Sequence[BoostingSettings],
    inputs: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL_COL,
) -> list[TreeModel]:
    """Fit one model per hyperparameter set concurrently, using a shared histogram.

    Rows with missing features are kept. At each split, a missing value follows the same branch as
    the feature's fill value.
    """
    bins, *other_bin_counts = {config.bins for config in settings}
    if other_bin_counts:
        raise ValueError("Settings that share a histogram must agree on bins")
    binned = choose_bins(rows, inputs, bins)
    examples = build_weighted_examples(build_histogram(rows, binned, label))

    def train(config: BoostingSettings) -> TreeModel:
        fitted = boost(examples, config)
        model = to_tree_model(rows.sparkSession, fitted, binned)
        return model.shifted(_fit_calibration_offset(fitted, examples))

    return map_concurrently(rows.sparkSession, train, settings)


def choose_bins(
    rows: DataFrame,
    inputs: Sequence[str],
    bins: int,
    binary_cols: Collection[str] = BINARY_FEATURES,
    median_imputed_cols: Collection[str] = (PRICE_COL,),
) -> list[BinnedInput]:
    """Choose bin boundaries: 0.5 for binary features and quantiles for all others.

    Each feature keeps the fill value its table was built with. If there is none, features in
    `median_imputed_cols` use their median over `rows`.
    """
    numeric_cols = [name for name in inputs if name not in binary_cols]
    all_buckets = (
        _find_quantile_buckets(rows, numeric_cols, bins).collect()
        if numeric_cols
        else []
    )
    fill_values, binned = get_fill_values(rows), []
    for name in inputs:
        buckets = [b for b in all_buckets if numeric_cols[b.feature] == name]
        median = next((b.value for b in buckets if b.holds_median), None)
        fill = fill_values.get(name, median if name in median_imputed_cols else None)
        binned.append(
            BinnedInput(name, distinct_cuts(b.value for b in buckets) or [0.5], fill)
        )
    return binned


def _find_quantile_buckets(
    rows: DataFrame, inputs: Sequence[str], bins: int
) -> DataFrame:
    """Return the minimum `value` of each log-scale bucket that contains a quantile, per feature.

    Unlike a quantile sketch, bucket counts don't depend on row order. The full double range spans
    about a million buckets, and real features a few thousand. Bin boundaries fall only between
    buckets, so a bucket's minimum always lands in the same bin as a median inside that bucket.
    """

    def contains_quantile(n: int) -> Column:
        return F.expr(
            f"rows_upto * {n} div rows_total > rows_before * {n} div rows_total"
        )

    feature_array = F.array(*(present(named(name).cast("double")) for name in inputs))
    values_df = rows.select(
        F.posexplode(feature_array).alias("feature", VALUE)
    ).dropna()
    log_bucket = F.floor(F.log2(F.abs(VALUE)) * _LOG_BUCKETS_PER_OCTAVE).alias("step")
    counts_df = values_df.groupBy(
        "feature", F.signum(VALUE).alias("sign"), log_bucket
    ).agg(F.min(VALUE).alias(VALUE), F.count("*").alias("rows"))
    return (
        with_cumulative_weights(counts_df, ["feature"], ["rows"], cuts=[])
        .withColumn("rows_before", F.col("rows_upto") - F.col("rows"))
        .filter(contains_quantile(bins) | contains_quantile(2))
        .select("feature", VALUE, contains_quantile(2).alias("holds_median"))
    )


def build_histogram(
    rows: DataFrame, binned: Sequence[BinnedInput], label: str
) -> DataFrame:
    """Count `clicks` and `rows` for each observed combination of bins (`bin_0`, `bin_1`, ...)."""
    features = {f"bin_{i}": feature for i, feature in enumerate(binned)}
    values_df = rows.select(*(named(f.name) for f in binned), named(label)).toDF(
        *features, "label"
    )
    return (
        with_bins(
            values_df,
            {name: (name, feature.cuts) for name, feature in features.items()},
        )
        .fillna({name: feature.gap_bin for name, feature in features.items()})
        .groupBy(*features)
        .agg(F.sum("label").alias("clicks"), F.count("*").alias("rows"))
    )


def build_weighted_examples(hist_df: DataFrame) -> DataFrame:
    """Convert a histogram to MLlib `features`, `label` and `weight` rows in deterministic order."""
    bins = hist_df.drop("clicks", "rows").columns
    long_df = hist_df.selectExpr(
        *bins, "stack(2, 1, clicks, 0, rows - clicks) AS (label, weight)"
    )
    examples = checkpoint_dataframe(long_df.filter("weight > 0"))
    num_partitions = math.ceil(examples.count() / _EXAMPLES_PER_PARTITION)
    if not num_partitions:
        raise ValueError("There are no labelled rows to train on")
    sorted_df = examples.repartition(num_partitions, *bins).sortWithinPartitions(
        *bins, "label"
    )
    assembled_df = VectorAssembler(inputCols=bins, outputCol="features").transform(
        sorted_df
    )
    return checkpoint_dataframe(assembled_df.drop(*bins))


def boost(examples: DataFrame, settings: BoostingSettings) -> GBTClassificationModel:
    """Fit an MLlib GBT classifier to the output of `build_weighted_examples`."""
    max_bin = examples.agg(F.max(F.array_max(vector_to_array("features")))).first()[0]
    return GBTClassifier(
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxBins=max(int(max_bin) - MISSING_BIN + 1, 2),
        seed=DEFAULT_SEED,
    ).fit(examples)


def to_tree_model(
    spark: SparkSession, fitted: GBTClassificationModel, binned: Sequence[BinnedInput]
) -> TreeModel:
    """Convert MLlib trees over bin indices to trees over raw features, via the saved model."""
    path = new_staging_path(spark, "mllib-trees")
    fitted.write().save(path)
    node_rows = (
        spark.read.parquet(join_path(path, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    trees, weights = {}, fitted.treeWeights
    for node_row in sorted(node_rows, key=lambda row: (row.treeID, row.id)):
        if node_row.leftChild < 0:
            # MLlib's margin is half the log odds.
            node = Node(leaf=2 * weights[node_row.treeID] * node_row.prediction)
        else:
            last_left_bin = math.floor(node_row.split.leftCategoriesOrThreshold[0])
            split_feature = binned[node_row.split.featureIndex]
            node = split_feature.split(
                last_left_bin, node_row.leftChild, node_row.rightChild
            )
        trees.setdefault(node_row.treeID + 1, []).append(node)
    return TreeModel(tuple(feature.name for feature in binned), trees)


def _fit_calibration_offset(
    fitted: GBTClassificationModel, examples: DataFrame
) -> float:
    """Fit the log-odds offset that makes the mean predicted probability match the click rate.

    MLlib's gradient steps converge slowly for rare outcomes, leaving probabilities too high for a
    fixed bid threshold. A constant offset corrects this bias without changing the ranking.
    """
    log_odds = F.round(2 * vector_to_array("rawPrediction")[1], _LOG_ODDS_DIGITS)
    by_margin = fitted.transform(examples).groupBy(log_odds)
    totals = by_margin.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).collect()
    margins, counts, clicks = np.array(sorted(totals)).T
    target_odds = (clicks.sum() + 0.5) / (counts.sum() - clicks.sum() + 0.5)
    offset = 0.0
    for _ in range(_CALIBRATION_ITERATIONS):
        expected_clicks = counts @ (1 / (1 + np.exp(-margins - offset)))
        offset += math.log(
            target_odds * (counts.sum() - expected_clicks) / expected_clicks
        )
    return offset
