"""Compute exact Shapley values for tree models against a full baseline table.

The value of a feature coalition is the baseline's mean log odds after those features are replaced
with the explained row's values. A model is a sum over leaves, and each leaf depends only on a
bitmask of which of its few split features are within its bounds. A single pass counts the baseline
bitmasks per leaf, giving each leaf a small lookup table of Shapley values by bitmask. This avoids
a cross join with the baseline, and rows in the same grid cell are explained only once.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.models.evaluation import CELL, Grid
from bidloom.models.trees import Range, TreeModel
from bidloom.operators.skew import MAX_BROADCAST_ROWS, salted_left_join, task_count
from bidloom.sources.storage import stage_as_parquet

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A leaf's lookup tables grow fourfold with each distinct feature on its decision path.
MAX_TESTED_INPUTS = 10

_LeafBounds = tuple[tuple[str, Range], ...]


def explain(
    model: TreeModel, rows: DataFrame, baseline: DataFrame, row_id: str
) -> DataFrame:
    """Return `log_odds`, `base` and a `from_NAME` Shapley value per feature for each `row_id`.

    `base` is the baseline's mean log odds. It and the Shapley values sum to `log_odds`, and are
    null if the baseline is empty.
    """
    for df in (rows, baseline):
        model.check_inputs(df.columns)
    grid = Grid.of([model])
    leaves = _merge_leaves_by_bounds(model)
    num_partitions = task_count(rows.sparkSession)
    representative_values = grid.stand_ins()
    inputs = [
        value.alias(name)
        for value, name in zip(representative_values.values(), grid.bin_names)
    ]
    cell_counts_df = (
        grid.with_cell(baseline).groupBy(CELL).count().repartition(num_partitions)
    )
    frequencies = _compute_bitmask_frequencies(
        list(leaves), cell_counts_df.select("count", *inputs), list(grid.cuts)
    )

    binned_df = stage_as_parquet(grid.with_cell(rows, row_id))
    cells_df = binned_df.select(CELL).distinct().repartition(num_partitions)
    shapley_col = _build_shapley_function(leaves, frequencies, list(grid.cuts))(*inputs)
    contributions = shapley_col if frequencies else F.lit(None).cast("array<double>")
    log_odds = model.margin(representative_values).alias("log_odds")
    explanations_df = stage_as_parquet(
        cells_df.select(CELL, log_odds, contributions.alias("parts"))
    )
    if explanations_df.count() <= MAX_BROADCAST_ROWS:
        joined_df = binned_df.join(F.broadcast(explanations_df), CELL)
    else:
        joined_df = salted_left_join(binned_df, explanations_df, CELL, row_id)
    output_names = ["base", *(f"from_{name}" for name in grid.cuts)]
    contribution_cols = [
        F.col("parts")[index].alias(name) for index, name in enumerate(output_names)
    ]
    return joined_df.select(row_id, "log_odds", *contribution_cols)


def _merge_leaves_by_bounds(model: TreeModel) -> dict[_LeafBounds, float]:
    """Group leaves by their feature bounds and sum their values."""
    leaves = defaultdict(float)
    for value, bounds in model.leaves():
        leaves[tuple(sorted(bounds.items()))] += value
    if max(map(len, leaves)) > MAX_TESTED_INPUTS:
        raise ValueError(
            f"Paths that test over {MAX_TESTED_INPUTS} inputs can't be explained"
        )
    return dict(leaves)


def _iter_range_bitmasks(
    leaf_bounds: Iterable[_LeafBounds], inputs: Sequence[str], batch: Sequence[pa.Array]
) -> Iterator[np.ndarray]:
    """Yield the row bitmasks for each leaf, with bit n set if its nth feature is in range."""
    columns = {
        name: column.to_numpy(zero_copy_only=False)
        for name, column in zip(inputs, batch)
    }
    for bounds in leaf_bounds:
        bitmasks = np.zeros(len(batch[0]), np.uint16)
        for bit, (name, feature_range) in enumerate(bounds):
            bitmasks |= feature_range.holds(columns[name]).astype(np.uint16) << bit
        yield bitmasks


def _compute_bitmask_frequencies(
    leaf_bounds: list[_LeafBounds], weighted_df: DataFrame, inputs: list[str]
) -> list[np.ndarray]:
    """Return each leaf's weighted bitmask distribution, or an empty list if there are no rows."""
    end_offsets = np.cumsum([1 << len(bounds) for bounds in leaf_bounds])

    def count_bitmasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_offsets[-1])
        for batch in batches:
            weights, *columns = batch.columns
            for leaf_counts, bitmasks in zip(
                np.split(totals, end_offsets),
                _iter_range_bitmasks(leaf_bounds, inputs, columns),
            ):
                leaf_counts += np.bincount(
                    bitmasks, weights.to_numpy(), len(leaf_counts)
                )
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["slot", "rows"]
        )

    partial_counts_df = weighted_df.mapInArrow(count_bitmasks, "slot long, rows double")
    slot_counts = partial_counts_df.groupBy("slot").sum("rows").toArrow()
    totals = np.bincount(
        slot_counts[0].to_numpy(), slot_counts[1].to_numpy(), end_offsets[-1]
    )
    return (
        [
            leaf_counts / leaf_counts.sum()
            for leaf_counts in np.split(totals, end_offsets[:-1])
        ]
        if totals.any()
        else []
    )


def _compute_pairwise_shapley_values(inputs: int) -> np.ndarray:
    """Return a unit leaf's Shapley values, indexed by row bitmask, feature and baseline bitmask.

    The leaf is reached when the coalition includes every feature that is in range only for the
    explained row, and none that is in range only for the baseline row. In permutations where the
    first group entirely precedes the second, the last feature of the first group contributes +1
    and the first feature of the second group contributes -1.
    """
    in_range = (np.arange(1 << inputs)[:, None] >> np.arange(inputs)) & 1
    row_bits = in_range[:, :, None]
    baseline_bits = in_range.T[None]
    num_positive, num_negative = (
        (a > b).sum(axis=1, keepdims=True)
        for a, b in [(row_bits, baseline_bits), (baseline_bits, row_bits)]
    )
    factorials = np.array([factorial(n) for n in range(inputs + 1)])
    permutation_weights = (
        factorials[num_positive]
        * factorials[num_negative]
        / factorials[num_positive + num_negative]
    )
    contributions = (row_bits > baseline_bits) / np.maximum(num_positive, 1) - (
        baseline_bits > row_bits
    ) / np.maximum(num_negative, 1)
    return (
        permutation_weights
        * contributions
        * (row_bits | baseline_bits).all(axis=1, keepdims=True)
    )


def _build_shapley_function(
    leaves: Mapping[_LeafBounds, float],
    frequencies: list[np.ndarray],
    inputs: list[str],
):
    """Build an Arrow UDF mapping feature columns to an array of the base and Shapley values."""
    pairwise_values = {
        size: _compute_pairwise_shapley_values(size) for size in set(map(len, leaves))
    }
    lookup_tables = [
        value * (pairwise_values[len(bounds)] @ leaf_freqs).T
        for (bounds, value), leaf_freqs in zip(leaves.items(), frequencies)
    ]
    base_value = sum(
        value * leaf_freqs[-1]
        for value, leaf_freqs in zip(leaves.values(), frequencies)
    )

    @F.arrow_udf("array<double>")
    def shapley_values(*batch: pa.Array) -> pa.Array:
        totals = {name: np.zeros(len(batch[0])) for name in inputs}
        for bounds, table, bitmasks in zip(
            leaves, lookup_tables, _iter_range_bitmasks(leaves, inputs, batch)
        ):
            for (name, _), values_by_bitmask in zip(bounds, table):
                totals[name] += values_by_bitmask.take(bitmasks)
        contributions = np.column_stack(
            [np.full(len(batch[0]), base_value), *totals.values()]
        )
        offsets = (
            np.arange(len(contributions) + 1, dtype=np.int32) * contributions.shape[1]
        )
        return pa.ListArray.from_arrays(offsets, contributions.ravel())

    return shapley_values
