"""Boosted-tree click models and DataFrame scoring.

A hundred trees written as `CASE` expressions exceed the JVM's method size limit, which disables
whole-stage code generation and takes seconds to plan. Models are therefore applied to Arrow
batches, and only their input columns are sent to Python.
"""

import math
import sys
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.numeric import named
from bidloom.functions.statistics import logistic
from bidloom.operators.metrics import predict_label

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITS_PER_WORD = 64
_WORDS_PER_BLOCK = 128
_MAX_CACHED_CELLS = 2**21


class Node(NamedTuple):
    """A tree node: a split on `feature` at `threshold` with child indices, or a `leaf` value."""

    feature: str | None = None
    threshold: float | None = None
    below: int | None = None
    above: int | None = None
    missing: int | None = None
    leaf: float | None = None


class Range(NamedTuple):
    """The values of a feature that reach a leaf: `low <= x < high`. A NaN `high` is unbounded."""

    low: float = -math.inf
    high: float = math.nan
    missing: bool = True

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values in range, treating NaN as missing."""
        in_range = (values >= self.low) & ~(values >= self.high)
        return in_range | np.isnan(values) if self.missing else in_range


_ANY = Range()
_NONE = Range(high=-math.inf, missing=False)
_Leaf = tuple[float, Mapping[str, Range]]


def _iter_leaves(
    nodes: Sequence[Node], index: int, bounds: Mapping[str, Range]
) -> Iterator[_Leaf]:
    """Yield each reachable leaf under a node, with the feature ranges that lead to it."""
    node = nodes[index]
    if node.feature is None:
        yield node.leaf, bounds
        return
    low, high, missing = bounds.get(node.feature, _ANY)
    threshold = (
        -math.inf
        if node.threshold is None or math.isnan(node.threshold)
        else node.threshold
    )
    missing_below = missing and node.missing == node.below
    missing_above = missing and node.missing == node.above and not missing_below
    missing_separate = missing and not missing_below and not missing_above
    for child, child_range in (
        (node.below, Range(low, min(threshold, high), missing_below)),
        (node.above, Range(max(low, threshold), high, missing_above)),
        (node.missing, _NONE._replace(missing=missing_separate)),
    ):
        if child_range.missing or not child_range.low >= child_range.high:
            yield from _iter_leaves(nodes, child, {**bounds, node.feature: child_range})


class _LeafMasks:
    """Bitmask leaf lookup across many trees at once, based on QuickScorer (Lucchese et al. 2015).

    A word has one bit for each of up to 64 leaves of one tree. For each feature and each interval
    between its thresholds, a mask marks the reachable leaves. ANDing the masks for a row's features
    leaves exactly one bit set per tree, so scoring takes a few array lookups and no tree traversal.
    """

    def __init__(self, words: Sequence[Sequence[_Leaf]], inputs: Sequence[str]):
        padding_leaf = (0.0, dict.fromkeys(inputs, _NONE))
        slots = [
            leaf
            for word in words
            for leaf in (*word, *[padding_leaf] * (_BITS_PER_WORD - len(word)))
        ]
        values = np.array([value for value, _ in slots]).reshape(
            len(words), _BITS_PER_WORD
        )
        # A word with no bits set selects the padded zero.
        self.values = np.pad(values, ((0, 0), (0, 1))).ravel()
        self.offsets = np.arange(len(words)) * (_BITS_PER_WORD + 1)
        self.edges, self.masks = [], []
        for name in inputs:
            low, high, missing = np.array(
                [bounds.get(name, _ANY) for _, bounds in slots]
            ).T
            # NaN sorts last, so missing values get their own interval.
            edges = np.unique(np.concatenate([[-np.inf, np.nan], low, high]))
            reachable = (edges[:, None] >= low) & ~(edges[:, None] >= high)
            reachable[-1] = missing
            self.edges.append(edges)
            self.masks.append(
                np.packbits(reachable, axis=1, bitorder="little").view("<u8")
            )
        self.grid = tuple(len(edges) for edges in self.edges)

    def intervals(self, batch: Sequence[pa.Array]) -> np.ndarray:
        """Return the interval index for each feature and row."""
        columns = (column.to_numpy(zero_copy_only=False) for column in batch)
        return np.array(
            [np.searchsorted(e, c, "right") - 1 for e, c in zip(self.edges, columns)]
        )

    def leaves(self, intervals: np.ndarray) -> np.ndarray:
        """Return the exit leaf's value per row and word, or 0 if the leaf is in another word."""
        leaf_bits = reduce(
            np.bitwise_and,
            (masks[indices] for masks, indices in zip(self.masks, intervals)),
        )
        return self.values[self.offsets + np.bitwise_count(leaf_bits - np.uint64(1))]

    def total(self, batch: Sequence[pa.Array]) -> np.ndarray:
        """Sum the leaf values for each row. For small grids, each task caches the sum per cell."""
        intervals = self.intervals(batch)
        if math.prod(self.grid) > _MAX_CACHED_CELLS:
            return self.leaves(intervals).sum(axis=1)
        cells = np.ravel_multi_index(intervals, self.grid)
        uncached = np.isnan(self._totals[cells])
        self._totals[cells[uncached]] = self.leaves(intervals[:, uncached]).sum(axis=1)
        return self._totals[cells]

    @cached_property
    def _totals(self) -> np.ndarray:
        return np.full(math.prod(self.grid), np.nan)


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of trees, keyed by tree ID, whose leaf values sum to the log odds of a click.

    `signature` lists the input features in order. They are always resolved by name, so models with
    different features can score the same table.
    """

    signature: tuple[str, ...]
    trees: Mapping[int, Sequence[Node]]
    run_id: str | None = None

    def thresholds(self, feature: str) -> set[float]:
        """Return the split thresholds for a feature."""
        nodes = (node for tree in self.trees.values() for node in tree)
        return {node.threshold for node in nodes if node.feature == feature}

    def leaves(self) -> Iterator[_Leaf]:
        """Yield each reachable leaf's value, with the feature ranges that lead to it."""
        return (
            leaf for tree in self.trees.values() for leaf in _iter_leaves(tree, 0, {})
        )

    def shifted(self, log_odds: float) -> "TreeModel":
        """Return a copy with every margin offset by `log_odds`, via the first tree's leaves."""
        first_tree_id = min(self.trees)
        nodes = [
            node._replace(leaf=node.leaf + log_odds) if node.feature is None else node
            for node in self.trees[first_tree_id]
        ]
        return replace(self, trees={**self.trees, first_tree_id: nodes})

    def check_inputs(self, available_columns: Collection[str]) -> None:
        """Raise ValueError if any model input is missing from `available_columns`."""
        missing = [name for name in self.signature if name not in available_columns]
        if missing:
            raise ValueError(
                f"The model's inputs {', '.join(missing)} can't be supplied"
            )

    def margin(self, inputs: Mapping[str, Column] | None = None) -> Column:
        """Return each row's sum of leaf values. `inputs`, if given, replace the feature columns."""
        blocks, _ = self._compiled

        @F.arrow_udf("double")
        def leaf_sum(*batch: pa.Array) -> pa.Array:
            return pa.array(sum(block.total(batch) for block in blocks))

        return leaf_sum(*self._inputs(inputs))

    def staged_margins(self, inputs: Mapping[str, Column] | None = None) -> Column:
        """Return an array of the cumulative margin after each tree, ordered by tree ID."""
        blocks, last_word_indices = self._compiled

        @F.arrow_udf("array<double>")
        def leaf_sums(*batch: pa.Array) -> pa.Array:
            leaves = np.hstack(
                [block.leaves(block.intervals(batch)) for block in blocks]
            )
            offsets = np.arange(len(leaves) + 1, dtype=np.int32) * len(
                last_word_indices
            )
            return pa.ListArray.from_arrays(
                offsets, leaves.cumsum(axis=1)[:, last_word_indices].ravel()
            )

        return leaf_sums(*self._inputs(inputs))

    def proba(self) -> Column:
        """Return the click probability."""
        return logistic(self.margin())

    def _inputs(self, overrides: Mapping[str, Column] | None) -> list[Column]:
        return [
            (overrides[name] if overrides else named(name)).cast("double")
            for name in self.signature
        ]

    @cached_property
    def _compiled(self) -> tuple[list[_LeafMasks], list[int]]:
        words, last_word_indices = [], []
        for tree_id in sorted(self.trees):
            leaves = list(_iter_leaves(self.trees[tree_id], 0, {}))
            words += [
                leaves[i : i + _BITS_PER_WORD]
                for i in range(0, len(leaves), _BITS_PER_WORD)
            ]
            last_word_indices.append(len(words) - 1)
        starts = range(0, len(words), _WORDS_PER_BLOCK)
        blocks = [
            _LeafMasks(words[i : i + _WORDS_PER_BLOCK], self.signature) for i in starts
        ]
        return blocks, last_word_indices


def predict_proba(model: TreeModel, df: DataFrame) -> DataFrame:
    """Add click probability `proba` and class `predicted` to a batch or streaming DataFrame."""
    model.check_inputs(df.columns)
    return df.withColumn("proba", model.proba()).withColumn(
        "predicted", predict_label()
    )
