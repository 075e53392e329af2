"""Brute-force reference implementations for checking the library's results."""

import math

import numpy as np


def auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive/negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def ks_and_wasserstein(sample_a, sample_b) -> tuple[float, float]:
    """Return the Kolmogorov-Smirnov statistic and Wasserstein distance between two samples."""
    grid = np.unique([*sample_a, *sample_b])
    cdfs = [
        np.searchsorted(np.sort(sample), grid, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    cdf_diffs = np.abs(cdfs[0] - cdfs[1])
    return float(cdf_diffs.max()), float(cdf_diffs[:-1] @ np.diff(grid))


def walk(nodes, features: dict) -> float:
    """Traverse a decision tree and return the leaf value for the given features."""
    node = nodes[0]
    while node.feature is not None:
        value = features[node.feature]
        if value is None or math.isnan(value):
            node = nodes[node.missing]
        else:
            node = nodes[node.below if value < node.threshold else node.above]
    return node.leaf


def is_within_rank_error(
    values, estimate: float, quantile: float, rank_error: float = 0.01
) -> bool:
    """Return whether `estimate` is in `values` and within `rank_error` of the given quantile."""
    values = np.asarray(values)
    return (
        estimate in values
        and np.sum(values < estimate)
        <= math.ceil((quantile + rank_error) * len(values))
        and np.sum(values > estimate)
        <= math.ceil((1 - quantile + rank_error) * len(values))
    )
