"""Sampling of segmentations without replacement, using A* search on Gumbel-perturbed scores.

Adding Gumbel noise to every path's log probability and taking the top k samples k paths without
replacement (Kool et al., 2019). The noise is drawn top-down (Maddison et al., 2014): a set of paths
is scored by its maximum perturbed score, which is an exact heuristic. The search can therefore
descend directly from the best set to a complete path with an ordinary random walk. Walks are
sampled for many texts at once, and the branches along each path are expanded lazily.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from bidloom.llm.lattice import DRAW_BITS, UNIT_END, Lattice, Walk

# For log differences x beyond this magnitude, exp(-exp(x)) is 0 or 1 - exp(x) in double precision.
_SATURATION = 36


class Sample(NamedTuple):
    """A segmentation with its log probability and log inclusion probability."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Path(NamedTuple):
    """A complete path, where `log_tail[n]` is the log probability of the suffix `edges[n:]`."""

    edges: np.ndarray
    log_tail: np.ndarray


class _Branch(NamedTuple):
    """The set of paths that start with `prefix`, excluding the already sampled path `taken`.

    `prefix` is a view of an earlier path, and `unit` is the next unit. A branch that diverges from
    that path continues with the edge `turn`, whose log probability is included in `log_prefix`.
    """

    prefix: np.ndarray
    log_prefix: float
    unit: int
    taken: _Path | None = None
    turn: int | None = None

    def log_mass(self) -> float:
        if self.taken is None:
            return self.log_prefix
        return self.log_prefix + _log_complement(self.taken.log_tail[len(self.prefix)])


def sample_distinct(
    lattice: Lattice, text_index: int, walks: Sequence[Walk], seed: int
) -> list[Sample]:
    """Sample `len(walks)` distinct segmentations of a text, or all of them if fewer exist."""
    rng, tiebreaker = Random(seed), count()
    first_unit, end_unit = lattice.text_units[text_index : text_index + 2].tolist()
    frontier, paths = [], []

    def push(score: float, branch: _Branch) -> None:
        if score > -math.inf:
            heapq.heappush(frontier, (-score, next(tiebreaker), branch))

    push(_sample_gumbel(rng), _Branch(np.zeros(0, np.int64), 0.0, first_unit))
    while frontier and len(paths) < len(walks):
        cost, _, branch = heapq.heappop(frontier)
        if branch.taken is None:
            paths.append(
                _complete_path(lattice, branch, walks[len(paths)], end_unit, rng)
            )
            prefix = paths[-1].edges[: len(branch.prefix) + (branch.turn is not None)]
            remainder = _Branch(prefix, branch.log_prefix, branch.unit, paths[-1])
            push(
                _truncate_gumbel(remainder.log_mass() + _sample_gumbel(rng), -cost),
                remainder,
            )
        else:
            children = _expand_branch(lattice, branch)
            scores = [child.log_mass() + _sample_gumbel(rng) for child in children]
            max_score = max(scores)
            for child, score in zip(children, scores):
                push(
                    _truncate_gumbel(score - _log_complement(score - max_score), -cost),
                    child,
                )

    threshold = -frontier[0][0] if frontier else -math.inf
    return [
        Sample(
            lattice.piece.take(edges),
            log_tail[0],
            _log_inclusion_prob(log_tail[0] - threshold),
        )
        for edges, log_tail in paths
    ]


def _complete_path(
    lattice: Lattice, branch: _Branch, walk: Walk, end_unit: int, rng: Random
) -> _Path:
    """Sample the rest of the branch's current unit, then follow `walk` for the remaining units."""
    unit_edges = [] if branch.turn is None else [branch.turn]
    while unit_edges and (edge := lattice.following[unit_edges[-1]]) != UNIT_END:
        draw = rng.getrandbits(DRAW_BITS)
        while draw > lattice.limit[edge]:
            edge += 1
        unit_edges.append(edge)
    suffix = walk.edges[walk.offsets[branch.unit] : walk.offsets[end_unit]]
    edges = np.concatenate([branch.prefix, np.array(unit_edges, np.int64), suffix])
    log_tail = np.zeros(len(edges) + 1)
    np.cumsum(lattice.log_prob.take(edges)[::-1], out=log_tail[::-1][1:])
    return _Path(edges, log_tail)


def _expand_branch(lattice: Lattice, branch: _Branch) -> list[_Branch]:
    prefix, log_prefix, unit, sampled_path, _ = branch
    depth = len(prefix)
    node = lattice.following[prefix[-1]] if depth else UNIT_END
    if node == UNIT_END:
        node, unit = lattice.unit_nodes[unit], unit + 1
    edges = lattice.edges_of(int(node))
    if len(edges) == 1:
        # Digits and ideographs can form very long single-edge chains, so skip to the next fork.
        fork_depth = (
            sampled_path.log_tail.searchsorted(
                sampled_path.log_tail[depth + 1], "right"
            )
            - 1
        )
        unit += np.count_nonzero(
            lattice.following.take(sampled_path.edges[depth : fork_depth - 1])
            == UNIT_END
        )
        return [
            _Branch(sampled_path.edges[:fork_depth], log_prefix, unit, sampled_path)
        ]

    def make_child(edge: int) -> _Branch:
        child_log_prefix = log_prefix + lattice.log_prob.item(edge)
        if edge == sampled_path.edges.item(depth):
            return _Branch(
                sampled_path.edges[: depth + 1], child_log_prefix, unit, sampled_path
            )
        return _Branch(prefix, child_log_prefix, unit, turn=edge)

    return [make_child(edge) for edge in edges]


def _sample_gumbel(rng: Random) -> float:
    return -math.log(rng.expovariate(1) or math.ulp(0))


def _truncate_gumbel(score: float, upper_bound: float) -> float:
    """Convert a Gumbel variate to one conditioned on being below `upper_bound`."""
    return min(score, upper_bound) - math.log1p(math.exp(-abs(score - upper_bound)))


def _log_complement(log_prob: float) -> float:
    return math.log(-math.expm1(log_prob)) if log_prob < 0 else -math.inf


def _log_inclusion_prob(margin: float) -> float:
    """Return the log probability that a path's perturbed score exceeds the best rejected score.

    `margin` is the path's log probability minus that rejected score.
    """
    return (
        margin
        if margin < -_SATURATION
        else _log_complement(-math.exp(min(margin, _SATURATION)))
    )
