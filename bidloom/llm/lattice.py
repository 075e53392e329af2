"""Build the lattice of all subword segmentations of a batch of texts, and sample paths from it.

Texts are split into units wherever no piece can span two adjacent bytes, usually at word boundaries.
Units are segmented independently. The paths from a position depend only on the rest of its unit, so
the lattice has one node per distinct unit suffix, shared across all texts.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from bidloom.llm.arrays import flatten_bytes, lengths_to_offsets, unflatten_bytes
from bidloom.llm.vocabularies import PieceModel

UNIT_END = -1
DRAW_BITS = 32
_BYTE_SENTINEL = 256
# UTF-8 character length by leading byte; 0 for bytes that cannot start a character.
_UTF8_CHAR_LENGTHS = np.repeat([1, 0, 2, 3, 4, 0], [0x80, 0x40, 0x20, 0x10, 0x08, 0x09])
# The multiplier and increment of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


class PieceTrie:
    """A byte-level double-array trie of a model's pieces, for vectorized lookups.

    A byte transitions from `state` to `base[state] + byte` if the target's `parent` is `state`.
    `piece` holds the id of the piece ending at each state, or -1. `joins` flags the byte pairs that
    occur inside a piece.
    """

    def __init__(self, model: PieceModel):
        piece_ids = {model.surfaces[piece_id]: piece_id for piece_id in model.text_ids}
        children: dict[bytes, set[int]] = {}
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, _UTF8_CHAR_LENGTHS[:256] == 0] = True
        for surface in piece_ids:
            for length, byte in enumerate(surface):
                children.setdefault(surface[:length], set()).add(byte)
            for pair in pairwise(surface):
                self.joins[pair] = True

        states = {b"": 0}
        bases = {}
        next_slot = _BYTE_SENTINEL + 1
        for prefix, next_bytes in sorted(children.items()):
            bases[prefix] = next_slot - min(next_bytes)
            states |= {
                prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes
            }
            next_slot = bases[prefix] + max(next_bytes) + 1
        self.base = np.zeros(next_slot + _BYTE_SENTINEL, np.int32)
        self.parent = np.full(next_slot + _BYTE_SENTINEL, -1, np.int32)
        self.piece = np.full(next_slot + _BYTE_SENTINEL, -1, np.int32)
        for prefix, state in states.items():
            self.base[state] = bases.get(prefix, 0)
            self.parent[state] = states[prefix[:-1]] if prefix else -1
            self.piece[state] = piece_ids.get(prefix, -1)


@dataclass(frozen=True)
class Walk:
    """One segmentation per unit. The path of unit u is `edges[offsets[u] : offsets[u + 1]]`."""

    edges: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Lattice:
    """Edge arrays grouped by source node. A node's id is the index of its first edge.

    Each edge has a `piece`, a target node `following` (or `UNIT_END`), and a transition `log_prob`
    marginalized over all continuations. A random value of `DRAW_BITS` bits selects the node's first
    edge whose `limit` it doesn't exceed; `is_last` marks the node's final edge. Unit u starts at
    node `unit_nodes[u]`, and text t spans the units from `text_units[t]` to `text_units[t + 1]`.
    """

    piece: np.ndarray
    following: np.ndarray
    log_prob: np.ndarray
    limit: np.ndarray
    is_last: np.ndarray
    unit_nodes: np.ndarray
    text_units: np.ndarray

    def edges_of(self, node: int) -> range:
        """Return the indices of a node's outgoing edges."""
        last_edge = node
        while not self.is_last[last_edge]:
            last_edge += 1
        return range(node, last_edge + 1)

    def walk(self, seeds: np.ndarray) -> Walk:
        """Sample a segmentation of each unit from its own seed, advancing all units in lockstep."""
        units = np.arange(len(seeds))
        edges = self.unit_nodes.copy()
        rng_states = seeds
        steps = []
        lengths = np.zeros(len(seeds), np.int64)
        while len(units):
            rng_states = rng_states * _MULTIPLIER + _INCREMENT
            draws = (rng_states >> (64 - DRAW_BITS)).astype(np.uint32)
            over_limit = np.flatnonzero(draws > self.limit.take(edges))
            while len(over_limit):
                edges[over_limit] = next_edges = edges.take(over_limit) + 1
                over_limit = over_limit.compress(
                    draws.take(over_limit) > self.limit.take(next_edges)
                )
            steps.append((units, edges))
            lengths[units] = len(steps)
            edges = self.following.take(edges)
            active = np.flatnonzero(edges != UNIT_END)
            units = units.take(active)
            edges = edges.take(active)
            rng_states = rng_states.take(active)
        offsets = lengths_to_offsets(lengths)
        sampled_edges = np.empty(offsets[-1], np.int64)
        for step, (units, edges) in enumerate(steps):
            sampled_edges[offsets.take(units) + step] = edges
        return Walk(sampled_edges, offsets)


@dataclass(frozen=True)
class _Suffixes:
    """Distinct unit suffixes, shortest first. Each is a leading `byte` plus the suffix `rest`.

    Suffix 0 is empty, suffixes of length n + 1 start at `levels[n]`, and `of_unit` maps each unit to
    its full-length suffix.
    """

    byte: np.ndarray
    rest: np.ndarray
    levels: list[int]
    of_unit: np.ndarray


def build_lattice(
    data: np.ndarray,
    text_offsets: np.ndarray,
    model: PieceModel,
    trie: PieceTrie,
    alpha: float,
) -> Lattice:
    """Build the lattice, weighting each path by its pieces' joint probability to the power `alpha`."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~trie.joins.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[text_offsets] = True
    unit_offsets = np.flatnonzero(is_boundary)
    units = unflatten_bytes(data, unit_offsets).dictionary_encode()
    suffixes = _find_distinct_suffixes(*flatten_bytes(units.dictionary))

    edge_offsets, piece, target = _edges(suffixes, model, trie)
    out_degrees = np.diff(edge_offsets)
    log_weight = alpha * model.log_probs[piece]
    log_total = np.zeros(len(suffixes.byte))
    for start, end in pairwise(suffixes.levels):
        level_edges = slice(edge_offsets[start], edge_offsets[end])
        log_weight[level_edges] += log_total[target[level_edges]]
        log_total[start:end] = np.logaddexp.reduceat(
            log_weight[level_edges], edge_offsets[start:end] - level_edges.start
        )
    log_prob = log_weight - np.repeat(log_total, out_degrees)

    is_last = np.zeros(len(piece), bool)
    is_last[edge_offsets[2:] - 1] = True
    thresholds = _compute_sampling_thresholds(log_prob, edge_offsets[1:-1], is_last)
    suffix_nodes = np.append(UNIT_END, edge_offsets[1:-1]).astype(np.int32)
    unit_nodes = suffix_nodes[suffixes.of_unit][units.indices.to_numpy()]
    text_units = np.searchsorted(unit_offsets, text_offsets)
    return Lattice(
        piece,
        suffix_nodes[target],
        log_prob,
        thresholds,
        is_last,
        unit_nodes,
        text_units,
    )


def _find_distinct_suffixes(data: np.ndarray, offsets: np.ndarray) -> _Suffixes:
    lengths = np.diff(offsets)
    units = np.arange(len(lengths))
    suffix_ids = np.zeros(len(lengths), np.int64)
    keys, levels = [np.zeros(1, np.int64)], [1]
    while len(units):
        extended_keys = suffix_ids[units] << 8 | data[offsets[units + 1] - len(levels)]
        distinct_keys, inverse = np.unique(extended_keys, return_inverse=True)
        suffix_ids[units] = levels[-1] + inverse
        units = units[lengths[units] > len(levels)]
        keys.append(distinct_keys)
        levels.append(levels[-1] + len(distinct_keys))
    rest, byte = np.divmod(np.concatenate(keys), 256)
    byte[0] = _BYTE_SENTINEL
    return _Suffixes(byte, rest, levels, suffix_ids)


def _edges(
    suffixes: _Suffixes, model: PieceModel, trie: PieceTrie
) -> tuple[np.ndarray, ...]:
    """Return each suffix's edge offset and the edges' pieces and targets, longest piece first."""
    n_suffixes = len(suffixes.byte)
    char_lengths = _UTF8_CHAR_LENGTHS[suffixes.byte]
    needs_byte_fallback = np.arange(n_suffixes) > 0
    source = remaining = np.arange(1, n_suffixes)
    state = np.zeros(n_suffixes - 1, np.int64)
    matches = []
    while len(source):
        child = trie.base.take(state) + suffixes.byte.take(remaining)
        active = np.flatnonzero(trie.parent.take(child) == state)
        source, state = source.take(active), child.take(active)
        remaining = suffixes.rest.take(remaining.take(active))
        piece = trie.piece.take(state)
        terminal = np.flatnonzero(piece >= 0)
        matched = source.take(terminal)
        matches.append((matched, piece.take(terminal), remaining.take(terminal)))
        needs_byte_fallback[matched[char_lengths.take(matched) == len(matches)]] = False
    source = np.flatnonzero(needs_byte_fallback)
    matches.insert(
        0, (source, model.byte_ids[suffixes.byte[source]], suffixes.rest[source])
    )

    sources = np.concatenate([source for source, _, _ in matches])
    edge_offsets = lengths_to_offsets(np.bincount(sources, minlength=n_suffixes))
    pieces = np.empty(len(sources), np.int32)
    targets = np.empty(len(sources), np.int64)
    next_slot = edge_offsets.copy()
    for source, piece, target in reversed(matches):
        slots = next_slot.take(source)
        pieces[slots], targets[slots], next_slot[source] = piece, target, slots + 1
    return edge_offsets, pieces, targets


def _compute_sampling_thresholds(
    log_prob: np.ndarray, first_edges: np.ndarray, is_last: np.ndarray
) -> np.ndarray:
    """Compute each node's integer CDF separately, so rounding doesn't depend on the other texts."""
    cumulative = np.exp(log_prob)
    edges = first_edges
    while len(edges := edges[~is_last[edges]] + 1):
        cumulative[edges] += cumulative[edges - 1]
    cumulative[is_last] = 1
    return (np.minimum(cumulative, 1) * (2**DRAW_BITS - 1)).astype(np.uint32)
