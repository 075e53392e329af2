"""MinHash signatures of word shingles, Bayesian candidate pruning, and exact Jaccard similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from bidloom.llm.arrays import splitmix64_mix, lengths_to_offsets, concat_ranges
from bidloom.llm.words import Words, split_words

VALUE_TYPE = np.dtype("<u2")
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, LSH banding and pruning parameters for the join.

    Two texts are candidates if all `band_size` MinHash values match in any of the `bands`. Their
    signatures are compared `step` values at a time, and the pair is pruned once its probability of
    reaching `threshold` falls below `tolerance`. With the defaults, the false negative rate is under
    one in five million for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.tolerance < 1:
            raise ValueError("The threshold and the tolerance must lie between 0 and 1")

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_size

    def least_matches(self) -> dict[int, int]:
        """Map each number of values compared to the minimum matches needed to survive pruning.

        With a uniform prior, m matches among n values give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above t is the probability of at most m successes in n + 1 trials at rate t.
        """
        t, min_matches = self.threshold, {}
        for n in [*range(self.step, self.values, self.step), self.values]:
            binomial_pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(binomial_pmf)
            )
        return min_matches


def _hash_shingles(
    texts: pa.Array, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes in text order, and each text's offsets into it."""
    words = split_words(texts)
    word_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    columns, offsets = _shingle_columns(words, word_hashes, settings.shingle_words)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = splitmix64_mix(hashes + column)
    for wordless_index in np.flatnonzero(np.diff(words.offsets) == 0):
        hashes[offsets[wordless_index]] = xxhash.xxh3_64_intdigest(
            texts[wordless_index].as_py().encode()
        )
    return hashes, offsets


def compute_signatures(texts: pa.Array, settings: JoinSettings) -> list:
    """Compute each text's word-sequence digest, shingle count and MinHash signature."""
    hashes, offsets = _hash_shingles(texts, settings)
    # The hashes are already random, so multiplying by an odd number is a sufficient permutation.
    hashes32 = (hashes >> 32).astype(np.uint32)
    multipliers = (
        splitmix64_mix(np.arange(1, settings.values + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = [
        np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
        for multiplier in multipliers
    ]
    signatures = np.stack(min_hashes, axis=1).astype(VALUE_TYPE)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
    ]
    return [
        digests,
        np.diff(offsets),
        [signature.tobytes() for signature in signatures],
    ]


def find_clique(
    texts: list[str], sample_size: int, settings: JoinSettings
) -> tuple[int, list[int]]:
    """Return a clique id and the indices of its members, excluding the first `sample_size` texts.

    Those first texts define the consensus: the shingles present in a majority of them. Its hash is
    the clique id. Jaccard distance is a metric, so by the triangle inequality any two texts within
    half the allowed distance of the consensus are linked.
    """
    hashes, offsets = _hash_shingles(pa.array(texts, pa.large_string()), settings)
    shingle_sets = [np.unique(hashes[start:end]) for start, end in pairwise(offsets)]
    sample_shingles, doc_counts = np.unique(
        np.concatenate(shingle_sets[:sample_size]), return_counts=True
    )
    consensus = sample_shingles[2 * doc_counts > sample_size]
    min_similarity = (1 + settings.threshold) / 2 + _ROUNDING_MARGIN

    def is_near_consensus(shingles: np.ndarray) -> bool:
        overlap = len(np.intersect1d(shingles, consensus, assume_unique=True))
        return overlap >= min_similarity * (len(shingles) + len(consensus) - overlap)

    clique_id = int.from_bytes(xxhash.xxh3_64_digest(consensus), "big", signed=True)
    return clique_id, [
        i
        for i in range(sample_size, len(shingle_sets))
        if is_near_consensus(shingle_sets[i])
    ]


def iter_candidate_pairs(
    signatures: list[bytes],
    left_size: int | None,
    min_matches: dict[int, int],
    clique_ids: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (text index, indices of later texts that survive pruning), skipping texts with none.

    If `left_size` is given, the first `left_size` texts are compared with the rest; otherwise all
    pairs are compared. Pairs with equal `clique_ids` are known to be linked and are skipped.
    """
    values = np.frombuffer(b"".join(signatures), VALUE_TYPE).reshape(
        len(signatures), -1
    )
    for i in range(len(values) - 1 if left_size is None else left_size):
        candidates = np.arange(i + 1 if left_size is None else left_size, len(values))
        if clique_ids is not None:
            candidates = candidates[clique_ids[candidates] != clique_ids[i]]
        match_counts = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_count in min_matches.items():
            match_counts += (values[candidates, start:end] == values[i, start:end]).sum(
                axis=1
            )
            keep_mask = match_counts >= min_count
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
            start = end
            if not len(candidates):
                break
        else:
            yield i, candidates


class ShingleSets:
    """Shingle sets for a batch of texts, dictionary-encoded by their exact words instead of hashed."""

    def __init__(self, texts: list[str], shingle_words: int):
        words = split_words(pa.array(texts, pa.large_string()))
        word_ids = words.vocabulary.dictionary_encode().indices.to_numpy() + np.int32(1)
        columns, offsets = _shingle_columns(words, word_ids, shingle_words)
        matrix = np.stack(columns, axis=1)
        shingle_type = pa.binary(matrix.itemsize * shingle_words)
        shingles = pa.Array.from_buffers(
            shingle_type, len(matrix), [None, pa.py_buffer(matrix)]
        )
        shingle_ids = shingles.dictionary_encode().indices.to_numpy().copy()
        wordless_indices = np.flatnonzero(np.diff(words.offsets) == 0)
        shingle_ids[offsets[wordless_indices]] = len(shingle_ids) + wordless_indices
        self._sets = [
            np.unique(shingle_ids[start:end]) for start, end in pairwise(offsets)
        ]
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._marked = np.zeros(len(shingle_ids) + len(texts), bool)

    def jaccard(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of text `index` to each other text in `candidates`."""
        sizes = self._sizes[candidates]
        self._marked[self._sets[index]] = True
        is_shared = self._marked.take(
            np.concatenate([self._sets[candidate] for candidate in candidates])
        )
        self._marked[self._sets[index]] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return overlap / (self._sizes[index] + sizes - overlap)


def _shingle_columns(
    words: Words, word_codes: np.ndarray, shingle_words: int
) -> tuple[list, np.ndarray]:
    """Return one array of word codes per shingle position, and each text's offsets into them.

    Texts shorter than one shingle are zero-padded.
    """
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded = np.zeros(padded_offsets[-1], word_codes.dtype)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_codes.take(words.ids)
    shingle_counts = np.diff(padded_offsets) - shingle_words + 1
    starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    return [
        padded[position:].take(starts) for position in range(shingle_words)
    ], lengths_to_offsets(shingle_counts)
