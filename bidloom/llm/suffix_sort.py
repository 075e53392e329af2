"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are bucketed by their first q bytes, and each has a pointer to its bucket's position in
the suffix array. A bucket whose suffixes share a prefix of `offset` bytes is refined by sorting on
the pointers of the suffixes `offset` bytes later. Its sub-buckets are then refined at `offset` + q.
Pointers are updated immediately, so each refinement improves the sort keys of all later ones.
"""

from itertools import pairwise

import numpy as np

from bidloom.llm.arrays import eight_byte_grams, run_start_mask

_Q = 8
# Adjacent buckets are refined together, in batches of about this many suffixes.
_SUFFIXES_PER_STEP = 1 << 14


def build_suffix_array(grams: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array from a text's `eight_byte_grams`, sorted to at least `depth` bytes."""
    suffixes = np.argsort(grams)
    # Positions past the end of the text sort before every suffix.
    pointers = np.full(len(grams) + depth, -1, np.int64)

    def refine_buckets(positions: np.ndarray, offset: int) -> None:
        """Refine the buckets at these positions until no ties remain or `depth` is reached."""
        while len(positions) and offset < depth:
            members = suffixes.take(positions)
            keys = pointers.take(members) << 32 | pointers.take(members + offset) + 1
            order = np.argsort(keys)
            suffixes[positions] = members.take(order)
            positions = split_buckets(positions, keys.take(order))
            offset = offset + _Q

    def split_buckets(positions: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Update the bucket pointers, and return the positions of suffixes that are still tied."""
        is_bucket_start = run_start_mask(sorted_keys)
        pointers[suffixes.take(positions)] = np.maximum.accumulate(
            positions * is_bucket_start
        )
        return positions.compress(~(is_bucket_start & np.roll(is_bucket_start, -1)))

    tied_positions = split_buckets(np.arange(len(grams)), grams.take(suffixes))
    batch_starts = np.unique(pointers[suffixes[tied_positions[::_SUFFIXES_PER_STEP]]])
    for low, high in pairwise(
        [*np.searchsorted(tied_positions, batch_starts), len(tied_positions)]
    ):
        refine_buckets(tied_positions[low:high], _Q)
    return suffixes


def group_equal_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows of `length` bytes marked by `is_start`, grouping identical ones.

    Returns their start offsets in sorted order, and a mask of the first window in each group.
    """
    grams = eight_byte_grams(data)
    suffixes = build_suffix_array(grams, length)
    starts = suffixes.compress(is_start.take(suffixes))
    ties = np.arange(1, len(starts))
    for offset in [*range(0, length - _Q, _Q), length - _Q]:
        shifted = grams[offset:]
        ties = ties.compress(
            shifted.take(starts.take(ties)) == shifted.take(starts.take(ties - 1))
        )
    is_new_group = np.ones(len(starts), bool)
    is_new_group[ties] = False
    return starts, is_new_group
