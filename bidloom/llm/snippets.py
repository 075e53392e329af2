"""Split texts into snippets so that identical byte windows always get the same anchor.

A window's anchor is the hash of its minimizer: the leftmost n-gram with the smallest hash, where n
is about half the window size (Roberts et al., 2004). A snippet is a run of consecutive windows that
share a minimizer.
"""

import numpy as np

from bidloom.llm.arrays import (
    eight_byte_grams,
    splitmix64_mix,
    concat_ranges,
    run_start_mask,
)

SNIPPET_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i2"), ("anchor", "<u8")])

# Sized so a block's positions fit in the low bits of its hashes and its arrays fit in CPU cache.
_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
MAX_WINDOW_BYTES = 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def minimizer_bytes(window: int) -> int:
    """Return the minimizer length in bytes, always a multiple of eight."""
    return max(window // 16, 1) * 8


def max_snippet_bytes(window: int) -> int:
    """Return the maximum snippet length in bytes."""
    return 2 * window - minimizer_bytes(window)


def split_into_snippets(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return snippets that cover each window exactly once. Windows never cross text boundaries."""
    is_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    is_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    blocks = [np.empty(0, SNIPPET_DTYPE)]
    for base in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        hashes = _hash_grams(
            data[base : base + _BLOCK_WINDOWS + window - 1], minimizer_bytes(window)
        )
        minimizers = _sliding_argmin(hashes, window - minimizer_bytes(window) + 1)
        is_valid = is_start[base : base + len(minimizers)]
        starts = np.flatnonzero(run_start_mask(minimizers, is_valid))
        fields = (
            starts + base,
            np.diff(starts, append=len(minimizers)),
            splitmix64_mix(hashes[minimizers[starts]]),
        )
        blocks.append(
            np.rec.fromarrays(
                [field[is_valid[starts]] for field in fields], SNIPPET_DTYPE
            )
        )
    return np.concatenate(blocks)


def explode_windows(data: np.ndarray, snippets: np.ndarray, window: int) -> np.ndarray:
    """Explode snippets into one snippet per window, anchored by a hash of the entire window."""
    starts = concat_ranges(snippets["start"], snippets["windows"])
    exploded = np.rec.fromarrays(
        [starts, np.ones_like(starts), np.zeros_like(starts)], SNIPPET_DTYPE
    )
    for word in (
        snippet_bytes(data, exploded, window, -(-window // 8) * 8).view("<u8").T
    ):
        exploded["anchor"] = splitmix64_mix(exploded["anchor"] + word)
    return exploded


def snippet_bytes(
    data: np.ndarray, snippets: np.ndarray, window: int, width: int
) -> np.ndarray:
    """Return snippets as zero-padded rows. `data` must extend `width` bytes from every start."""
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[snippets["start"]]
    rows *= (
        np.arange(width, dtype=np.int16) < (snippets["windows"] + (window - 1))[:, None]
    )
    return rows


def _hash_grams(data: np.ndarray, length: int) -> np.ndarray:
    words = eight_byte_grams(data)
    num_grams = len(data) - length + 1
    words ^= words >> 29
    hashes = np.zeros(num_grams, np.uint64)
    for offset in range(0, length, 8):
        hashes += words[offset : offset + num_grams]
        hashes *= _ODD_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)
