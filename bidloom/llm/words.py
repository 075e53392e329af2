"""Vectorized tokenization of text batches into lowercase words, with no per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    unflatten_bytes,
)

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# UTF-8 prefixes of the Latin-1, general and CJK punctuation blocks, mapped to bytes per character.
_PUNCTUATION_BLOCKS = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in reading order.

    Word i is `vocabulary[ids[i]]` and starts at byte `starts[i]` of the concatenated texts. Text t
    contains the words from `offsets[t]` to `offsets[t + 1]`. Each case variant of a word has its
    own vocabulary entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words on whitespace and punctuation."""
    data, text_offsets = flatten_bytes(texts)
    word_mask = _word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1

    encoded = unflatten_bytes(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    offsets = np.searchsorted(starts, text_offsets)
    return Words(vocabulary, encoded.indices.to_numpy(), starts, offsets)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    word_mask = _IS_WORD_BYTE[data]
    for prefix, width in _PUNCTUATION_BLOCKS.items():
        starts = np.flatnonzero(data == prefix[0])
        starts = starts[data[starts + len(prefix) - 1] == prefix[-1]]
        word_mask[concat_ranges(starts, np.full(len(starts), width))] = False
    return word_mask
