"""Sample distinct SentencePiece segmentations of texts, and decode them.

Texts get the standard leading space and no other normalization. Out-of-vocabulary characters use
byte fallback, so every segmentation decodes to exactly the original text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.numeric import DEFAULT_SEED
from bidloom.llm.arrays import (
    flatten_bytes,
    build_struct_lists,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    unflatten_bytes,
)
from bidloom.llm.columns import sanitize_text, with_arrow_columns
from bidloom.llm.gumbel_search import Sample, sample_distinct
from bidloom.llm.lattice import PieceTrie, build_lattice
from bidloom.llm.vocabularies import PieceModel

_SEGMENTATIONS_SCHEMA = (
    "segmentations"
    " array<struct<ids array<int>, log_prob double, log_inclusion double, round_trip boolean>>"
)


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = DEFAULT_SEED,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `segmentations`: `samples` segmentations of each full text, sampled without replacement.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    `alpha`. Each has `ids`, `log_prob` and `log_inclusion`; weighting by
    exp(log_prob - log_inclusion) gives unbiased estimates of expectations. `round_trip` is true if
    decoding the ids reproduced the text.

    Sampling depends only on the seed, the row's key and its text, so task retries and duplicate
    rows give the same result. A null key is treated like any other. If a text has too few
    segmentations, all are returned with inclusion probability 1. Null or empty text has a single
    segmentation with no ids.
    """
    if samples < 1 or not alpha >= 0:
        raise ValueError("samples must be positive, and alpha must not be negative")
    if len(model.byte_ids) != 256:
        raise ValueError("Lossless encoding needs a model with byte fallback")
    trie = PieceTrie(model)
    surfaces = _build_surface_table(model)

    def encode_batch(texts: pa.Array, row_seeds: pa.Array) -> list:
        seeds = row_seeds.to_numpy().view(np.uint64)
        samples_by_row = draw_samples(texts, seeds, model, trie, samples, alpha)
        row_indices = np.repeat(
            np.arange(len(texts)), [len(row) for row in samples_by_row]
        )
        ids, log_probs, log_inclusions = zip(
            *(sample for row in samples_by_row for sample in row)
        )
        offsets = lengths_to_offsets(
            np.array([len(id_list) for id_list in ids])
        ).astype(np.int32)
        id_lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
        round_trip = pc.equal(
            _decode_id_lists(id_lists, surfaces),
            texts.take(row_indices).cast(pa.binary()),
        )
        fields = {
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "round_trip": round_trip,
        }
        return [build_struct_lists(row_indices, len(texts), ids=id_lists, **fields)]

    row_seed = F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("string"))
    return with_arrow_columns(
        docs, encode_batch, _SEGMENTATIONS_SCHEMA, sanitize_text(text), row_seed
    )


def decode_pieces(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Decode each list of piece ids into a `decoded` text column.

    Control pieces produce no output. Null ids, out-of-vocabulary ids and invalid UTF-8 bytes
    become U+FFFD. A null or empty list decodes to an empty string.
    """
    surfaces = _build_surface_table(model)

    def decode_batch(id_lists: pa.Array) -> list:
        return [
            [
                raw.decode(errors="replace")
                for raw in _decode_id_lists(id_lists, surfaces).to_pylist()
            ]
        ]

    return with_arrow_columns(
        df, decode_batch, "decoded string", F.coalesce(F.col(ids), F.array())
    )


def draw_samples(
    texts: pa.Array,
    seeds: np.ndarray,
    model: PieceModel,
    trie: PieceTrie,
    samples: int,
    alpha: float,
) -> list[list[Sample]]:
    """Sample segmentations for a batch of texts, using one unsigned 64-bit seed per text."""
    data, offsets = flatten_bytes(texts)
    has_text = np.diff(offsets) > 0
    prefixed = np.insert(data, offsets[:-1][has_text], ord(" "))
    lattice = build_lattice(
        prefixed, offsets + lengths_to_offsets(has_text), model, trie, alpha
    )

    unit_counts = np.diff(lattice.text_units)
    unit_seeds = concat_ranges(splitmix64_mix(seeds).view(np.int64), unit_counts).view(
        np.uint64
    )
    walks = []
    for _ in range(samples):
        unit_seeds = splitmix64_mix(unit_seeds + np.uint64(1))
        walks.append(lattice.walk(unit_seeds))
    return [
        sample_distinct(lattice, i, walks, seed)
        for i, seed in enumerate(seeds.tolist())
    ]


def _build_surface_table(model: PieceModel) -> pa.Array:
    """Build a lookup table from piece id to bytes, with a final U+FFFD entry for invalid ids."""
    return pa.array(
        [*model.surfaces, "\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
    )


def _decode_id_lists(id_lists: pa.ListArray, surfaces: pa.Array) -> pa.Array:
    invalid_id = len(surfaces) - 1
    ids = id_lists.flatten().fill_null(invalid_id).to_numpy()
    data, piece_offsets = flatten_bytes(
        surfaces.take(np.where(ids < 0, invalid_id, ids.clip(0, invalid_id)))
    )
    list_offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    prefixed = unflatten_bytes(data, piece_offsets[list_offsets]).to_pylist()
    return pa.array([raw.removeprefix(b" ") for raw in prefixed], pa.binary())
