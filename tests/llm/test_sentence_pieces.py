"""Test sampled segmentations against exhaustive enumeration and a SentencePiece round trip."""

import math
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bidloom.llm.lattice import PieceTrie
from bidloom.llm.queries import read_corpus_table, sampled_segmentations
from bidloom.llm.sentence_pieces import (
    decode_pieces,
    draw_samples,
    sample_segmentations,
)
from bidloom.llm.vocabularies import default_model_path
from tests.llm.corpora import assert_rows_preserved, random_text

NUM_SAMPLES = 20_000


@pytest.fixture(scope="module")
def draw(piece_model):
    trie = PieceTrie(piece_model)

    def sample(texts, num_samples, alpha):
        seeds = np.arange(len(texts), dtype=np.uint64)
        return draw_samples(
            pa.array(texts), seeds, piece_model, trie, num_samples, alpha
        )

    return sample


def segmentation_probabilities(model, text, alpha):
    """Return each segmentation's probability. Assumes every character is in the vocabulary."""
    piece_to_id = {model.surfaces[piece_id]: piece_id for piece_id in model.text_ids}

    def enumerate_paths(suffix):
        prefix_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[suffix[:end]], *tail)
                for end in prefix_ends
                for tail in enumerate_paths(suffix[end:])
            ]
            if suffix
            else [()]
        )

    paths = enumerate_paths(f" {text}".encode())
    weights = [math.exp(alpha * model.log_probs[list(path)].sum()) for path in paths]
    return {path: weight / sum(weights) for path, weight in zip(paths, weights)}


@pytest.mark.parametrize("text", ["thé  in", "123 in 4567the89", "a1in22 at"])
def test_exhaustive_sampling_returns_each_segmentation_once(piece_model, draw, text):
    expected = segmentation_probabilities(piece_model, text, 0.3)
    (samples,) = draw([text], len(expected) + 5, 0.3)
    assert len(samples) == len(expected)
    assert {tuple(s.ids): math.exp(s.log_prob) for s in samples} == pytest.approx(
        expected
    )
    assert {sample.log_inclusion for sample in samples} == {0}


def test_distribution_matches_sampling_without_replacement(piece_model, draw):
    probabilities = segmentation_probabilities(piece_model, "in a", 0.1)
    sample_pairs = draw(["in a"] * NUM_SAMPLES, 2, 0.1)
    observed = Counter(
        (tuple(first.ids), tuple(second.ids)) for first, second in sample_pairs
    )
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = 0 if first == second else NUM_SAMPLES * p * q / (1 - p)
            assert abs(observed[first, second] - expected) <= 4.5 * math.sqrt(expected)


def test_inclusion_probabilities_give_unbiased_weights(piece_model, draw):
    weights = Counter()
    for samples in draw(["the in"] * NUM_SAMPLES, 4, 0.1):
        for sample in samples:
            weights[tuple(sample.ids)] += (
                math.exp(sample.log_prob - sample.log_inclusion) / NUM_SAMPLES
            )
    assert weights == pytest.approx(
        segmentation_probabilities(piece_model, "the in", 0.1), abs=0.005
    )


@given(texts=st.lists(st.text(), min_size=1, max_size=4))
@settings(deadline=None)
def test_segmentation_is_lossless_and_independent_of_batch(piece_model, draw, texts):
    batch_samples = draw(texts, 3, 0.2)
    for text, samples in zip(texts, batch_samples):
        decoded = {
            b"".join(piece_model.surfaces[piece_id] for piece_id in s.ids)
            for s in samples
        }
        assert decoded == {(text and f" {text}").encode()}
        assert len({tuple(sample.ids) for sample in samples}) == len(samples)
    (unbatched_samples,) = draw(texts[:1], 3, 0.2)
    assert [(list(s.ids), *s[1:]) for s in unbatched_samples] == [
        (list(s.ids), *s[1:]) for s in batch_samples[0]
    ]


def test_segments_long_unambiguous_spans_in_linear_time(piece_model, draw):
    text = " in ".join(["1234567890" * 20_000] * 3)
    start_time = time.process_time()
    (samples,) = draw([text], 3, 0.5)
    assert time.process_time() - start_time < 10
    assert len({tuple(sample.ids) for sample in samples}) == 3
    decoded = {
        b"".join(piece_model.surfaces[piece_id] for piece_id in s.ids) for s in samples
    }
    assert decoded == {f" {text}".encode()}


def test_sampling_is_determined_by_seed_and_key(corpus, piece_model):
    def collect_segmentations(df, seed):
        rows = sample_segmentations(df, piece_model, seed=seed).collect()
        return {row.doc_id: str(row.segmentations) for row in rows}

    docs_df = corpus([(doc_id, random_text(0, 50)) for doc_id in range(6)])
    baseline = collect_segmentations(docs_df, 1)
    assert baseline == collect_segmentations(
        docs_df.coalesce(1).orderBy(F.desc("doc_id")), 1
    )
    assert len({*baseline.values(), *collect_segmentations(docs_df, 2).values()}) == 12


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, piece_model):
    encoded_df = sample_segmentations(odd_docs, piece_model)
    last_sample_df = encoded_df.withColumn(
        "ids", F.element_at("segmentations", -1)["ids"]
    )
    rows = decode_pieces(last_sample_df, piece_model).collect()
    assert_rows_preserved(rows)
    assert all(row.decoded == (row.text or "") for row in rows)
    assert all(sample.round_trip for row in rows for sample in row.segmentations)
    assert all(row.segmentations == [([], 0, 0, True)] for row in rows if not row.text)
    assert sample_segmentations(no_docs, piece_model).collect() == []


def test_decoding_handles_missing_control_and_invalid_ids(frame, piece_model):
    lead_byte_id = int(piece_model.byte_ids[0xE2])
    ids_df = frame(
        "ids array<int>",
        [(None,), ([],), ([1, 2],), ([-1, None, 10**6],), ([lead_byte_id],)],
    )
    decoded = [row.decoded for row in decode_pieces(ids_df, piece_model).collect()]
    assert decoded == ["", "", "", "�" * 3, "�"]


def test_report_round_trips_through_sentencepiece(spark, sample_dir):
    processor = SentencePieceProcessor(model_file=default_model_path())
    texts = dict(
        read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = sampled_segmentations(spark, sample_dir).collect()
    decoded = {
        row.doc_id: {processor.decode(s.ids) for s in row.segmentations} for row in rows
    }
    assert decoded == {doc_id: {text} for doc_id, text in texts.items()}
