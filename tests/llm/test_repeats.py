"""Test suffix sorting against Python's sort and substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm import mail, repeats, suffix_sort
from bidloom.llm.arrays import eight_byte_grams
from bidloom.llm.queries import read_corpus_table, repeated_passage_report
from bidloom.llm.repeats import remove_duplicate_substrings
from bidloom.llm.snippets import split_into_snippets
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, id_order, random_text

periodic_bytes = st.lists(
    st.sampled_from([b"a", b"\0", b"ab" * 9, b"\0" * 20, b"\xffcd" * 7]), min_size=1
)


def brute_force_remove_repeats(docs, length=50):
    """Return the ID, byte length, removed spans and retained bytes of each document."""
    first_id_by_window, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: id_order(doc[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                first_id_by_window.setdefault(data[start : start + length], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        retained = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append((doc_id, len(data), spans, retained))
    return results


def assert_matches_brute_force(result_df, docs, length=50):
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(docs, length))


@given(
    periodic_bytes.map(b"".join),
    st.sampled_from([8, 20, 50]),
    st.sampled_from([1, 5, 1000]),
)
@settings(max_examples=300, deadline=None)
def test_suffixes_are_sorted_to_requested_depth(data, depth, batch_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_SUFFIXES_PER_STEP", batch_size)
        suffix_array = suffix_sort.build_suffix_array(
            eight_byte_grams(np.frombuffer(data, np.uint8)), depth
        )
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


def test_snippets_cover_each_window_once_and_equal_windows_share_anchor():
    data = (random_text(1, 6000) * 2).encode()
    snippets = split_into_snippets(
        np.frombuffer(data, np.uint8), np.array([0, 30, 1000, len(data)]), 50
    )
    windows = [
        (offset, anchor)
        for start, count, anchor in snippets.tolist()
        for offset in range(start, start + count)
    ]
    assert [offset for offset, _ in windows] == [
        *range(30, 951),
        *range(1000, len(data) - 49),
    ]
    window_anchors = {
        (data[offset : offset + 50], anchor) for offset, anchor in windows
    }
    assert (
        len(window_anchors) == len(dict(window_anchors))
        and len(snippets) < len(data) / 10
    )


@pytest.mark.parametrize(
    ("length", "pack_bytes", "hot_snippets"),
    [(50, 2 << 20, 2000), (50, 2000, 3), (13, 900, 5), (8, 9000, 1)],
)
@pytest.mark.parametrize("relayed", [False, True])
def test_result_is_independent_of_batch_size_skew_threshold_and_shuffle_routing(
    corpus, monkeypatch, length, pack_bytes, hot_snippets, relayed
):
    monkeypatch.setattr(repeats, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(repeats, "HOT_SNIPPETS", hot_snippets)
    if relayed:
        monkeypatch.setattr(repeats, "CORPUS_BYTES_PER_BUCKET", 1000)
        monkeypatch.setattr(mail, "MAX_DIRECT_ADDRESSES", 1)
        monkeypatch.setattr(mail, "_RELAYED_BYTES_PER_STEP", 3000)
    rng = random.Random(length)
    passages = [random_text(seed, 25) for seed in range(8)] + ["a" * 150, "é\0" * 60]

    def sample_fragment():
        passage = rng.choice([*passages, random_text(rng.random(), 10)])
        return passage[rng.choice([0, rng.randrange(60)]) :][: rng.randrange(30, 200)]

    docs = [
        (rng.randrange(90), "".join(sample_fragment() for _ in range(rng.randrange(5))))
        for _ in range(120)
    ]
    docs += [(doc_id, docs[0][1]) for doc_id in range(40, 80)]
    assert_matches_brute_force(
        remove_duplicate_substrings(corpus(docs), length), docs, length
    )


def test_duplicate_substring_boundary_conditions(corpus):
    passage = "".join(map(chr, range(48, 48 + 60)))
    docs = [
        (1, passage * 2),
        (2, f"!{passage[:49]}!"),
        (3, f"#{passage[:50]}#"),
        (4, passage[:30]),
        (5, passage[30:]),
    ]
    removed = {
        row.doc_id: row.removed
        for row in remove_duplicate_substrings(corpus(docs).coalesce(1)).collect()
    }
    assert removed == {1: [], 2: [], 3: [(1, 51)], 4: [], 5: []}


def test_handles_edge_cases_and_empty_input(corpus, odd_docs, no_docs):
    extra_docs = [(7, LONG_TEXT[9999:]), (8, "z" * 300_000), (9, "z" * 200_000)]
    docs_df = odd_docs.unionByName(corpus(extra_docs), allowMissingColumns=True)
    assert_matches_brute_force(
        remove_duplicate_substrings(docs_df), EDGE_CASE_DOCUMENTS + extra_docs
    )
    assert_matches_brute_force(
        remove_duplicate_substrings(corpus([(1, None)])), [(1, None)]
    )
    assert remove_duplicate_substrings(no_docs).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    assert sorted(repeated_passage_report(spark, sample_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_remove_repeats(docs)
    ]
