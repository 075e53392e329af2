"""Tests comparing winnowing-based decontamination with a brute-force n-gram search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from bidloom.llm import decontamination
from bidloom.llm.decontamination import drop_contaminated, find_contamination
from bidloom.llm.queries import contamination_report, read_corpus_table
from tests.llm.corpora import (
    LONG_TEXT,
    assert_rows_preserved,
    random_text,
    uses_python_udf,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def make_brute_force_matcher(items):
    """Return a function that maps a text to its matched word positions and benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}

    def search(text):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        return sorted(hit_positions), sorted(matched_ids - {None})

    return search


def assert_matches_brute_force(rows, items):
    search = make_brute_force_matcher(items)
    for row in rows:
        positions = [pos for span in row.hit_spans for pos in range(*span)]
        assert (positions, row.item_ids) == search(row.text)
        assert row.n_hit == len(positions)
        assert all(a.end < b.start for a, b in zip(row.hit_spans, row.hit_spans[1:]))


@pytest.mark.parametrize("bounds", [(), ("BYTES",), ("BYTES", "KEYS")])
def test_each_join_strategy_finds_all_ngrams_with_hash_ties(
    corpus, frame, monkeypatch, bounds
):
    for bound in bounds:
        monkeypatch.setattr(decontamination, f"MAX_BROADCAST_{bound}", 0)
    rng = random.Random(len(bounds))

    def make_repetitive_text(num_words):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ",\n", "_"]) for _ in range(num_words)
        )

    items = [
        *enumerate(map(make_repetitive_text, [7, 8, 9, 10, 10, 11, 25])),
        (7, "É"),
        (8, "b c b"),
    ]
    docs = [
        (i, make_repetitive_text(i) + rng.choice(["", "É", "é", "c b"]))
        for i in range(150)
    ]
    rows = find_contamination(
        corpus(docs), frame(BENCHMARK_ITEM_SCHEMA, items)
    ).collect()
    assert len(rows) == len(docs)
    assert {item_id for row in rows for item_id in row.item_ids} == set(range(9))
    assert_matches_brute_force(rows, items)


def test_nine_word_overlap_is_below_threshold(corpus, frame):
    words = random_text(9, 30).split()
    docs = corpus(
        [(n, " ".join(["before", *words[5 : 5 + n], "after"])) for n in (9, 10)]
    )
    clean_docs = drop_contaminated(
        docs, frame(BENCHMARK_ITEM_SCHEMA, [(1, " ".join(words))])
    )
    assert [row.doc_id for row in clean_docs.collect()] == [9]


def test_handles_long_text_with_many_disjoint_hits(corpus, frame):
    num_hits = 100_000
    (row,) = find_contamination(
        corpus([(1, "a b " * num_hits)]), frame(BENCHMARK_ITEM_SCHEMA, [(1, "b")])
    ).collect()
    assert row.hit_spans == [(pos, pos + 1) for pos in range(1, 2 * num_hits, 2)]


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs, frame):
    items = [
        (1, None),
        (2, "..."),
        (3, random_text(2, 12)),
        (3, random_text(2, 12)),
        (None, "ONE"),
        (4, LONG_TEXT[-200:]),
    ]
    benchmark = frame(BENCHMARK_ITEM_SCHEMA, items)
    rows = find_contamination(odd_docs, benchmark).collect()
    assert_rows_preserved(rows)
    assert_matches_brute_force(rows, items)
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(
        r[:2] for r in rows if not r.n_hit
    )
    assert_rows_preserved(
        drop_contaminated(odd_docs, frame(BENCHMARK_ITEM_SCHEMA, [])).collect()
    )
    assert find_contamination(no_docs, benchmark).collect() == []


def test_report_matches_brute_force_without_python_udfs(spark, sample_dir):
    search = make_brute_force_matcher(
        read_corpus_table(spark, sample_dir, "benchmark").collect()
    )
    expected = set()
    for doc in read_corpus_table(spark, sample_dir).collect():
        hit_positions, item_ids = search(doc.text)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.add(
            (
                doc.doc_id,
                len(tokenize_words(doc.text)),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    report = contamination_report(spark, sample_dir)
    assert set(map(tuple, report.collect())) == expected
    assert any(row[-1] for row in expected) and not uses_python_udf(report)
