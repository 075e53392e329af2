"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm import groups, jaccard_join
from bidloom.llm.groups import connected_components
from bidloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_classes,
)
from bidloom.llm.minhash import (
    JoinSettings,
    find_clique,
    iter_candidate_pairs,
    compute_signatures,
)
from bidloom.llm.queries import read_corpus_table, near_duplicate_classes
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, id_order, random_text


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(words) - 4, 1))
    return (
        {" ".join(words[start : start + 5]) for start in starts}
        if words
        else {text or ""}
    )


def brute_force_similar_pairs(docs):
    shingle_sets = [shingles(text) for _, text in docs]
    similarities = {}
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if 0.8 <= len(left) / len(right) <= 1.25 and not left.isdisjoint(right):
                similarities[j, i] = len(left & right) / len(left | right)
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def expected_clusters(docs):
    edges = brute_force_similar_pairs(docs)
    clusters = [{idx} for idx in range(len(docs))]
    for left, right in edges:
        for idx in (merged := clusters[left] | clusters[right]):
            clusters[idx] = merged
    degrees = Counter(idx for pair in edges for idx in pair)
    return Counter(
        (
            doc_id,
            min((docs[member][0] for member in clusters[idx]), key=id_order),
            degrees[idx],
        )
        for idx, (doc_id, _) in enumerate(docs)
    )


def make_near_duplicate_docs():
    """Build a test corpus of exact and near duplicates.

    Includes pairs above and below the similarity threshold, a long transitive chain,
    and documents that share a passage.
    """
    rng, texts = random.Random(0), []
    for seed, size in enumerate([2, 3, 5, 60]):
        for _ in range(size):
            words = random_text(seed, 120).split()
            for idx in rng.sample(range(120), rng.randint(0, 3)):
                words[idx] = random_text(rng.randrange(1000), 1)
            texts.append(" ".join(words))
    chain = random_text(10, 400).split()
    texts += [" ".join(chain[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        random_text(11, 70) + " " + random_text(100 + seed, 20) for seed in range(30)
    ]
    texts += [texts[0].upper(), *[texts[1]] * 40]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_nodes", [1024, 7])
def test_clusters_and_degrees_are_independent_of_block_size(
    corpus, monkeypatch, block_nodes
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", block_nodes)
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", block_nodes)
    docs = make_near_duplicate_docs()
    assert Counter(
        row[:3] for row in find_similarity_classes(corpus(docs)).collect()
    ) == expected_clusters(docs)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(corpus, monkeypatch):
    page = random_text(7, 100)
    near_duplicates = [f"{page} printed {day}" for day in range(400)]
    outliers = [
        f"{page} {random_text(num_words, num_words)}" for num_words in (15, 22, 23, 60)
    ]
    docs = list(enumerate([*outliers, *near_duplicates, *near_duplicates[:5]]))
    median_rows_per_node = []
    original_map_tiles = jaccard_join._map_tiles

    def map_tiles_spy(tiles_df, *args):
        median_rows_per_node.append(
            tiles_df.groupBy("node").count().selectExpr("median(count)").first()[0]
        )
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 4)
    monkeypatch.setattr(jaccard_join, "_map_tiles", map_tiles_spy)
    actual = Counter(row[:3] for row in find_similarity_classes(corpus(docs)).collect())
    assert actual == expected_clusters(docs)
    # Tiling all pairs would replicate each node 100 times per band.
    assert max(median_rows_per_node) <= JoinSettings().bands


def test_clique_members_are_pairwise_similar_for_any_reference_sample():
    texts = [text for _, text in make_near_duplicate_docs()]
    edges = brute_force_similar_pairs(list(enumerate(texts)))
    clique_sizes = []
    related_texts = [
        text for text in texts if shingles(text) & shingles(random_text(3, 120))
    ]
    for seed, population in enumerate([texts, related_texts] * 10):
        sample = random.Random(seed).sample(population, seed + 1)
        _, clique_indices = find_clique(sample + texts, len(sample), JoinSettings())
        assert (
            set(combinations([idx - len(sample) for idx in clique_indices], 2))
            <= edges.keys()
        )
        clique_sizes.append(len({(sample + texts)[idx] for idx in clique_indices}))
    assert max(clique_sizes) > 10


def test_pair_similarity_is_exact_including_at_threshold(corpus):
    docs = list(
        enumerate({text.lower(): None for _, text in make_near_duplicate_docs()})
    )
    actual = find_similar_pairs(corpus(docs)).collect()
    expected = brute_force_similar_pairs(docs)
    assert sorted(actual) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert 0.8 in expected.values()


def test_pruning_thresholds_match_posterior_tolerance():
    similarity = np.linspace(0, 1, 200_001)

    def posterior(matches, num_compared):
        density = similarity**matches * (1 - similarity) ** (num_compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    for num_compared, min_matches in JoinSettings().least_matches().items():
        assert (
            posterior(min_matches - 1, num_compared)
            < 1e-9
            <= posterior(min_matches, num_compared)
        )


def test_pruning_keeps_similar_pairs_and_drops_half_overlapping_pairs():
    texts = [
        random_text(1, 300),
        random_text(1, 280),
        random_text(1, 150) + " " + random_text(2, 150),
    ]
    _, _, signatures = compute_signatures(pa.array(texts), JoinSettings())
    candidates = iter_candidate_pairs(signatures, None, JoinSettings().least_matches())
    assert [(idx, list(neighbors)) for idx, neighbors in candidates] == [(0, [1])]


def test_connected_components_of_shuffled_chain_and_star(frame):
    chain = random.Random(1).sample(range(64), 64)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, n) for n in range(100, 200)
    ]
    roots = dict(connected_components(frame("node long, root long", edges)).collect())
    assert roots == dict.fromkeys(range(1, 64), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


def test_clusters_edge_case_rows(corpus):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (7, "..."),
        (8, "One!"),
        (9, "“one”"),
        (10, LONG_TEXT[:-999]),
    ]
    assert Counter(
        row[:3] for row in find_similarity_classes(corpus(docs)).collect()
    ) == expected_clusters(docs)


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    ids = sorted(row.doc_id for row in deduplicated_df.collect())
    assert ids == [-(2**63), 1, 3, 4, 5, 6, 6, 2**62, 2**62 + 1]


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    actual = Counter(
        row[:3] for row in near_duplicate_classes(spark, sample_dir).collect()
    )
    assert actual == expected_clusters(docs)
