"""Test toxicity scoring on held-out documents. The toxic terms are made-up nonsense words."""

import random

import pytest
from pyspark.sql import functions as F

from bidloom.llm.queries import read_corpus_table, is_held_out, toxicity_report
from bidloom.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import assert_rows_preserved, random_text

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("grobnak", "Grobnaks", "grobnakish", "fézzwit", "FÉZZWIT")


def make_document(doc_id):
    """Return a synthetic text and its toxic sentence, or None. Every fifth document is toxic."""
    rng = random.Random(doc_id)
    sentences = [
        random_text(rng.random(), 8) + rng.choice([". ", "?\n", "。"]) for _ in range(8)
    ]
    if doc_id % 5:
        return "".join(sentences), None
    toxic_idx = rng.randrange(8)
    sentences[toxic_idx] = (
        f"{random_text(doc_id, 2)} {rng.choice(TOXIC_WORDS)}, {sentences[toxic_idx]}"
    )
    return "".join(sentences), sentences[toxic_idx]


@pytest.fixture(scope="module")
def docs(corpus):
    return corpus([(doc_id, make_document(doc_id)[0]) for doc_id in range(400)])


@pytest.fixture(scope="module")
def labels(frame):
    return frame(
        LABEL_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_toxicity(docs, labels)


def test_locates_held_out_toxic_sentences_from_document_labels(docs, model):
    for row in score_toxicity(docs.filter("doc_id >= 300"), model).collect():
        _, toxic_sentence = make_document(row.doc_id)
        detected = [
            row.text[sentence.start : sentence.end] for sentence in row.toxic_sentences
        ]
        assert detected == ([toxic_sentence] if toxic_sentence else [])
        assert (row.toxicity >= 0.7) == bool(toxic_sentence)


def test_sentence_scores_combine_by_noisy_or_and_stems_generalize(corpus, model):
    scored_df = score_toxicity(
        corpus([(0, ""), (1, "Grob. Fine. So grobn!"), (2, "grobnakery")]), model, 0
    )
    empty, mild, unseen = scored_df.orderBy("doc_id").collect()
    first_score, second_score = (sentence.score for sentence in mild.toxic_sentences)
    assert 1 - mild.toxicity == pytest.approx(
        (1 - empty.toxicity) * (1 - first_score) * (1 - second_score)
    )
    assert unseen.toxicity >= 0.7


def test_distinguishes_toxic_from_benign_cooccurring_terms(corpus, labels):
    def make_text(doc_id):
        toxic_suffix = " Zug!" * (doc_id % 30 == 0)
        benign_suffix = " Yorp!" * (doc_id % 5 == 0 or doc_id % 10 == 1)
        return make_document(doc_id)[0] + toxic_suffix + benign_suffix

    model = train_toxicity(
        corpus([(doc_id, make_text(doc_id)) for doc_id in range(300)]), labels
    )
    filtered_df = drop_toxic(corpus([(1, "So zug."), (2, "So yorp.")]), model)
    assert [row.text for row in filtered_df.collect()] == ["So yorp."]


def test_toxic_near_duplicates_do_not_cause_false_positives(
    docs, labels, corpus, frame
):
    near_duplicates = [
        (doc_id, f"{make_document(0)[0]} A rare quill. Copy {doc_id}.")
        for doc_id in range(1000, 1012)
    ]
    all_labels_df = labels.union(
        frame(LABEL_SCHEMA, [(doc_id, 1) for doc_id, _ in near_duplicates])
    )
    model = train_toxicity(docs.union(corpus(near_duplicates)), all_labels_df)
    assert drop_toxic(corpus([(1, "A rare quill.")]), model).count() == 1


@pytest.mark.parametrize("edits", [1, 30])
def test_detects_toxic_terms_when_a_third_of_examples_are_near_duplicates(
    docs, labels, corpus, frame, edits
):
    rng = random.Random(0)
    words = ["".join(rng.choices("bcdfhjkmpqwxy", k=10)) for _ in range(1500)]

    def make_near_duplicate():
        edit_indices = set(rng.sample(range(len(words)), edits))
        edited_words = (
            random_text(rng.random(), 1) if idx in edit_indices else w
            for idx, w in enumerate(words)
        )
        return " ".join(edited_words) + ". You grobnak!"

    near_duplicates = [(doc_id, make_near_duplicate()) for doc_id in range(1000, 1150)]
    all_labels_df = labels.union(
        frame(LABEL_SCHEMA, [(doc_id, 1) for doc_id, _ in near_duplicates])
    )
    model = train_toxicity(docs.union(corpus(near_duplicates)), all_labels_df)
    filtered_df = drop_toxic(
        docs.filter("doc_id >= 300").union(corpus([(401, " ".join(words))])), model
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(300, 402) if doc_id % 5
    }


def test_learns_discriminative_terms_from_near_duplicates_with_different_labels(
    corpus, labels
):
    pages_df = corpus(
        [
            (doc_id, f"{random_text(7, 1000)}. {make_document(doc_id)[0]}")
            for doc_id in range(400)
        ]
    )
    filtered_df = drop_toxic(
        pages_df.filter("doc_id >= 300"), train_toxicity(pages_df, labels)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(300, 400) if doc_id % 5
    }


def test_training_ignores_partitioning_duplicates_and_unknown_labels(
    docs, labels, frame, model
):
    noisy_labels_df = labels.union(labels).union(
        frame(LABEL_SCHEMA, [(None, 1), (301, None), (9999, 1), (0, 0)])
    )
    assert train_toxicity(docs.union(docs).repartition(7), noisy_labels_df) == model


def test_training_respects_max_examples(docs, labels):
    assert train_toxicity(docs, labels, TrainingSettings(max_examples=4)).weights == {}


def test_every_significant_term_gets_a_weight(corpus, labels):
    toxic_terms = [f"{chr(0x4E00 + idx)}x" for idx in range(2500)]

    def make_text(doc_id):
        sampled_terms = random.Random(doc_id).sample(
            toxic_terms, 0 if doc_id % 5 else 1250
        )
        return ". ".join([random_text(doc_id, 20), *sampled_terms])

    model = train_toxicity(
        corpus([(doc_id, make_text(doc_id)) for doc_id in range(300)]), labels
    )
    assert sum(f"{term}$" in model.weights for term in toxic_terms) == len(toxic_terms)


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)], [(5, 1)], [(1, 1), (6, 0)]])
def test_insufficient_labels_produce_no_term_weights(odd_docs, frame, known):
    model = train_toxicity(odd_docs, frame(LABEL_SCHEMA, known))
    (score,) = {row.toxicity for row in score_toxicity(odd_docs, model).collect()}
    assert model.weights == {} and 0 <= score < 0.7


def test_edge_case_rows_are_non_toxic_regardless_of_length(
    odd_docs, no_docs, labels, model
):
    rows = score_toxicity(odd_docs, model).collect()
    assert_rows_preserved(rows)
    assert all(0 <= row.toxicity < 0.5 and row.toxic_sentences == [] for row in rows)
    assert_rows_preserved(
        drop_toxic(odd_docs.withColumn("toxicity", F.lit(1.0)), model).collect()
    )
    assert score_toxicity(no_docs, train_toxicity(no_docs, labels)).collect() == []


def test_report_meets_precision_and_recall_targets_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_corpus_table(spark, sample_dir, "labels")
    report_df = toxicity_report(spark, sample_dir)
    held_out = report_df.filter("held_out").join(labels, "doc_id").collect()
    flagged_labels = [row.toxic for row in held_out if row.predicted]
    assert sum(flagged_labels) >= 0.85 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.65 * sum(row.toxic for row in held_out)

    flipped_label_col = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label_col).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_corpus_table(spark, sample_dir).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(toxicity_report(spark, str(tmp_path)).collect()) == sorted(
        report_df.collect()
    )
