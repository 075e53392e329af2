"""Test bottom-k sketch estimates against exact shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from bidloom.llm.fingerprints import (
    compare_texts,
    sketch_from_hex,
    merge,
    merge_sketches_by_key,
    build_sketch,
    sketch_to_hex,
)
from tests.llm.corpora import assert_rows_preserved, random_text, uses_python_udf


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize(("length", "error"), [(3, 0), (60, 0), (5000, 0.2)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(
    frame, length, error
):
    words = random_text(1, length).split()
    other_texts = [
        " ".join(words[: length * quarters // 4]) + " " + random_text(2, length // 2)
        for quarters in range(5)
    ]
    pairs_df = frame(
        "text string, other string", [(" ".join(words), other) for other in other_texts]
    )
    for row in compare_texts(pairs_df, "text", ["other"]).collect():
        left = shingles(row.text)
        right = shingles(row.other)
        assert row.text_shingles == pytest.approx(len(left), rel=error)
        assert row.other_resemblance == pytest.approx(
            len(left & right) / len(left | right), abs=error / 2
        )
        assert row.other_containment == pytest.approx(
            len(left & right) / len(left), abs=error / 2
        )


def test_merged_chunk_sketches_equal_full_text_sketch(frame):
    words = random_text(3, 7000).split()
    chunks = [
        ("book", " ".join(words[start : start + 1004]))
        for start in range(0, 7000, 1000)
    ]
    df = frame(
        "work string, text string",
        [*chunks, *chunks, (None, " ".join(words)), ("blank", None)],
    )
    merged = dict(
        merge_sketches_by_key(
            df.withColumn("sketch", build_sketch("text")), ["work"]
        ).collect()
    )
    assert merged["book"] == merged[None] == sorted(set(merged[None]))
    assert (len(merged["book"]), merged["blank"]) == (128, [])

    halves_df = frame(
        "a string, b string", [(" ".join(words[:3004]), " ".join(words[3000:]))]
    )
    merged_col = merge(build_sketch("a"), build_sketch("b"))
    assert halves_df.select(
        merged_col, sketch_from_hex(sketch_to_hex(merged_col))
    ).first() == (merged["book"], merged["book"])


def test_ignores_case_and_punctuation_unless_text_has_no_words(frame):
    pairs = [
        ("Où va, le monde?", "OÙ  va\nle monde"),
        (None, ""),
        ("?!", "?!"),
        ("?!", "..."),
        ("", "a"),
    ]
    rows = compare_texts(frame("a string, b string", pairs), "a", ["b"]).collect()
    assert [row.b_resemblance for row in rows] == [1, 1, 1, 0, 0]
    assert [row.b_containment for row in rows] == [1, 1, 1, 0, 1]


def test_handles_edge_cases_and_empty_input_without_python_udf(odd_docs, no_docs):
    compared_df = compare_texts(
        odd_docs.withColumn("twin", F.col("text")), "text", ["twin"]
    )
    rows = compared_df.collect()
    assert_rows_preserved(rows)
    assert all(
        row.text_fingerprint == row.twin_fingerprint and row.twin_resemblance == 1
        for row in rows
    )
    assert {
        (row.text_fingerprint, row.text_shingles) for row in rows if not row.text
    } == {("", 0)}
    assert not uses_python_udf(compared_df)
    assert compare_texts(no_docs, "text", []).collect() == []
