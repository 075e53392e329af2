"""Test PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm.pii import find_pii, redact_pii, find_pii_spans
from bidloom.llm.queries import read_corpus_table, personal_data_report
from bidloom.llm.transducers import normalize, spelled_digits, standard_cascade
from tests.llm.corpora import assert_rows_preserved

FRAGMENTS = [
    *"a @ . - + ( ) 0 1 25 256 x.y 4111 555 1.2.3 é _ % ​ ４ о one nine plus double".split(),
    *(
        " ",
        " at ",
        " dot ",
        "[at]",
        "(dot)",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
    ),
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def brute_force_pii_spans(text):
    """Find PII spans with unoptimized reference patterns and validators."""

    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(digits):
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(texts)
@settings(max_examples=1000, deadline=None)
def test_plain_spans_match_brute_force_and_all_spans_are_in_bounds(text):
    spans = find_pii_spans(text, standard_cascade())
    assert [span[:3] for span in spans if not span.disguised] == brute_force_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@given(texts)
@settings(deadline=None)
def test_normalized_characters_map_to_source_offsets_in_order(text):
    normalized = normalize(text, standard_cascade())
    source_spans = [
        normalized.source_span(idx, idx + 1) for idx in range(len(normalized.text))
    ]
    assert source_spans == sorted(source_spans)
    assert all(
        text[start:end] == "é"
        for (start, end), char in zip(source_spans, normalized.text)
        if char == "é"
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ann [at] example [dot] org"),
        ("email", "ann dot lee at mail dot example dot com"),
        ("email", "ANN(AT)EXAMPLE(DOT)ORG"),
        ("email", "ann%40example.org"),
        ("email", "аnn＠exаmple。org"),
        ("email", "ann@​exam­ple [dоt] org"),
        ("ip", "one nine two dot zero dot two dot ４４"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "four triple one 1111 one-one-one-one double one 11"),
        ("card", "𝟒𝟏𝟏𝟏 ١١١١ 1111–1111"),
        ("phone", "plus one (two zero two) 555 zero, one, four, Three"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, disguise):
    text = f"😀 seven​ [dot] écrit: {disguise}; fin"
    spans = find_pii_spans(text, standard_cascade())
    assert [(s.kind, text[s.start : s.end], s.disguised) for s in spans] == [
        (kind, disguise, True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "meet at example.com",
        "3 @ 4.50",
        "someone phoned at nine",
        "Москва. Россия",
        "1.2.3.256",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_pii_spans(text, standard_cascade()) == []


def test_detects_digits_spelled_in_another_language():
    german_digits = spelled_digits(
        "null eins zwei drei vier fünf sechs sieben acht neun".split()
    )
    (span,) = find_pii_spans("+vier neun 30 FÜNF fünf 1234", [german_digits])
    assert span == ("phone", 0, 28, True)


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "a@", "1.", "+1", " at a", "one "):
        find_pii_spans(fragment * 100_000, standard_cascade())
    assert time.process_time() - start_time < 20


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(corpus):
    docs_df = corpus(
        [(1, "to jоhn@example.com or 192.0.2.1."), (2, None), (3, ""), (4, "é")]
    )
    assert dict(redact_pii(docs_df).collect()) == {
        1: "to [EMAIL] or [IP].",
        2: None,
        3: "",
        4: "é",
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = find_pii(odd_docs.withColumn("pii", odd_docs["key"])).collect()
    assert_rows_preserved(rows)
    assert all(row.pii == [] for row in rows)
    assert_rows_preserved(redact_pii(odd_docs).collect())
    assert find_pii(no_docs).collect() == redact_pii(no_docs).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    report = {
        row.doc_id: row for row in personal_data_report(spark, sample_dir).collect()
    }
    for doc in read_corpus_table(spark, sample_dir).collect():
        spans, row = brute_force_pii_spans(doc.text), report[doc.doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        assert row.n_disguised or row.spans == serialized_spans
    assert any(row.spans for row in report.values())
