"""Tests for request validation. All bodies are synthetic, and many are deliberately malformed."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidloom.operators.requests import (
    filter_valid_requests,
    check_requests,
    parse_bid_requests,
    tag_requests,
)
from tests.comparing import physical_plan


def make_deeply_nested_body(value):
    return (
        '{"email": "a", "query": "b", "n": '
        + '[{"n": ' * 20_000
        + value
        + "}]" * 20_000
        + "}"
    )


EXPECTED_REJECTION_REASONS = {
    make_deeply_nested_body("1.5"): None,
    make_deeply_nested_body("1٢"): "not_json",
    make_deeply_nested_body("NaN"): "not_json",
    None: "not_json",
    "": "not_json",
    '{"email": "a"': "not_json",
    "{'email': 'a', 'query': 'b'}": "not_json",
    '{"email": "a", "query": "b",}': "not_json",
    '{"email": "a", "query": "b"} x': "not_json",
    '{"email": "a", "query": "b", "n": NaN}': "not_json",
    '{"email": "a", "query": "b", "n": 01}': "not_json",
    '{"email": "a", "query": "line\nbreak"}': "not_json",
    "[" * 200_000: "not_json",
    "null": "not_object",
    '[{"email": "a", "query": "b"}]': "not_object",
    '{"query": "b"}': "bad_email",
    '{"Email": "a", "query": "b"}': "bad_email",
    '{"email": "a", "email": {"x": 1, "x": 2}, "query": "b"}': "bad_email",
    '{"email": "a"}': "bad_query",
    '{"email": "a", "query": 1e999}': "bad_query",
    '{"email": "a", "query": true}': "bad_query",
    '{"email": "", "query": ""}': None,
    ' {"\\u0065mail": "a", "query": 1, "query": "b"}\n': None,
    '{"email": "a", "query": "\\ud800"}': None,
    '{"email": "a", "query": "b", "n": ' + "9" * 5000 + "}": None,
}


def test_reports_first_applicable_rejection_reason(frame):
    parsed = parse_bid_requests(
        frame("body string", zip(EXPECTED_REJECTION_REASONS))
    ).collect()
    assert {row.body: row.error for row in parsed} == EXPECTED_REJECTION_REASONS
    assert all(
        (row.email is None) == (row.query is None) == bool(row.error) for row in parsed
    )


def test_unpaired_surrogate_becomes_replacement_character_not_question_mark(frame):
    body = '{"email": "a\\ud800", "query": "\\ude00\\ud83d\\ude00?"}'
    row = parse_bid_requests(frame("body string", [(body,)])).first()
    assert (row.email, row.query) == ("a\ufffd", "\ufffd😀?")


def test_invalid_utf8_does_not_fail_job(spark):
    bodies_df = spark.range(1).select(
        F.unhex(F.lit("7bff7d")).cast("string").alias("body")
    )
    assert parse_bid_requests(bodies_df).select("error").first().error == "not_json"


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.text(), st.text(), st.booleans()), min_size=40, max_size=40)
)
def test_arbitrary_strings_round_trip(frame, requests):
    bodies = [
        json.dumps({"email": e, "query": q}, ensure_ascii=escape)
        for e, q, escape in requests
    ]
    parsed = parse_bid_requests(frame("body string", zip(bodies))).collect()
    assert [(row.email, row.query) for row in parsed] == [
        request[:2] for request in requests
    ]


def test_filtering_parsed_bodies_does_not_parse_them_twice(frame):
    tagged_df = tag_requests(
        filter_valid_requests(parse_bid_requests(frame("body string", [("{}",)])))
    )
    assert physical_plan(tagged_df).count("ArrowEvalPython") == 1


def test_check_requests_rejects_nulls_but_allows_empty_strings(frame):
    requests_df = frame(
        "email string, query string", [(None, None), ("a", None), ("", "")]
    )
    errors = [row.error for row in check_requests(requests_df).collect()]
    assert errors == ["bad_email", "bad_query", None]
