"""Bid request validation. Rejected rows are not dropped; their reason is recorded in `error`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.intent import (
    GENERAL,
    KEYWORDS,
    classify_intent,
    contains_any,
    hash_identity,
)
from bidloom.functions.payloads import ERROR, REQUIRED_FIELDS, decode_body

ORIGINAL = "original"


def parse_bid_requests(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Add `email`, `query` and `error` parsed from the raw body. Supports batch and streaming."""
    # The generator blocks predicate pushdown, so downstream filters don't decode each body again.
    return payloads.select("*", F.inline(F.array(decode_body(F.col(body)))))


def check_requests(requests: DataFrame) -> DataFrame:
    """Add `error` to parsed requests, flagging null required fields. Empty strings are valid."""
    field_errors = (
        F.when(F.col(field).isNull(), f"bad_{field}") for field in REQUIRED_FIELDS
    )
    return requests.withColumn(ERROR, F.coalesce(*field_errors))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a non-null email and query."""
    return requests.filter(
        " AND ".join(f"{f} IS NOT NULL" for f in REQUIRED_FIELDS)
    ).drop(ERROR)


def filter_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the checked or parsed requests that have an error."""
    return requests.filter(F.col(ERROR).isNotNull())


def tag_requests(requests: DataFrame) -> DataFrame:
    """Replace `email` with a hashed `uid` and `query` with `intent`, so neither leaks downstream."""
    tags = {"uid": hash_identity("email"), "intent": classify_intent("query")}
    return requests.withColumns(tags).drop(*REQUIRED_FIELDS)


def tag_checked_requests(checked_df: DataFrame) -> DataFrame:
    """Tag checked or parsed requests. Only rejected rows keep their raw fields, in `original`."""
    original = F.when(F.col(ERROR).isNotNull(), F.struct(*checked_df.columns))
    return tag_requests(checked_df.withColumn(ORIGINAL, original)).drop("body", ERROR)


def find_keyword_matches(requests: DataFrame) -> DataFrame:
    """Return one row per request, distinct query `word` and `keyword` contained in that word.

    Words match `[a-z]+`. `category` describes the keyword and `intent` describes the request.
    """
    category_by_keyword = {
        kw: category for category, keywords in KEYWORDS.items() for kw in keywords
    }
    keyword_map = F.map_from_arrays(
        F.lit(list(category_by_keyword)), F.lit(list(category_by_keyword.values()))
    )
    words = F.array_distinct(F.split(F.lower("query"), "[^a-z]+"))
    return (
        requests.withColumn("intent", classify_intent("query"))
        .filter(F.col("intent") != GENERAL)
        .withColumn("word", F.explode(words))
        .drop("query")
        .filter(contains_any(F.col("word"), list(category_by_keyword)))
        .select("*", F.explode(keyword_map).alias("keyword", "category"))
        .filter(F.col("word").contains(F.col("keyword")))
    )
