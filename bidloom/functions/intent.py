"""Column expressions for user id hashing, intent classification and profile score updates.

A profile consists of three score columns, one named after each category.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.numeric import ColumnLike, as_column

ELECTRONICS, AUTOMOTIVE, GENERAL = CATEGORIES = ("electronics", "automotive", "general")

# Substrings that signal an intent. Earlier categories take precedence.
KEYWORDS = {
    ELECTRONICS: ("phone", "laptop", "macbook"),
    AUTOMOTIVE: ("car", "tesla", "tires"),
}
# Initial score for new users, per-request increment for each intent, and maximum score.
INITIAL_SCORE = 0.005
SCORE_INCREMENTS = {ELECTRONICS: 0.2, AUTOMOTIVE: 0.2, GENERAL: 0.01}
SCORE_CAP = 1.0

_SCORE_RESOLUTION = 1e12


def hash_identity(email: ColumnLike) -> Column:
    """Return the user id: the SHA-256 hex digest of the email, without normalization."""
    return F.sha2(email, 256)


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether any keyword is a substring of the text."""
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def classify_intent(
    query: ColumnLike, rules: Mapping[str, Sequence[str]] = KEYWORDS
) -> Column:
    """Return the first category with a keyword in the query, else general; null if it is null."""
    text = F.lower(query)
    intent = F.when(text.isNull(), None)
    for category, keywords in rules.items():
        intent = intent.when(contains_any(text, keywords), category)
    return intent.otherwise(GENERAL)


def increment_score(
    category: str, request_count: ColumnLike, score: Column | None = None
) -> Column:
    """Return a category's score after `request_count` requests. A null `score` means a new user.

    Increments are positive, so capping once is equivalent to capping after every request. Updated
    scores are rounded to twelve decimals so they don't depend on how requests were batched.
    """
    score = (
        F.lit(INITIAL_SCORE)
        if score is None
        else F.coalesce(score, F.lit(INITIAL_SCORE))
    )
    request_count = as_column(request_count)
    updated = F.least(
        score + request_count * SCORE_INCREMENTS[category], F.lit(SCORE_CAP)
    )
    rounded = F.rint(updated * _SCORE_RESOLUTION) / _SCORE_RESOLUTION
    return F.when(request_count > 0, rounded).otherwise(score)


def dominant_category(scores: Sequence[ColumnLike] = CATEGORIES) -> Column:
    """Return the top category of a live profile, comparing scores rounded to three decimals.

    It takes twenty general requests to match one keyword request, so general wins ties below
    the cap. Other ties go to electronics, then automotive.
    """
    electronics, automotive, general = (
        F.floor(as_column(s) * 1000 + 0.5) for s in scores
    )
    max_other = F.greatest(electronics, automotive)
    general_wins = (general > max_other) | (
        (general == max_other) & (general < 1000 * SCORE_CAP)
    )
    return (
        F.when(general_wins, GENERAL)
        .when(electronics >= automotive, ELECTRONICS)
        .otherwise(AUTOMOTIVE)
    )


def argmax_category() -> Column:
    """Return a saved profile's top category by exact score; ties go to the earlier category."""
    max_score = F.greatest(*CATEGORIES)
    return F.coalesce(
        *(F.when(F.col(category) == max_score, category) for category in CATEGORIES)
    )
