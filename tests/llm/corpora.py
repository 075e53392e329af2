"""Synthetic test documents and shared assertions for the annotation operators."""

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string"
CONFLICTING_COLUMN_NAMES = (
    *(
        "computed",
        "document",
        "hits",
        "words",
        "key",
        "rank",
        "range",
        "row",
        "place",
        "stays",
    ),
    *("count", "start", "stratum", "sketch_0", "Toxicity_", "id", "toxic", "with.dot"),
)
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "né",
    "su",
    "tra",
    "ven",
    "zü",
    "po",
    "ri",
    "sha",
    "bel",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a reproducible text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = random_text(1, 60_000)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?!"),
    (5, "one"),
    (6, random_text(2, 40)),
    (6, random_text(2, 40)),
    (6, random_text(3, 40)),
    (None, random_text(2, 40)),
    (None, random_text(4, 40)),
    (None, None),
    (-(2**63), "a\0b ▁ 漢字。😀 İ ß " + random_text(4, 40)),
    (2**62 + 1, LONG_TEXT),
    (2**62, "ab" * 1500),
]


def assert_rows_preserved(rows) -> None:
    """Assert that annotation preserved every edge-case document and its extra columns."""
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def uses_python_udf(df) -> bool:
    """Return whether the DataFrame's physical plan contains a Python UDF."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders document IDs with nulls last."""
    return doc_id is None, doc_id or 0
