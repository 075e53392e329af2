"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from bidloom.llm.vocabularies import read_piece_model
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
)


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a multi-partition DataFrame from (doc_id, text) pairs."""
    return lambda rows: frame(DOCUMENT_SCHEMA, rows).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(corpus):
    """Return edge-case documents whose extra columns collide with the operators' internal names."""
    return corpus(EDGE_CASE_DOCUMENTS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


@pytest.fixture(scope="session")
def no_docs(corpus):
    """Return an empty documents DataFrame."""
    return corpus([])


@pytest.fixture(scope="session")
def piece_model():
    """Load the default SentencePiece model."""
    return read_piece_model()
