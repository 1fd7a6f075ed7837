"""Fixtures for the sample corpus and the edge-case documents that every operator must handle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyfold.llm.columns import quoted
from tests.llm.support import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA, EDGE_CASE_ROWS
from tests.support import multiset


@pytest.fixture(scope="session")
def corpus() -> str:
    """Path to 1,000 documents with duplicates, low-quality text, PII and benchmark passages."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Path to a corpus with enough labelled documents to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def with_clashes():
    """Return a function that adds columns whose names may collide with an operator's own.

    Each column's value is its name.
    """
    return lambda df: df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def odd_docs(frame, with_clashes):
    return with_clashes(frame(DOCS_SCHEMA, *EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(DOCS_SCHEMA)


@pytest.fixture(scope="session")
def collect_intact(odd_docs):
    """Return a collect helper that asserts all rows and columns of ``odd_docs`` are preserved."""
    expected = multiset(*odd_docs.select(*map(quoted, odd_docs.columns)).collect())

    def collect(result_df):
        rows = result_df.collect()
        assert (
            multiset(*([row[name] for name in odd_docs.columns] for row in rows))
            == expected
        )
        return rows

    return collect
