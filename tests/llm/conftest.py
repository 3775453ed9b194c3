"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the texts of 1,000 generated documents, keyed by ``doc_id``."""
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    """Return the label rows for the labeled subset of sample documents, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in read_rows(sample_dir, "labels")}
