"""Small helpers for the text-preparation tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of (doc_id, text, extra column) from texts."""
    def build(texts: list[str | None], first: int = 0):
        rows = [(first + i, text, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    return build
