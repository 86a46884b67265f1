"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Build a documents table from (doc_id, text, source) rows."""

    def documents(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return documents
