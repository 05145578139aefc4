"""Small tables that the tests build."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Make (doc_id, text) rows, with an extra column whose names operators also use inside."""
    schema = "doc_id long, text string, start string, text_hash string, last string, component string"
    return lambda rows: spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], schema)
