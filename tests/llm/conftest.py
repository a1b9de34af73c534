"""Helpers for small tables that the tests build."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with a column that clashes with a result's name."""

    def build(rows):
        return spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, component string")

    return build
