"""Rows shared by the tests of this folder."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up documents with copies, odd rows and columns whose names clash with internal ones."""
    words = [f"w{i * i % 97}" for i in range(120)]
    long = " ".join(words)
    near = " ".join([*words[:60], "other", *words[61:]])
    rows = [
        (5, long, "a"),
        (3, near, "b"),
        (9, long.upper(), None),
        (1, "alone here", "a"),
        (2, "", "a"),
        (4, None, "b"),
        (None, "no id at all", "b"),
        (7, "x" * 30_000, "a"),
        (8, " \t\n", "c"),
        (10, "alone here", "c"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.selectExpr("*", "1 AS id", "2 AS node", "'n' AS n", "3 AS token", "4 AS row")
