"""Small documents with everything that can be odd about them."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, file string, position long, failed string"


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows and ids, nulls, empty, blank and very long texts, and columns named like the operators' own."""
    rows = [
        (1, "One two three. " * 20, "en", "x", 1, "a"),
        (1, "One two three. " * 20, "en", "x", 1, "a"),
        (2, "One  two\nthree. " * 20, "en", None, None, None),
        (None, "A text without an id", None, None, None, None),
        (4, None, "en", "y", 2, None),
        (5, "", None, "y", 2, None),
        (6, " \t\n", "fr", "y", 2, None),
        (7, "long words " + "x" * 100_000 + " é" * 20_000, "fr", "z", 3, None),
        (None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)
