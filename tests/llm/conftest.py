"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import pytest

# columns whose names the operators also use inside
SCHEMA = ("doc_id long, lang string, source string, text string, "
          "_kept int, _id int, _copies int, fingerprint int, size int, label int")


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    def make(rows):
        full = [(r[0], *(r[2:] or ("en", "web")), r[1], 1, 1, 1, 1, 1, 1) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, a very long one, other kinds of spaces, repeated rows, null keys."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 100_000), (5, "a b c d\x0be"), (6, "twice the same"),
            (6, "twice the same"), (7, "no language or source", None, None), (None, "no id"), (8, "é" * 50 + "\n\n😀 x")]
