"""Small invented text tables shared by the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary() -> list[str]:
    """Made-up words."""
    rng = random.Random(5)
    return ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(4000)]


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts (or (text, language) pairs) to a documents table with ids from 0."""

    def make(rows: list) -> object:
        pairs = [r if isinstance(r, tuple) else (r, "en") for r in rows]
        return spark.createDataFrame([(i, t, lang, "made-up", len(t or "")) for i, (t, lang) in enumerate(pairs)], DOCS)

    return make
