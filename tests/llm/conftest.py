"""Small invented corpora for the text operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build


def prose(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    """``n`` invented words."""
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]
