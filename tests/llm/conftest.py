"""Small corpora built by the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A function giving repeatable invented prose of ``n`` words."""

    def write(n: int, seed: int = 0, start: str = "ka lo mi re tu sen vor dal pim gos") -> str:
        rng = random.Random(seed)
        syllables = start.split()
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n)]
        return " ".join(words)

    return write


@pytest.fixture(scope="session")
def documents(spark):
    """A function making a documents table from (doc_id, text) or longer rows."""

    def make(rows: list[tuple]):
        full = [(*row, *("en", "web", 0)[len(row) - 2 :]) for row in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return make
