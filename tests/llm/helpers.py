"""Small tables for the tests of the text operators; all texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, note string"


def words(count: int, seed: int) -> list[str]:
    """Made-up words without a meaning."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "ke", "li", "mo", "nu", "ra", "si", "to"]) for _ in range(rng.randint(1, 4)))
            for _ in range(count)]


def documents(spark, texts, sources=None):
    """A table of the given texts with doc_id from 0 and a column of no concern."""
    rows = [(i, t, None, (sources or {}).get(i), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
