"""Small made-up document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, "
    "id string, row int, copy string, n int, hash string, kind int, spans string"
)


def documents(spark, texts, sources=None, langs=None):
    """Documents 1, 2, ... of the given texts, with extra columns named like the operators' own."""
    rows = [
        (k + 1, text, langs[k] if langs else "en", sources[k] if sources else "web",
         None, k, "x", None, "y", 7, "z")
        for k, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n_words: int, vocabulary: int = 3000) -> list[str]:
    """Invented words; the same seed gives the same text."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
