"""Small document tables for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang=None):
    """A documents table of the given texts, with ids from 0."""
    rows = [(i, t, lang, "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Random made-up words, enough for passages to be distinct."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
