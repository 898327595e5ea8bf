"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, word string, hits string"
SYLLABLES = ["ka", "lo", "mi", "ren", "sut", "va", "é", "ßo"]
ODD_TEXTS = [None, "", " \t\n ", "!!! 12 %", "one", "x" * 50_000, "long " * 20_000]


def sentence(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words))


def frame(spark, texts, langs=None, sources=None):
    """Documents with ids 0, 1, ..., and with columns whose names the operators use for themselves."""
    rows = [(i, t, langs[i] if langs else "xx", sources[i] if sources else "web", len(t or ""), "r", "w", "h")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
