"""Small made-up corpora for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def corpus(spark):
    """Turn a list of texts (or (id, text) pairs) into a documents table."""

    def build(texts, extra: dict | None = None):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", "made-up", len(t or "")) for i, t in pairs]
        df = spark.createDataFrame(rows, DOCUMENT)
        for name, value in (extra or {}).items():
            df = df.withColumn(name, value)
        return df

    return build


@pytest.fixture
def prose():
    """Random sentences over a small made-up vocabulary."""

    def write(seed: int, words: int, vocabulary: int = 400) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))

    return write
