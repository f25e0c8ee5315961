from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from toolmerge.llm import substrings


def slow_repeats(docs, length):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, w in words:
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, w in words:
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < i for j in range(length)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("most", [4 << 20, 300])
def test_removal_matches_brute_force(corpus, prose, monkeypatch, most):
    monkeypatch.setattr(substrings, "_GROUP_SUFFIXES", most)
    rng = random.Random(4)
    shared = [prose(s, 40) for s in range(5)]
    texts = [" ".join(rng.choice([prose(rng.random(), rng.randrange(30)), rng.choice(shared)]) for _ in range(rng.randrange(6))) for _ in range(60)]
    texts += [None, "", " ", shared[0], shared[0], "same " * 300, "same " * 20, "é b " * 14, "x" * 70 + " " + prose(1, 40), "x" * 70 + "\n" + prose(1, 40)]
    ids = rng.sample(range(1000), len(texts))
    docs = corpus(list(zip(ids, texts)), {"starts": F.lit(1), "n_words": F.lit("clash")}).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeats(docs).collect()}
    assert got == slow_repeats(list(zip(ids, texts)), 13)


def test_groups_respect_the_limit():
    counts = np.random.default_rng(1).zipf(1.3, 65536).clip(max=50_000)
    group, spread, n = substrings.plan_groups(counts, 10_000)
    sizes = np.zeros(n)
    for c, g, k in zip(counts, group, spread):
        sizes[g : g + k] += c / k
    assert sizes.max() <= 10_000 and n < 3 * counts.sum() / 10_000 + 2


def test_repeated_rows_missing_ids_and_empty_table(corpus, prose):
    text = prose(7, 30)
    rows = substrings.remove_repeats(corpus([(5, text), (5, text), (None, text), (9, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (5, 0), (5, 0), (9, 30)]
    assert substrings.remove_repeats(corpus([])).count() == 0
