from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from toolmerge.llm import simhash


def slow_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprint_counts_bits_of_shingles(prose):
    for text in [prose(1, 50), prose(2, 3000), "One two", "A  b\tc\nd", "", None, " \n", "same same same same"]:
        assert simhash.fingerprint(text, 3) == slow_fingerprint(text)


def test_links_in_buckets_equal_brute_force():
    rng = random.Random(5)
    for radius in (0, 1, 2, 3):
        buckets = []
        for size in (2, 3, 64, 65, 200):
            centre = rng.getrandbits(64)
            buckets.append(sorted({centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1) for _ in range(size)}))
        values = np.array([v for b in buckets for v in b], dtype=np.uint64)
        bounds = np.cumsum([0] + [len(b) for b in buckets])
        got = simhash.link_buckets(values, bounds, radius)
        for a, b in zip(bounds, bounds[1:]):
            want = slow_components({i: int(values[i]) for i in range(a, b)}, radius)
            assert {i: int(got[i]) for i in range(a, b)} == want


def test_components_match_brute_force_over_planted_copies(corpus, prose):
    texts = [prose(s, 60) for s in range(30)]
    texts += [texts[0]] * 12 + [None, "", "  ", "zero words?"]
    texts += [prose(99, 2000) + f" tail{k}" for k in range(25)]  # near copies
    docs = corpus(texts, {"fingerprint": F.lit("clash"), "component_id": F.lit(-1)})
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    assert prints == {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == slow_components(prints, 2)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(slow_components(prints, 2).values())


def test_empty_table_and_missing_ids(corpus):
    assert simhash.near_duplicates(corpus([])).count() == 0
    rows = simhash.near_duplicates(corpus([(None, "a b c"), (4, "a b c"), (4, "a b c")])).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in rows) == [(False, 4), (False, 4), (True, 4)]
