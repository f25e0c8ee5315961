from __future__ import annotations

import random

from pyspark.sql import functions as F

from toolmerge.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compare_all(counts: dict[str, int]) -> dict:
    form = {}
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v.encode()), default=None)
        if best and counts[best] >= 10 * n:
            form[w] = best
        out[w] = [len(near)]
    for w in out:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], out[w][0], counts.get(form.get(w)))
    return out


def words_over(letters: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(3, 6))) for _ in range(n)})


def test_every_close_pair_is_found_once(spark):
    words = words_over("abé", 250, 1) + words_over("abcdefghijklmnop", 200, 2)
    words = sorted({*words, "z" * 3000, "z" * 3001, "a", "b"})
    vocabulary = spark.createDataFrame([(w, 2) for w in words], "word string, n int")
    for symbols in [1, 2, 8]:
        pairs = [frozenset((r.a.word, r.b.word)) for r in spelling.close_words(vocabulary, symbols).collect()]
        want = {frozenset((a, b)) for a in words for b in words if a < b and abs(len(a) - len(b)) < 2 and one_edit(a, b)}
        assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_forms_roots_and_counts(corpus):
    counts = {"spelling": 2500, "speling": 200, "spelng": 15, "Éclairs": 3, "eclairs": 3, "seventh": 2, "sevenths": 20, "sevenths'": 1, "lonely": 4, "once": 1}
    words = [w for w, n in counts.items() for _ in range(n)]
    random.Random(0).shuffle(words)
    texts = [" ".join(words[i : i + 300]).replace("spelling", "SPELLING", 5) for i in range(0, len(words), 300)]
    docs = corpus([*texts, None, "", "..."], {"word": F.lit("clash"), "n": F.lit(-1)})
    rows = spelling.group_variants(docs, least_length=6).collect()
    runs = {"sevenths" if w == "sevenths'" else w: 0 for w in counts}
    for w, n in counts.items():
        runs[w.rstrip("'")] += n
    kept = {w: n for w, n in runs.items() if n >= 2 and len(w) >= 6}
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == compare_all(kept)
    assert {r.word: r.root for r in rows}["spelng"] == "spelling"


def test_empty_table(corpus):
    assert spelling.group_variants(corpus([])).count() == 0
