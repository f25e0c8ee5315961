from __future__ import annotations

import re

from pyspark.sql import functions as F

from toolmerge.llm import quality


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))


def test_counts_match_brute_force(corpus, prose):
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "a a a a a a a", "x\n x\nx\n\n\nx", "é#ü *$ <b>\x0b| |",
             prose(1, 300, 3), prose(2, 900, 6), prose(3, 400), "a b c d e f " * 2 + "q r s t u " * 3]
    rows = quality.judge_documents(corpus(texts, {"n_words": F.lit("clash")})).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: slow_measures(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_text_unlike_its_language_is_rejected_and_the_rest_kept(corpus):
    import random

    rng = random.Random(3)
    common, rare = "the of and to in is".split(), [f"{a}{b}onde" for a in "bcdfghklm" for b in "aeiou"]
    usual = [" ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(150)) for _ in range(60)]
    odd = " ".join(f"{rng.randrange(10**6)}|{k}%%" for k in range(150))  # made-up junk
    docs = corpus(usual + [odd, "short but fine words in a row of ten or so"])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(62)) - {60}


def test_empty_table(corpus):
    assert quality.judge_documents(corpus([])).count() == 0
    assert quality.keep_good(corpus([])).count() == 0
