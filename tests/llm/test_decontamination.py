from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from toolmerge.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_hits(texts, items, window):
    out = {}
    for i, text in enumerate(texts):
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            known = words_of(item)
            size = min(window, len(known))
            windows = {tuple(known[k : k + size]) for k in range(len(known) - size + 1)} if known else set()
            for k in range(len(words) - size + 1):
                if windows and tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(name)
        out[i] = (len(words), len(hit), sorted(str(n) for n in names if n is not None))
    return out


def made_up(seed):
    """Few distinct words, so that matches overlap in every way."""
    rng = random.Random(seed)
    write = lambda n, v: " ".join(rng.choice(["a", "B", "c-d", "é", "9", "zz"][:v]) for _ in range(n))
    items = [(k, write(rng.randrange(1, 25), rng.choice([2, 3, 6]))) for k in range(12)] + [(12, None), (13, ""), (None, write(14, 6)), (3, write(12, 6))]
    texts = [write(rng.randrange(60), rng.choice([2, 4, 6])) for _ in range(40)] + [f"x {t}! y" for _, t in items if t] + [None, "", "..."]
    return texts, items


def test_hits_match_brute_force(spark, corpus):
    for seed, most in ((1, 200_000), (2, 20)):
        texts, items = made_up(seed)
        table = spark.createDataFrame(items, "item_id bigint, text string")
        rows = D.find_passages(corpus(texts, {"passages": F.lit(1)}), table, 10, most)
        got = {r.doc_id: (r.n_words, r.hit, r.item_ids) for r in rows.withColumn("hit", D.words_hit(F.col("passages"))).collect()}
        assert got == slow_hits(texts, items, 10)


def test_passages_are_cut_and_covered_documents_go(spark, corpus, prose):
    item = prose(1, 30)
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    own = " ".join(f"own{k}é" for k in range(50))
    docs = corpus([f"{own} {item.upper()}. {own}", item, own, None, "", f"{own}\n{' '.join(item.split()[:9])}"])
    clean = D.decontaminate(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {0: f"{own} . {own}", 2: own, 3: None, 4: "", 5: f"{own}\n{' '.join(item.split()[:9])}"}
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert D.decontaminate(docs, nothing).count() == 6 and D.decontaminate(corpus([]), items).count() == 0


def test_columns_with_the_names_of_findings_stay(spark, corpus, prose):
    item = prose(5, 12)
    docs = corpus([prose(1, 40), prose(2, 60) + " " + item + " end"], {"n_words": F.lit("mine"), "item_ids": F.lit(3)})
    items = spark.createDataFrame([("i1", item)], "item_id string, text string")
    rows = D.decontaminate(docs, items).orderBy("doc_id").collect()
    assert [(r.n_words, r.item_ids) for r in rows] == [("mine", 3)] * 2 and item not in rows[1].text
