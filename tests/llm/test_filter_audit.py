from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from toolmerge.llm import filter_audit, queries

LABELS = "doc_id bigint, quality int, toxic int"


def failed_filters(doc, first: dict) -> set[str]:
    text = doc.text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc.doc_id is not None and first[text] < doc.doc_id,
    }
    return {name for name, bad in checks.items() if bad}


def apply_all_orders(docs, labels) -> dict:
    """Apply the filters one after the other, for every part and order."""
    first: dict = {}
    for d in docs:
        if d.doc_id is not None:
            first[d.text or ""] = min(first.get(d.text or "", d.doc_id), d.doc_id)
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    parts: dict = {}
    for d in docs:
        parts.setdefault(d.lang or "", []).append((d.doc_id, failed_filters(d, first)))
    out = {}
    for part, members in parts.items():
        total: Counter = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, start=1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                total[name] += len(gone)
                failing = sum(name in m[1] for m in members)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(m[1] == {name} for m in members),
                    sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone), name,
                ]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    return {k: tuple(v) for k, v in out.items()}


def as_dict(df) -> dict:
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


def test_equals_applying_the_filters(spark):
    for name in ["sf0.001", "odd"]:
        root = data_dir(name)
        docs = spark.read.parquet(f"{root}/documents.parquet").collect()
        labels = spark.read.parquet(f"{root}/labels.parquet").collect()
        found = queries.filter_interactions(spark, root)
        assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                 "good_lost", "toxic_lost", "shapley"]
        assert as_dict(found) == apply_all_orders(docs, labels)


def test_repeated_rows_ids_and_missing_values(spark, corpus, prose):
    long = prose(1, 150, 5000)
    pairs = [(5, long), (5, long), (3, "x $"), (3, "x $"), (4, "x $"), (None, "x $"), (None, None), (9, None), (8, ""), (7, long)]
    docs = corpus(pairs, {"part": F.lit("clash"), "good": F.lit("clash"), "lang": F.when(F.col("doc_id") > 4, F.lit("de"))})
    labels = spark.createDataFrame([(5, 1, 0), (5, 0, 1), (4, None, 1), (None, 1, 1)], LABELS)
    sets = filter_audit.failure_sets(docs, labels)
    got = as_dict(filter_audit.audit(sets, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"}))
    assert got == apply_all_orders(docs.collect(), [r for r in labels.collect() if r.doc_id is not None])


def test_no_documents_no_rows(spark, corpus):
    sets = filter_audit.failure_sets(corpus([]), spark.createDataFrame([], LABELS))
    assert filter_audit.audit(sets, "ABCDE", {}).count() == 0


def test_equations_give_the_average_over_all_orders():
    value = {s: (s * s * 7 + 3 * s) % 23 if s else 0 for s in range(16)}
    weights = filter_audit.shapley_weights(4)
    for player in range(4):
        gains = Fraction(0)
        for order in permutations(range(4)):
            before = sum(1 << p for p in order[: order.index(player)])
            gains += value[before | 1 << player] - value[before]
        assert sum(w * value[s] for s, w in enumerate(weights[player])) == gains
