from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from toolmerge.llm import queries, sharding


def best_cut(sizes: list[int], shards: int) -> tuple[int, int]:
    """The smallest possible largest shard, and the largest smallest shard with it."""
    cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    sums = [[sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))] for c in cuts]
    most = min(max(s) for s in sums)
    return most, max(min(s) for s in sums if max(s) == most)


def test_cut_is_the_best_of_all_cuts():
    rng = random.Random(3)
    for n in [1, 2, 3, 7, 9]:
        for shards in [1, 2, 4]:
            sizes = [rng.choice([1, 2, 5, 9, 40]) for _ in range(n)]
            got = sharding.cut(np.array(sizes), shards)
            assert list(got) == sorted(got)
            sums = np.bincount(got, weights=sizes, minlength=shards)
            assert (max(sums), min(sums)) == best_cut(sizes, shards)
    assert len(sharding.cut(np.array([], dtype=np.int64), 3)) == 0


def test_copies_stay_together_and_shards_are_even(corpus, prose):
    texts = [prose(s, 20 + s % 30) for s in range(400)] + ["the same text " * 8] * 300 + [None, "", None]
    docs = corpus(texts, {"unit": F.lit("clash"), "size": F.lit("clash"), "slot": F.lit(5), "row": F.lit(1)})
    rows = sharding.number_rows(sharding.with_shard(docs.repartition(5), 6)).collect()
    assert len(rows) == len(texts) and {r.unit for r in rows} == {"clash"}
    shards: dict = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    assert len({r.shard for r in rows if r.text == texts[400]}) == 1
    assert len({r.shard for r in rows if not r.text}) == 1
    sizes = [sum(len(r.text or "") + 8 for r in m) for m in shards.values()]
    rest = sorted(sizes)[:-1]  # the largest holds the copies, a third of all bytes
    assert len(sizes) == 6 and max(rest) - min(rest) < 400


def test_empty_table(corpus):
    assert sharding.number_rows(sharding.with_shard(corpus([]), 4)).count() == 0


def test_written_shards_hold_all_rows(spark, scratch, corpus):
    docs = corpus(["a b", "c", "a b", "d e f", None])
    sharding.write_shards(docs, f"{scratch}/shards", 2)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted((r.doc_id, r.text) for r in back.collect()) == sorted((r.doc_id, r.text) for r in docs.collect())
    assert {r.shard for r in back.collect()} == {0, 1}


def test_query_columns(spark):
    for name in ["sf0.001", "odd"]:
        root = data_dir(name)
        docs = spark.read.parquet(os.path.join(root, "documents.parquet")).collect()
        rows = queries.sharded_documents(spark, root).collect()
        want = sorted((d.doc_id, len((d.text or "").encode()) + 8, zlib.crc32((d.text or "").encode())) for d in docs)
        assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
        assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
        for shard in range(24):
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots)))
