from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from toolmerge.llm import context_tree as C


def kt(zeros, ones):
    out = 0.0
    seen = [0, 0]
    for bit, n in ((0, zeros), (1, ones)):
        for _ in range(n):
            out += math.log((seen[bit] + 0.5) / (sum(seen) + 1))
            seen[bit] += 1
    return out


def slow_probability(texts, depth, context, byte):
    """Of ``byte`` after ``context``: weighted coding with the byte, over that without, bit by bit."""
    data = [(bytes(depth) + t + b"\xff") for t in texts]
    seen = Counter((d[i - depth : i], d[i]) for d in data for i in range(depth, len(d)))

    def coded(suffix, bits, extra):
        zeros = ones = 0
        for (c, b), n in list(seen.items()) + [((context, extra), 1)] * (extra is not None):
            if c.endswith(suffix) and f"{b:08b}".startswith(bits):
                if f"{b:08b}"[len(bits)] == "1":
                    ones += n
                else:
                    zeros += n
        own = kt(zeros, ones)
        if len(suffix) == depth:
            return own
        parts = {c[len(c) - len(suffix) - 1 :] for c, _ in seen if c.endswith(suffix)} | ({context[depth - len(suffix) - 1 :]} if context.endswith(suffix) else set())
        return np.logaddexp(own, sum(coded(p, bits, extra) for p in parts)) - math.log(2)

    total = 0.0
    for k in range(8):
        bits = f"{byte:08b}"[:k]
        total += coded(b"", bits, byte) - coded(b"", bits, None)
    return total / math.log(10)


def test_predictions_equal_weighted_coding(spark):
    texts = [b"abracadabra", b"abrab", b"bar"]
    contexts = [b"ab", b"ra", b"\0\0", b"br", b"zz", b"za"]
    data = [(bytes(2) + t + b"\xff") for t in texts]
    seen = Counter(d[i - 2 : i + 1] for d in data for i in range(2, len(d)))
    seen |= Counter({c + bytes([b]): 0 for c in contexts for b in range(256)})
    every = {c + bytes([b]) for c in contexts for b in range(256)} | set(seen)
    rows = [(int.from_bytes(s, "big"), seen[s], 1) for s in every]
    logs = {r.key.to_bytes(3, "big"): r.log for r in C.string_logs(spark.createDataFrame(rows, "key bigint, n bigint, seen bigint"), 2).collect()}
    for context, byte in ((b"ab", ord("r")), (b"ra", ord("c")), (b"\0\0", ord("a")), (b"br", ord("z")), (b"zz", ord("a")), (b"za", ord("b"))):
        assert abs(logs[context + bytes([byte])] - slow_probability(texts, 2, context, byte)) < 1e-4
    for context in contexts:
        assert abs(sum(10.0 ** logs[context + bytes([b])] for b in range(256)) - 1) < 1e-4


def test_rare_contexts_count_in_a_large_corpus(corpus):
    texts = ["abcd" * 20_000, *["efghijklmnopqrstuvwxyz0123456789"] * 4]
    scores = {r.doc_id: r.score for r in C.score_documents(corpus(texts), F.col("doc_id") < 4).collect()}
    assert scores[4] > -25  # each of its symbols has followed the one before three times


def test_strings_beyond_the_frequent_ones_are_joined(corpus, monkeypatch):
    texts = [b"ab" * 20, b"xyzq", b"xyzr"]
    scores = lambda: {r.doc_id: r.score for r in C.score_documents(corpus([t.decode() for t in texts]), F.col("doc_id") < 2).collect()}
    sent = scores()
    data = bytes(5) + texts[2] + b"\xff"
    assert abs(sent[2] - sum(slow_probability(texts[:2], 5, data[i - 5 : i], data[i]) for i in range(5, len(data)))) < 1e-4
    monkeypatch.setattr(C, "_SENT_STRINGS", 3)
    assert all(abs(score - sent[i]) < 1e-9 for i, score in scores().items())


def test_scores_match_brute_force_and_beat_random_text(corpus):
    rng = random.Random(6)
    write = lambda: " ".join(rng.choice(["the", "Of", "and", "house", "tree", f"rare{rng.randrange(300)}"]) for _ in range(40))
    texts = [write() for _ in range(80)] + [None, "", "The\tTHE\x0bthe"]
    noise, *fresh = [i for i in range(80) if zlib.crc32(str(i).encode()) % 7 == 2]
    texts[noise] = "".join(rng.choice("qxzjkv ") for _ in range(200))
    docs = corpus(texts, {"score": F.lit("clash"), "row": F.lit(1)})
    training = ~C.held_out(F.col("doc_id"))
    rows = {r.doc_id: r for r in C.score_documents(docs, training, depth=3).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    known = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = sum(known.values())
    for i, ws in tokens.items():
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(known[w] > 0 for w in ws), total)
        assert abs(rows[i].base_score - base) < 1e-6
    per_byte = lambda i: -rows[i].score / len(texts[i]) / math.log10(2)
    assert max(map(per_byte, fresh)) < 3 < per_byte(noise)


def test_words_beyond_the_frequent_ones_are_joined(corpus, monkeypatch):
    docs = corpus(["a b c d a", "a b x", "b b"])
    every = F.lit(True)
    want = {r.doc_id: (r.n_known, round(r.base_score, 9)) for r in C.score_documents(docs, every, 2).collect()}
    monkeypatch.setattr(C, "_FREQUENT", 1)
    assert {r.doc_id: (r.n_known, round(r.base_score, 9)) for r in C.score_documents(docs, every, 2).collect()} == want


def test_empty_table_and_no_training(corpus):
    assert C.score_documents(corpus([]), F.lit(True)).count() == 0
    row = C.score_documents(corpus(["ab"]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (2, 0, 0.0) and abs(row.score - 3 * math.log10(1 / 256)) < 1e-4
