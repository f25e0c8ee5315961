from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from toolmerge.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(8)
    bits = ["the", "Über", "it's", "  ", " ", "\n", "\n\n", "\t", "12", "...", " ", "　", "é", "😀", "x" * 80, "<|endoftext|>", "'s", "\r\n", "a_b"]
    bits += ["".join(rng.choices("aeinorstTHEéßÀœ", k=rng.randrange(1, 14))) for _ in range(300)]
    return ["".join(rng.choice(bits) + rng.choice([" ", " ", ""]) for _ in range(rng.randrange(30))) for _ in range(400)]


def test_tokens_equal_those_of_the_whole_text():
    whole = Tokenizer.from_file(PATH)
    tokens = packing.TokenBytes(PATH)
    for text in odd_texts():
        assert np.frombuffer(tokens.document(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids + [0]


def checked(bins, supply):
    capacity = len(supply) - 1
    placed = np.zeros_like(supply)
    for b in bins:
        assert b.free == capacity - sum(n * each for n, each in b.held) >= 0
        for n, each in b.held:
            placed[n] += b.count * each
    assert (placed == supply).all()
    return sum(b.count for b in bins)


def test_plans_place_everything_close_to_the_lower_bound():
    rng = np.random.default_rng(0)
    for lengths in (rng.integers(1, 2049, 20_000), rng.integers(1, 400, 3000), np.full(999, 700), np.array([2048, 1]), np.array([], int)):
        supply = np.bincount(lengths, minlength=2049)
        used, bound = checked(packing.plan_sequences(supply), supply), -(-int(lengths.sum()) // 2048)
        assert bound <= used <= (500 if len(lengths) == 999 else bound * 1.005 + 1)


def test_lengths_that_fill_sequences_exactly_waste_almost_nothing():
    rng = np.random.default_rng(4)
    for parts in ((2,), (3,), (2, 3), (2, 3, 4, 5)):
        lengths = [np.diff([0, *np.sort(rng.choice(2047, rng.choice(parts) - 1, replace=False) + 1), 2048]) for _ in range(3000)]
        supply = np.bincount(np.concatenate(lengths), minlength=2049)
        assert checked(packing.plan_sequences(supply), supply) <= 3000 * 1.005


def test_pieces_rebuild_documents_and_fill_sequences(corpus, prose):
    texts = [prose(k, 10 + 13 * k) for k in range(60)] + [None, "", "", prose(1, 6000)]
    docs = corpus(texts, {"offset": F.lit(1), "length": F.lit("clash")})
    rows = packing.pack(docs, PATH, 512, with_tokens=True).collect()
    whole = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum((r.tokens for r in own), []) == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length == 512 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert packing.pack(corpus([]), PATH).count() == 0
