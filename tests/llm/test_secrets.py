"""All credentials below are made up for these tests."""

from __future__ import annotations

import math
import random
import re
import string

from pyspark.sql import functions as F

from toolmerge.llm import secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def slow_base(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def slow_entropy(value, window):
    parts = [value[i : i + window] for i in range(max(1, len(value) - window + 1))]
    return max(-sum(p.count(c) / len(p) * math.log2(p.count(c) / len(p)) for c in set(p)) for p in parts)


def made_up_texts():
    rng = random.Random(11)
    pieces = ['password="', "Token: ", "secret=", "api_key = '", "apikey:", "AKIA", "é", "\n", " ", '"', "=", "short", "😀", "0123456789abcdef"]
    runs = [string.ascii_letters + string.digits, string.hexdigits.lower(), string.ascii_uppercase + string.digits]
    def piece():
        return rng.choice(pieces) if rng.random() < 0.7 else "".join(rng.choice(rng.choice(runs)) for _ in range(rng.randrange(1, 30)))
    return ["".join(piece() for _ in range(rng.randrange(40))) for _ in range(150)]


def test_base_spans_match_brute_force(corpus):
    texts = made_up_texts() + [None, "", "password=token\"=abcdefgh", "secret: a token=abcdefgh", "token=" + "x" * 50_000]
    docs = secrets.find_secrets(corpus(texts, {"secrets": F.lit(1)})).collect()
    for row in docs:
        base = [tuple(s) for s in row.secrets if s.kind != "entropy"]
        assert base == slow_base(row.text)
        assert [tuple(s) for s in row.secrets] == sorted(tuple(s) for s in row.secrets)


def test_window_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    values = ["".join(rng.choice(string.ascii_letters[: rng.randrange(1, 50)] + "+/=") for _ in range(rng.randrange(1, 70))) for _ in range(60)]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.window_entropy(F.col("v"), 20).alias("bits"))
    for row in df.collect():
        assert abs(row.bits - slow_entropy(row.v, 20)) < 1e-9


def test_random_keys_are_found_and_harmless_runs_allowed(corpus):
    key = "q7Xv2LmZp9RtB4sWc8KdYf3H"
    texts = [f"the key {key} was here", "see some/long/path/to_a_file-name/index", "id 123e4567-e89b-12d3-a456-426614174000",
             "_" * 40, "nothing", None, f"secret={key} and {key}"]
    docs = corpus(texts)
    found = {r.doc_id: [s.kind for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: ["entropy"], 1: [], 2: [], 3: [], 4: [], 5: [], 6: ["assign", "entropy"]}
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns
    masked = {r.doc_id: r.text for r in clean.collect()}
    assert masked[0] == "the key [secret] was here" and masked[6] == "[secret] and [secret]"
    assert {i: masked[i] for i in range(1, 6)} == {i: texts[i] for i in range(1, 6)}
    assert secrets.find_secrets(corpus([])).count() == 0


def test_a_key_joined_to_a_hex_run_is_found_and_masked(corpus):
    digits, key = "0123456789abcdef0123456789abcdef01234567", "qT7zR2mXv9Kp4LsW8nBd3HfJ"  # made up for this test
    docs = corpus([f"see {digits}_{key} here", f"see {digits} here"])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [("hex", 4, 44), ("entropy", 4, 69)], 1: [("hex", 4, 44)]}
    assert {r.text for r in secrets.redact(docs).collect()} == {"see [secret] here"}


def test_a_text_with_very_many_secrets(corpus):
    """Made-up keys, more than one block of matches holds; time grows with their number, not its square."""
    rng = random.Random(1)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(20_000)]
    docs = corpus([" ".join(keys), " ".join(keys[:600]) + " end"])
    (found, few) = secrets.find_secrets(docs).orderBy("doc_id").select("secrets").collect()
    assert [(s.start, s.end) for s in found[0]] == [(41 * k, 41 * k + 40) for k in range(len(keys))]
    assert len(few[0]) == 600
    (all_masked, masked) = (r.text for r in secrets.redact(docs).orderBy("doc_id").collect())
    assert all_masked == " ".join(["[secret]"] * len(keys)) and masked == "[secret] " * 600 + "end"
