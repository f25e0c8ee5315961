"""The corpus queries over whole small tables, each compared with plain Python that states its result."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from toolmerge.llm import queries

BLANK_SEPARATED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    """Lower-case A-Z only."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs(words: list[str], size: int) -> list[tuple[int, tuple[str, ...]]]:
    return [(k, tuple(words[k : k + size])) for k in range(len(words) - size + 1)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: prose, copies, shared passages, invented credentials, odd characters and empty texts."""
    rng = random.Random(21)
    words = [f"w{k}" for k in range(60)] + ["The", "THE", "É", "über", "a_b", "x-y", "#", "12", "end.", "日本"]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "\t", "  ", " "]) for _ in range(n))
    shared, secret = prose(30), "deadbeef" * 4
    out = [prose(rng.randrange(1, 150)) for _ in range(40)]
    out += [out[0], out[0].upper(), out[1] + " more", None, "", " \n ", "one", "same line here\n" * 9, "\n\nsame line here\nsame line here"]
    out += [prose(9) + shared + prose(20), shared, prose(25) + shared.upper(), f"Password: 'made-up/123' API_KEY=abc token=x {secret} AKIA{'Q7' * 9}"]
    return {7 * k + 1: t for k, t in enumerate(out)}


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, ["en", "de", None][i % 3]) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(f"i{k}", t) for k, t in benchmark(texts).items()]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def benchmark(texts: dict[int, str | None]) -> dict[int, str | None]:
    values = list(texts.values())
    return {2: values[-3], 10: values[3], 11: "W3 w3", 12: "the", 13: None, 14: "!", 15: "never in any document"}


def by_id(df) -> dict[int, object]:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_contaminated_documents(spark, root, texts):
    split = lambda t: LETTERS_AND_DIGITS.findall(lower(t or ""))
    items = {f"i{k}": split(t) for k, t in benchmark(texts).items()}
    windows = {i: {w for _, w in runs(words, min(10, len(words)))} for i, words in items.items() if words}
    got = by_id(queries.contaminated_documents(spark, root))
    assert set(got) == set(texts)
    for i, text in texts.items():
        words, hit, found = split(text), set(), set()
        for item, wanted in windows.items():
            size = len(next(iter(wanted)))
            for k, window in runs(words, size):
                if window in wanted:
                    hit |= set(range(k, k + size))
                    found.add(item)
        row = got[i]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert row.items_sha256 == digest(",".join(sorted(found)))


def test_document_secrets(spark, root, texts):
    forms = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    }
    got = by_id(queries.document_secrets(spark, root))
    assert set(got) == set(texts) and any(r.n_assign and r.n_access and r.n_hex for r in got.values())
    for i, text in texts.items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (form, ok)) in enumerate(forms.items()) for m in form.finditer(text or "") if ok(m)]
        named = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        counts = Counter(kind for _, _, kind, _ in spans)
        row = got[i]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[k] for k in forms)
        assert row.base_sha256 == digest(",".join(named)) and set(named) <= set(row.spans.split(","))


def test_document_quality(spark, root, texts):
    got = by_id(queries.document_quality(spark, root))
    assert set(got) == set(texts)
    for i, text in texts.items():
        text = text or ""
        words = BLANK_SEPARATED.findall(text)
        lines = [x for x in text.split("\n") if BLANK_SEPARATED.search(x)]
        often = Counter(w for _, w in runs(words, 5))
        repeated = {j for k, w in runs(words, 5) if often[w] > 1 for j in range(k, k + 5)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_near_duplicate_documents(spark, root, texts):
    def fingerprint(text: str | None) -> int:
        words = BLANK_SEPARATED.findall(lower(text or ""))
        shingles = [" ".join(w) for _, w in runs(words, min(3, len(words)))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    got = by_id(queries.near_duplicate_documents(spark, root))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_deduplicated_passages(spark, root, texts):
    words = {i: BLANK_SEPARATED.findall(t or "") for i, t in texts.items()}
    first: dict[tuple[str, ...], int] = {}
    for i in sorted(words):
        for _, w in runs(words[i], 13):
            first.setdefault(w, i)
    got = by_id(queries.deduplicated_passages(spark, root))
    assert set(got) == set(texts) and sum(r.n_removed for r in got.values()) > 60
    for i, own in words.items():
        gone = {j for k, w in runs(own, 13) if first[w] < i for j in range(k, k + 13)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(own), len(gone), digest(left))


def test_document_scores(spark, root, texts):
    words = {i: BLANK_SEPARATED.findall(lower(t or "")) + [None] for i, t in texts.items()}
    out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, own in words.items() if i not in out for w in own)
    total = sum(counts.values())
    got = by_id(queries.document_scores(spark, root))
    assert set(got) == set(texts) and out
    for i, own in words.items():
        row = got[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i in out, len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0
