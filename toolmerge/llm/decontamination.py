"""Removal of benchmark passages from training texts, with a generalised suffix automaton.

The automaton is built over the normalised words of all test items.  Training
texts stream through it word by word while it tracks the longest match that
ends at each word; the state reached also names the items that hold the match.
Runs of words that no item uses are skipped before, with array operations.

An automaton holds a bounded number of item words.  Larger benchmarks are
divided among several, through which the documents pass one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toolmerge.llm.words import NOT_ALPHANUMERIC, bounded_slices, split_words
from toolmerge.session import stored

_SLICE_BYTES = 16 << 20
_PASSAGES = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("first", "last", "start", "stop")]))
_ADDED = {"n_words": T.LongType(), "passages": _PASSAGES, "item_ids": T.ArrayType(T.StringType())}


class ItemAutomaton:
    """Suffix automaton over several word sequences, with the items behind each window.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(words for _, words in items)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items if len(words)]
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: State -> [(words in the window, item id)].
        self.items: dict[int, dict[tuple[int, str | None], None]] = {}
        for name, words in sequences:
            size = min(window, len(words))
            for end, state, _ in self._matches(words):
                if end + 1 >= size:
                    self.items.setdefault(self._suffix(state, size), {})[(size, name)] = None
        self.shortest = min((min(window, len(w)) for _, w in sequences), default=0)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, word, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            target = self.next[last][word]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._clone(last, word, target)
        return new

    def _state(self, length: int, steps: dict[int, int]) -> int:
        self.next.append(steps)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _clone(self, source: int, word: int, target: int) -> int:
        copy = self._state(self.length[source] + 1, dict(self.next[target]))
        self.link[copy], self.link[target] = self.link[target], copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word, the state and length of the longest match that ends there."""
        state = size = 0
        for end, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield end, state, size

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def windows_in(self, words: list[int]) -> Iterator[tuple[int, int, str | None]]:
        """``(first word, last word, item)`` of each item window in ``words``."""
        for end, state, size in self._matches(words):
            if size < self.shortest:
                continue
            state = self._suffix(state, self.window) if size >= self.window else state
            while state > 0:
                for width, item in self.items.get(state, ()):
                    if width <= size:
                        yield end - width + 1, end, item
                state = self.link[state]


def _known_runs(codes: np.ndarray, text: np.ndarray, known: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Runs of at least ``least`` words of one text that all occur in some item."""
    at = np.flatnonzero(known)
    if not len(at):
        return
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
    begins, ends = at[np.append(0, breaks)], at[np.append(breaks - 1, len(at) - 1)] + 1
    long = ends - begins >= least
    yield from zip(begins[long].tolist(), ends[long].tolist())


def _merged(found: list[tuple[int, int, int, int]]) -> list[dict[str, int]]:
    out: list[list[int]] = []
    for first, last, start, stop in sorted(found):
        if out and first <= out[-1][1] + 1:
            out[-1][1], out[-1][3] = max(out[-1][1], last), max(out[-1][3], stop)
        else:
            out.append([first, last, start, stop])
    return [dict(zip(("first", "last", "start", "stop"), p)) for p in out]


def _automata(items: DataFrame, window: int, most_words: int) -> Iterator[ItemAutomaton]:
    """Automata that together hold all items, each with about ``most_words`` words at most."""
    given = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    chars = given.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // (4 * most_words)
    for part in range(parts):
        chosen = given.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = chosen.select("item_id", "text").toArrow()
        words = split_words(rows["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        yield ItemAutomaton([(name, hashes[a:b]) for name, a, b in zip(rows["item_id"].to_pylist(), words.first, words.first[1:])], window)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_words: int = 200_000) -> DataFrame:
    """``docs`` with ``n_words``, ``passages`` and ``item_ids``, which replace columns of those names.

    ``passages`` lists the maximal runs of words covered by item windows:
    first and last word, and the bytes of ``text`` they span.  ``item_ids``
    are the items behind them, sorted as text; an item without an id is
    matched but not listed.  Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowered; NULL has none.
    """
    spark = docs.sparkSession
    plain = docs.drop(*_ADDED)
    none = [F.lit(0).cast("bigint").alias("n_words"), F.array().cast(_PASSAGES).alias("passages"), F.array().cast("array<string>").alias("item_ids")]
    found = plain.select("*", *none)
    schema = T.StructType([*plain.schema.fields, *(T.StructField(n, t) for n, t in _ADDED.items())])
    for turn, automaton in enumerate(_automata(items, window, most_words)):
        shared = spark.sparkContext.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in bounded_slices(batches, "text", _SLICE_BYTES):
                yield _scanned(batch, shared.value)

        found = (stored(found, "partly-matched") if turn else found).mapInArrow(scan, schema)
    return found


def _scanned(batch: pa.RecordBatch, automaton: ItemAutomaton) -> pa.RecordBatch:
    words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
    hashes, text = words.hashes(), words.texts()
    codes = np.searchsorted(automaton.vocabulary, hashes)
    known = np.zeros(len(codes), bool)
    if len(automaton.vocabulary):
        known = automaton.vocabulary[np.minimum(codes, len(automaton.vocabulary) - 1)] == hashes
    passages: dict[int, list] = {}
    names: dict[int, set] = {}
    for begin, end in _known_runs(codes, text, known, automaton.shortest):
        row = int(text[begin])
        base, offset = int(words.first[row]), int(words.text_starts[row])
        for first, last, item in automaton.windows_in(codes[begin:end].tolist()):
            span = (begin + first - base, begin + last - base, int(words.starts[begin + first]) - offset, int(words.ends[begin + last]) - offset)
            passages.setdefault(row, []).append(span)
            names.setdefault(row, set()).add(item)
    columns = {n: batch.column(n) for n in batch.schema.names}
    columns["n_words"] = pa.array(np.diff(words.first), pa.int64())
    before, ids = columns["passages"].to_pylist(), columns["item_ids"].to_pylist()
    for row, spans in passages.items():
        before[row] = _merged([tuple(p.values()) for p in before[row]] + spans)
        ids[row] = sorted({*ids[row], *(n for n in names[row] if n is not None)})
    columns["passages"] = pa.array(before, batch.schema.field("passages").type)
    columns["item_ids"] = pa.array(ids, batch.schema.field("item_ids").type)
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def words_hit(passages: Column) -> Column:
    """The number of words in the passages."""
    return F.aggregate(passages, F.lit(0).cast("bigint"), lambda n, p: n + p["last"] - p["first"] + 1)


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, most_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages of test items.

    A document more than ``most_coverage`` of whose words lie in passages goes
    altogether; from the others the passages are cut.  All columns of ``docs`` stay as they are.
    """
    own = {n: f"own {n}" for n in docs.columns if n in _ADDED}
    found = find_passages(docs.withColumnsRenamed(own), items, window)
    raw = F.encode(F.col("text"), "UTF-8")
    stops = F.concat(F.array(F.lit(0)), F.transform("passages", lambda p: p["stop"]))
    starts = F.concat(F.transform("passages", lambda p: p["start"]), F.array(F.octet_length("text")))
    kept = F.transform(F.arrays_zip(stops.alias("a"), starts.alias("b")), lambda g: F.decode(F.substring(raw, g["a"] + 1, g["b"] - g["a"]), "UTF-8"))
    text = F.when(F.size("passages") > 0, F.array_join(kept, "")).otherwise(F.col("text"))
    light = words_hit(F.col("passages")) <= most_coverage * F.col("n_words")
    return found.where(light).select(*(text.alias("text") if n == "text" else found[f"`{own.get(n, n)}`"].alias(n) for n in docs.columns))
