"""Rare spellings of frequent words, found without comparing all pairs of words.

Letters are hashed to a few symbols, so that each word shrinks to a reduced
word.  Two words that are one edit apart have reduced words that are equal or one
edit apart.  Each word's reduced one-edit neighbours are generated and joined with the
reduced vocabulary, and every match is verified on the words themselves.

A neighbourhood is generated from one side only: the longer word deletes, and of
two equally long ones that with the higher symbol replaces.  Every pair then comes up once.
Reduced words are 64-bit sums of symbol times power, so one edit changes them by a
single term and a very long word needs no copies of itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolmerge.session import stored

#: Letters: A-Z, a-z and the accented Latin range.
LETTERS = "A-Za-zÀ-ÿ"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_CELLS = 1 << 22


def count_words(docs: DataFrame, least_length: int = 7, text_column: str = "text") -> DataFrame:
    """``(word, n)`` for every run of letters of at least ``least_length``, A-Z lowered."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = F.regexp_extract_all(docs[text_column], F.lit(f"([{LETTERS}]{{{least_length},}})"), 1)
    found = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return found.groupBy(F.translate("run", upper, lower).alias("word")).agg(F.sum("n").alias("n"))


def _symbols(letters: np.ndarray, symbols: int) -> np.ndarray:
    """Each code point as a symbol from 1 to ``symbols``."""
    mixed = letters.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of code points, with their places in ``words``."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        most = max(1, _CELLS // int(length))
        for at in range(0, len(places), most):
            some = places[at : at + most]
            letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), "<u4")
            yield some, letters.reshape(len(some), length)


def _reduced(letters: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, powers and running sums of each row; the last sum is the reduced word."""
    marks = _symbols(letters, symbols)
    powers = np.cumprod(np.full(letters.shape[1], _BASE, np.uint64))
    return marks, powers, np.cumsum(marks * powers, axis=1, dtype=np.uint64)


def reduced_words(words: list[str], symbols: int) -> np.ndarray:
    """The reduced word of each word."""
    out = np.zeros(len(words), np.uint64)
    for places, letters in _by_length(words):
        out[places] = _reduced(letters, symbols)[2][:, -1]
    return out


def neighbourhoods(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``(places, keys, same)``: the reduced words that each word is to be matched with.

    ``same`` tells the word's own reduced word from those that one edit makes.
    """
    for places, letters in _by_length(words):
        marks, powers, sums = _reduced(letters, symbols)
        whole = sums[:, -1:]
        yield places, whole[:, 0], True
        # Deleting any letter of a run of equal symbols gives the same word: take each run's last.
        last = np.ones(marks.shape, bool)
        last[:, :-1] = marks[:, :-1] != marks[:, 1:]
        shorter = sums - marks * powers + (whole - sums) * _INVERSE
        yield places[np.nonzero(last)[0]], shorter[last], False
        for symbol in range(1, symbols):
            higher = marks > symbol
            changed = whole - (marks - np.uint64(symbol)) * powers
            yield places[np.nonzero(higher)[0]], changed[higher], False


def close_words(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """``(a, b)`` structs of word and count for all pairs of words one edit apart, each pair once.

    An edit inserts, deletes or replaces one code point.  ``vocabulary`` has distinct non-empty ``word``\\ s with their ``n``.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(reduced_words(batch.column(0).to_pylist(), symbols).view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, *batch.columns], ["key", "word", "n"])

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, keys, same in neighbourhoods(batch.column(0).to_pylist(), symbols):
                rows = batch.take(pa.array(places))
                flags = pa.array(np.full(len(places), same))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), flags, *rows.columns], ["key", "same", "word", "n"])

    given = vocabulary.select("word", F.col("n").cast("bigint"))
    known = given.mapInArrow(reduce, "key bigint, word string, n bigint").select("key", F.struct("word", "n").alias("b"))
    # A word makes some forty rows, so the words are dealt over as many tasks as those rows will be.
    spread = given.repartition(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    sought = spread.mapInArrow(generate, "key bigint, same boolean, word string, n bigint").select("key", "same", F.struct("word", "n").alias("a"))
    once = ~F.col("same") | (F.col("a.word") < F.col("b.word"))
    return sought.join(known, "key").where(once & (F.levenshtein("a.word", "b.word", 1) == 1)).select("a", "b")


def _smallest(word: Column, n: Column) -> Column:
    return F.min(F.struct((-n).alias("less"), word.alias("word")))


def group_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, text_column: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``, one row per word of the corpus.

    Words are runs of letters with at least ``least_length`` letters and
    ``least_count`` occurrences; capitals A-Z count as small letters.  ``n_near`` counts the
    words one edit away.  ``form`` is the most frequent of them (ties: the first by code
    point), provided that it occurs ``times`` as often as the word.  ``root``
    follows forms to the last one and is the word itself without any.

    NULL and empty texts have no words, and other columns are not read.  An empty table gives no rows.
    """
    vocabulary = stored(count_words(docs, least_length, text_column).where(F.col("n") >= least_count), "vocabulary")
    pairs = close_words(vocabulary)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    near = both.groupBy(F.col("p.a.word").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), _smallest(F.col("p.b.word"), F.col("p.b.n")).alias("best")
    )
    frequent = -F.col("best.less") >= times * F.col("n")
    found = stored(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(frequent, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return found.join(last_forms(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each word with a ``form``: where the chain of forms ends.

    Each round replaces a word's root by its root's root, so chains halve; they end because a form is always more frequent.
    """
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
