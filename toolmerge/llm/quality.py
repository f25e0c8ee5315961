"""Quality rules for documents: repetition counts and divergence from the language.

The base rules reject documents that are very short or mostly repeat
themselves.  The others compare two histograms of a document with those of its
language, taken over all its documents: the classes of its characters and its
most common words.  The measure is the Jensen-Shannon distance, 0 for equal
and 1 for disjoint histograms.  Short documents have rough histograms, so
each comparison applies from a minimum length on.

Everything is a native column expression.  Texts are read twice, once for the
common words and once for the measures; no text is ever shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.session import stored

_BLANKS = r"[\x20\x09-\x0D]+"
_WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """When a document counts as unlike its language.

    ``min_chars`` and ``min_words`` guard the two comparisons; ``common_words``
    is the number of words in a language's word histogram.
    """

    min_words: int = 10
    repeated_percent: int = 20
    common_words: int = 16
    char_distance: float = 0.35
    char_guard: int = 300
    word_distance: float = 0.45
    word_guard: int = 60


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII blanks; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BLANKS), "")


def repeated_words(words: Column) -> Column:
    """Words inside a five-word window that the text holds at least twice."""

    def keys(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        starts = F.sequence(F.lit(0), F.size(w) - _WINDOW)
        return _let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(*(h[i + k] for k in range(_WINDOW)))))

    def covered(h: Column) -> Column:
        # Equal windows lie side by side once sorted; those starts, in text order, cover the words.
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def twins(s: Column) -> Column:
            same = lambda x, k: ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, same), lambda x: x["i"]))

        def cover(p: Column) -> Column:
            widths = F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(_WINDOW)), F.lit(_WINDOW)))
            return F.aggregate(widths, F.lit(0), lambda total, x: total + x)

        return _let(_let(ordered, twins), cover)

    return F.when(F.size(words) <= _WINDOW, F.lit(0)).otherwise(
        _let(_let(words, keys), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    )


def _text_measures(docs: DataFrame) -> DataFrame:
    """Adds to ``(doc_id, language, text, common)`` the counts that the rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # What is left without letters and blanks is short, so the other classes are counted there.
    counted = (
        docs.withColumn("words", split_words(F.col("text")))
        .withColumn("others", F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", ""))
        .withColumn("word_chars", F.length(text) - F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "")))
    )
    found = F.filter("words", lambda w: F.array_contains("common", w))
    left = lambda pattern: F.length(F.regexp_replace("others", pattern, ""))
    upper = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    digits, marks, shouted = left(r"[^\p{N}]+"), left(r"[^.,;:!?'\"()-]+"), left("[^!?]+")
    letters, others = F.col("word_chars") - F.length("others"), F.length("others")
    return counted.select(
        "doc_id",
        "language",
        F.size("words").cast("bigint").alias("n_words"),
        F.col("word_chars").cast("bigint").alias("word_chars"),
        left(r"[^#*$%&|<>]+").cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.array(*(c.cast("bigint") for c in (letters - upper, upper, digits, marks - shouted, shouted, others - digits - marks))).alias("classes"),
        _let(found, lambda f: F.transform("common", lambda c: F.size(F.filter(f, lambda w: w == c)).cast("bigint"))).alias("commons"),
    )


def common_words(docs: DataFrame, most: int) -> DataFrame:
    """``(language, common)``: the most frequent words of each language, over all its documents."""
    counts = (
        docs.select("language", F.explode(F.split("text", _BLANKS)).alias("word"))
        .where("word != ''")
        .groupBy("language", "word")
        .count()
    )
    ranked = counts.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word")))
    listed = ranked.where(F.col("place") <= most).groupBy("language")
    return listed.agg(F.sort_array(F.collect_list("word")).alias("common"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return _let(total, lambda t: F.transform(counts, lambda x: F.when(t > 0, x / t).otherwise(F.lit(0.0))))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Distance of two histograms of counts, from 0 (equal) to 1 (disjoint)."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    terms = F.zip_with(_shares(left), _shares(right), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def _with_rest(common: Column, words: Column) -> Column:
    return F.concat(common, F.array(words - F.aggregate(common, F.lit(0).cast("bigint"), lambda a, x: a + x)))


def judge_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per row of ``docs``: the counts, both distances and the verdict ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are not
    read.  A NULL text has no words, which the base rules reject.  Rows
    without a language form a language of their own.
    """
    given = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("language"))
    common = stored(common_words(given, limits.common_words), "common-words")
    joined = given.join(common, "language", "left").withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
    measured = stored(_text_measures(joined), "quality-measures")

    def sums(column: str, size: int) -> Column:
        return F.array(*(F.coalesce(F.sum(F.get(F.col(column), F.lit(k))), F.lit(0)) for k in range(size)))

    languages = stored(
        measured.groupBy("language").agg(
            sums("classes", 6).alias("all_classes"), sums("commons", limits.common_words).alias("all_commons"), F.sum("n_words").alias("all_words")
        ),
        "language-histograms",
    )
    all_commons = F.slice("all_commons", F.lit(1), F.size("commons"))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    far = ((F.col("word_chars") >= limits.char_guard) & (F.col("char_distance") > limits.char_distance)) | (
        (F.col("n_words") >= limits.word_guard) & (F.col("word_distance") > limits.word_distance)
    )
    return (
        measured.join(languages, "language")
        .withColumn("char_distance", jensen_shannon_distance(F.col("classes"), F.col("all_classes")))
        .withColumn("word_distance", jensen_shannon_distance(_with_rest(F.col("commons"), F.col("n_words")), _with_rest(all_commons, F.col("all_words"))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~far)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance")
    )


def keep_good(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """``docs`` without those that the rules reject; rows without an id stay."""
    rejected = judge_documents(docs, limits).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
