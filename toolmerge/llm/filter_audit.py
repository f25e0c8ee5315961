"""What each document filter removes, and how filters overlap, for every order of applying them.

A document fails some set of filters.  Counting the documents of each such set
gives what every coalition of filters removes together; with five filters that is a table
of 32 numbers per part of the corpus.  All orders and steps follow from its differences.

A filter's Shapley value, its fair share of all removals, is the solution of a weighted
least-squares problem over the coalitions whose shares must add up to the total.
Its normal equations are solved once in exact fractions, for unknown coalition
counts, so the values are whole numbers when summed over all orders.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII blanks besides the space.
_BLANKS = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text: what stands between ASCII blanks."""
    return F.array_remove(F.split(F.translate(text, _BLANKS, " " * len(_BLANKS)), " "), "")


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, loud, or full of symbols."""
    n_words = F.size(words)
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": F.regexp_like(text, F.lit(r"[#$%&*|]")),
    }


def failure_sets(docs: DataFrame, labels: DataFrame, repeats: str = "E") -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents per language and set of failed filters.

    ``failed`` has one bit per filter, in the order of :func:`text_filters` with
    ``repeats`` last: the filter that a text fails if a document with a smaller id has it too, in
    any part.  ``good`` and ``toxic`` count documents with such a label.  NULL text
    is the empty text, NULL language the empty name.  A NULL id is smaller than no other.

    Copies of a text are counted per id before they meet, and only its smallest
    id passes, so no row is joined with its copies.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    read = docs.select("doc_id", F.coalesce(docs["lang"], F.lit("")).alias("part"), text.alias("text"), words(text).alias("words"))
    failed = sum((F.when(c, F.lit(1 << k)).otherwise(0) for k, c in enumerate(text_filters(F.col("text"), F.col("words")).values())), F.lit(0))
    judged = read.select("doc_id", "part", failed.alias("own"), F.sha2("text", 256).alias("digest"))
    marked = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(labels["quality"] == 1), F.lit(False)).alias("good"), F.coalesce(F.max(labels["toxic"] == 1), F.lit(False)).alias("toxic")
    ).where("good or toxic")
    kind = ["digest", "own", "part", "good", "toxic"]
    per_id = (
        judged.join(marked, "doc_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
        .groupBy(*kind, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    per_text = per_id.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"), first.alias("first")
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    bit = 1 << len(text_filters(F.col("text"), F.col("words")))
    split = per_text.withColumn("smallest", smallest).select(
        "part", "good", "toxic",
        F.explode(F.array(F.struct(F.col("own").alias("failed"), passing.alias("n")),
                          F.struct((F.col("own") + bit).alias("failed"), (F.col("n") - passing).alias("n")))).alias("s"),
    )
    n = F.col("s.n")
    return split.groupBy("part", F.col("s.failed").alias("failed")).agg(
        F.sum(n).alias("n"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic")
    )


def shapley_weights(players: int) -> list[list[int]]:
    """For each player the whole-number weight of every coalition's value.

    The weighted sum is the player's Shapley value times the number of orders.
    Coalitions are numbered by their bits; the empty one is worth nothing.
    """
    every = (1 << players) - 1
    kernel = {s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count())) for s in range(1, every)}
    # One equation per player, with a multiplier for the condition that all shares add up to the whole.
    rows = []
    for i in range(players):
        inside = {s: w for s, w in kernel.items() if s >> i & 1}
        left = [sum((w for s, w in inside.items() if s >> j & 1), Fraction(0)) for j in range(players)] + [Fraction(1)]
        rows.append(left + [inside.get(s, Fraction(0)) for s in range(every + 1)])
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(s == every) for s in range(every + 1)])
    for i in range(players + 1):
        pivot = next(k for k in range(i, players + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(players + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [[int(x * factorial(players)) for x in row[players + 1 :]] for row in rows[:players]]


def _steps(filters: Sequence[str]) -> Column:
    """Every step of every order, with the coalitions before and after it."""
    weights, bits, steps = shapley_weights(len(filters)), {f: 1 << k for k, f in enumerate(filters)}, []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, start=1):
            after = before | bits[name]
            steps.append({"filter_order": "".join(order), "step": step, "before": before, "after": after, "bit": bits[name],
                          "weights": weights[filters.index(name)]})
            before = after
    schema = "array<struct<filter_order string, step int, before int, after int, bit int, weights array<bigint>>>"
    return F.from_json(F.lit(json.dumps(steps)), schema)


def audit(sets: DataFrame, filters: Sequence[str], marks: Mapping[str, str]) -> DataFrame:
    """One row per part, order of ``filters`` and step, with what that step does.

    ``sets`` has ``(part, failed, n)`` as :func:`failure_sets` returns it, and
    one more count per entry of ``marks``, which maps such a column to the name of its
    losses.  ``kept`` and ``removed`` count documents after and in the step, ``redundant`` those that fail its
    filter but went earlier, ``unique_fails`` those that fail no other filter, and ``shapley``
    the filter's removals over all orders.  The number of orders is the factorial of
    the number of filters; a part without documents has no rows.
    """
    coalitions = range(1 << len(filters))
    every = coalitions[-1]

    def removed(column: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(column)).otherwise(0)) for s in coalitions])

    tables = sets.groupBy("part").agg(F.sum("n").alias("total"), removed("n").alias("lost"), *[removed(c).alias(f"lost_{c}") for c in marks])
    rows = tables.select("*", F.explode(_steps(filters)).alias("at"))

    def lost(coalition: Column, table: str = "lost") -> Column:
        return F.get(F.col(table), coalition)

    before, after, bit = F.col("at.before"), F.col("at.after"), F.col("at.bit")
    here = lost(after) - lost(before)
    return rows.select(
        "part", "at.filter_order", "at.step",
        (F.col("total") - lost(after)).alias("kept"),
        here.alias("removed"),
        (lost(bit) - here).alias("redundant"),
        (lost(F.lit(every)) - lost(F.lit(every) - bit)).alias("unique_fails"),
        *[(lost(after, f"lost_{c}") - lost(before, f"lost_{c}")).alias(name) for c, name in marks.items()],
        F.aggregate(F.zip_with("at.weights", "lost", lambda w, v: w * v), F.lit(0).cast("bigint"), lambda a, x: a + x).alias("shapley"),
    )
