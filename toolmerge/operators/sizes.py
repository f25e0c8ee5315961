"""Comparing products by size: nearest values, fitting bores and outliers.

Products are compared through their distinct sizes, which a catalog has far fewer
of than products, and always along a sorted order or in equal-width slots.  No
step pairs all products of a kind with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.operators.joins import substrings
from toolmerge.session import stored

#: Runs of letters and digits.
WORD = r"[\p{L}\p{N}]+"

#: Slots per millimetre in which values count as neighbours when differences are rounded.
_SLOTS = 1_000_000.0


def nearest_values(queries: DataFrame, points: DataFrame, by: list[str], value: str) -> DataFrame:
    """``(*by, value, found)``: for each distinct query every point at the smallest absolute difference.

    Queries and points are sorted together and cut into ranges, so a group of any size is
    spread over tasks; the last and first point of each range are handed on
    to its neighbours.  Differences are those of doubles: several points can tie.
    """
    keys = [*by, value]
    points = points.select(*keys).distinct()
    both = queries.select(*keys, F.lit(1).alias("asked")).distinct().unionByName(points.withColumn("asked", F.lit(0)))
    ranged = stored(both.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "nearest-values")
    point = F.when(F.col("asked") == 0, F.struct(*keys))
    # All windows start at their first row: a frame open to the end is read anew for every row.
    up = Window.partitionBy("part").orderBy(*keys, "asked").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("part").orderBy(*[F.desc(c) for c in (*keys, "asked")]).rowsBetween(Window.unboundedPreceding, 0)
    parts = ranged.groupBy("part").agg(F.max(point).alias("last"), F.min(point).alias("first"))
    before = lambda part: Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = parts.select(
        "part",
        F.last("last", True).over(before(F.col("part"))).alias("before"),
        F.last("first", True).over(before(F.desc("part"))).alias("after"),
    )
    around = ranged.select(
        *keys, "asked", "part",
        F.last(point, True).over(up).alias("below"),
        F.last(point, True).over(down).alias("above"),
    ).where("asked = 1").join(carried, "part")
    sides = F.array(F.coalesce("below", "before"), F.coalesce("above", "after"))
    same = lambda p: F.struct(*[p[c] for c in by]) == F.struct(*by)
    slot = lambda v: F.floor(v * _SLOTS)
    near = around.select(*keys, F.explode(F.transform(F.filter(sides, same), lambda p: p[value])).alias("_near")).select(
        *keys, F.explode(F.sequence(slot(F.col("_near")) - 1, slot(F.col("_near")) + 1)).alias("_slot")
    ).distinct()
    slotted = points.withColumn("_slot", slot(F.col(value))).withColumnRenamed(value, "found")
    tied = near.join(slotted, [*by, "_slot"]).groupBy(*keys).agg(
        F.collect_set(F.struct(F.abs(F.col(value) - F.col("found")).alias("gap"), "found")).alias("f")
    )
    best = F.array_min("f").getField("gap")
    return tied.select(*keys, F.explode(F.filter("f", lambda x: x["gap"] == best).getField("found")).alias("found"))


def same_kind(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """``(description, kinds, shared_words)``: the offered descriptions that fit each wanted one best.

    A word of an offered description is shared if the wanted one contains it anywhere, in any case.  Most shared
    words win, then fewest others; ``kinds`` lists all that tie.  Both inputs hold distinct
    ``description``\\ s, so the work grows with the vocabulary, not with the products.
    """
    words = lambda text: F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"), 1))
    parts = wanted.select("description", F.explode(words(F.col("description"))).alias("run")).select(
        "description", F.explode(substrings(F.col("run"))).alias("word")
    ).distinct()
    theirs = offered.select(F.col("description").alias("kind"), words(F.col("description")).alias("words")).select(
        "kind", F.size("words").alias("n"), F.explode("words").alias("word")
    )
    counted = parts.join(theirs, "word").groupBy("description", "kind", "n").agg(F.count(F.lit(1)).cast("int").alias("shared"))
    fit = F.struct("shared", (F.col("shared") - F.col("n")).alias("others"))
    ranked = counted.withColumn("fit", fit).withColumn("best", F.max("fit").over(Window.partitionBy("description")))
    return ranked.where("fit = best").groupBy("description").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.max("shared").alias("shared_words")
    )


def closest_alternatives(products: DataFrame, others: DataFrame) -> DataFrame:
    """``(product_id, alternative_id, shared_words, diameter_gap_mm)`` for each of ``products``.

    The alternative is of the same kind (see :func:`same_kind`) and has the smallest difference in
    ``diameter_mm``, then in ``length_mm`` (unknown last), then the smallest id.  Without
    description, diameter or candidates the other columns are NULL.
    """
    offered = others.where("description is not null and diameter_mm is not null")
    asked = products.where("description is not null and diameter_mm is not null")
    kinds = stored(same_kind(asked.select("description").distinct(), offered.select("description").distinct()), "same-kind")
    sizes = offered.groupBy("description", "diameter_mm", "length_mm").agg(F.min("product_id").alias("id"))
    points = kinds.select("kinds").distinct().select("kinds", F.explode("kinds").alias("description")).join(sizes, "description")
    points = stored(points.groupBy("kinds", "diameter_mm", "length_mm").agg(F.min("id").alias("id")), "offered-sizes")

    query = asked.join(kinds, "description").select("kinds", F.col("diameter_mm").alias("d"), F.col("length_mm").alias("l")).distinct()
    diameters = nearest_values(query.select("kinds", F.col("d").alias("diameter_mm")), points, ["kinds"], "diameter_mm")
    level = stored(query.join(diameters.withColumnRenamed("diameter_mm", "d"), ["kinds", "d"]).withColumnRenamed("found", "diameter_mm"), "nearest-diameters")
    at = ["kinds", "diameter_mm"]
    lengths = nearest_values(level.where("l is not null").select(*at, F.col("l").alias("length_mm")), points.where("length_mm is not null"), at, "length_mm")
    measured = (
        level.join(lengths.withColumnRenamed("length_mm", "l").withColumnRenamed("found", "length_mm"), [*at, "l"])
        .join(points, [*at, "length_mm"])
        .select(*at, "d", "l", F.abs(F.col("l") - F.col("length_mm")).alias("gap"), "id")
    )
    any_length = points.groupBy(*at).agg(F.min("id").alias("id"), F.min(F.when(F.col("length_mm").isNull(), F.col("id"))).alias("bare"))
    unknown = level.join(any_length, at).select(
        *at, "d", "l", F.lit(None).cast("double").alias("gap"), F.when(F.col("l").isNull(), F.col("id")).otherwise(F.col("bare")).alias("id")
    ).where("id is not null")
    choice = F.struct(F.col("gap").isNull().alias("unknown"), "gap", "id", "diameter_mm")
    chosen = measured.unionByName(unknown).groupBy("kinds", "d", "l").agg(F.min(choice).alias("best"))
    by_size = kinds.join(chosen, "kinds").select(F.col("description").alias("_description"), "d", "l", "shared_words", "best")
    same = (
        (products["description"] == by_size["_description"]) & (products["diameter_mm"] == by_size["d"]) & products["length_mm"].eqNullSafe(by_size["l"])
    )
    return products.join(by_size, same, "left").select(
        "product_id", F.col("best.id").alias("alternative_id"), "shared_words", F.abs(F.col("d") - F.col("best.diameter_mm")).alias("diameter_gap_mm")
    )


def within_play(shanks: DataFrame, holders: DataFrame, play_mm: float) -> DataFrame:
    """Each distinct ``shank_mm`` with every holder whose ``bore_mm`` exceeds it by at most ``play_mm``, or one empty row.

    Both sides meet in slots as wide as the play, so only neighbouring sizes are compared.
    """
    width = F.lit(max(play_mm, 0.001))
    slot = lambda size: F.floor(size / width)
    gap = F.col("bore_mm") - F.col("shank_mm")
    near = shanks.select("shank_mm", F.explode(F.sequence(slot(F.col("shank_mm")) - 1, slot(F.col("shank_mm")) + 2)).alias("slot"))
    taken = near.join(holders.withColumn("slot", slot(F.col("bore_mm"))), "slot").where((gap >= 0) & (gap <= play_mm))
    return shanks.join(taken.drop("slot"), "shank_mm", "left").select("shank_mm", "holder_id", "bore_mm", "tools")


def _median(value: Column) -> Column:
    return F.percentile(value, 0.5, F.col("n"))


def size_outliers(records: DataFrame, least_score: float = 3.5, least_spread: float = 0.1) -> DataFrame:
    """Sizes whose logarithm lies more than ``least_score`` spreads from the median of their description.

    The spread is 1.4826 times the median distance from that median, at
    least ``least_spread``.  Medians are exact: they run over distinct sizes with counts, so
    a description that most products share costs one row per size.
    """
    measures = F.array(F.struct(F.lit("diameter").alias("measure"), F.col("diameter_mm").alias("size_mm")),
                       F.struct(F.lit("length").alias("measure"), F.col("length_mm").alias("size_mm")))
    sizes = stored(
        records.where(F.col("description") != "").select("producer", "product_id", "description", F.explode(measures).alias("m"))
        .select("producer", "product_id", "m.measure", "description", "m.size_mm").where("size_mm > 0"), "product-measures",
    )
    group = ["measure", "description"]
    counted = sizes.groupBy(*group, F.log("size_mm").alias("x")).agg(F.count(F.lit(1)).alias("n"))
    middle = counted.groupBy(*group).agg(_median(F.col("x")).alias("usual"))
    away = counted.join(middle, group).withColumn("away", F.abs(F.col("x") - F.col("usual")))
    spread = away.groupBy(*group, "usual").agg(F.greatest(1.4826 * _median(F.col("away")), F.lit(least_spread)).alias("spread"))
    score = F.abs(F.log("size_mm") - F.col("usual")) / F.col("spread")
    return sizes.join(spread, group).select(
        "producer", "product_id", "measure", "description", "size_mm", F.exp("usual").alias("usual_mm"), score.alias("score")
    ).where(F.col("score") > least_score)
