"""Which vendor B tool types correspond to which vendor A generic classes.

Types and classes are described by words: a type by its own text (``flat end
mill``), a class by its English node and preferred names.  Two lower-cased
words fit when they are equal or one begins or ends the other, so ``counter
sink`` finds ``countersink`` and ``holder`` finds ``toolholder``.  Candidate
pairs have at least one fitting word; equi-joins of the words of one side with
the word parts of the other find them, never a pairing of everything.  Each
candidate is scored by the share of both sides' words that fit and by how much
their millimetre diameter ranges overlap; all candidates are ranked, with
their evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.functions.names import texts_in_language
from toolmerge.functions.units import to_millimetres

#: Words too common in tool names to link two catalogs on their own.
STOP_WORDS = ["and", "for", "with", "of", "the", "tool", "tools"]

#: Letters that a word needs to fit as the beginning or end of a longer one.
PART_LENGTH = 4


def words(text: Column) -> Column:
    """Distinct lower-cased words of a text (letters and digits)."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1)
    return F.array_distinct(F.filter(found, lambda w: ~F.array_contains(F.array(*map(F.lit, STOP_WORDS)), w)))


def parts(word: Column) -> Column:
    """The word itself and its beginnings and ends of at least ``PART_LENGTH`` letters."""
    n = F.length(word)
    cuts = F.when(n > PART_LENGTH, F.sequence(F.lit(PART_LENGTH), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(
        F.concat(
            F.array(word),
            F.transform(cuts, lambda k: F.substring(word, F.lit(1), k)),
            F.transform(cuts, lambda k: F.substring(word, n - k + 1, k)),
        )
    )


def fitting_words(types: DataFrame, classes: DataFrame) -> DataFrame:
    """For each type and class with fitting words: those words, as each side has them.

    Takes ``(tool_type, type_word)`` and ``(id, class_word)`` rows.
    """
    inner = types.join(classes.withColumn("type_word", F.explode(parts(F.col("class_word")))), "type_word")
    outer = classes.join(types.withColumn("class_word", F.explode(parts(F.col("type_word")))), "class_word")
    return inner.unionByName(outer).groupBy("tool_type", "id").agg(
        F.array_sort(F.collect_set("type_word")).alias("shared_words"),
        F.array_sort(F.collect_set("class_word")).alias("shared_class_words"),
    )


def equivalent_types(
    entries: DataFrame, items: DataFrame, classes: DataFrame, facts: DataFrame
) -> DataFrame:
    """Best-matching vendor A classes for every vendor B tool type.

    ``entries`` are typed library entries (``tool_type``, ``unit``, ``dc``);
    ``items`` complete assortment rows; ``facts`` product facts (by name).
    Returns, per type, every class with a fitting word, ranked by score, with
    the type's fitting words, word similarity, size overlap and supporting counts.  A
    type that fits no class has one row without a class.
    """
    types = (
        entries.where(F.col("tool_type").isNotNull() & (F.col("tool_type") != F.lit("")))
        .groupBy("tool_type")
        .agg(
            F.count(F.lit(1)).alias("type_entries"),
            F.min(to_millimetres(F.col("dc"), F.col("unit"))).alias("type_min_mm"),
            F.max(to_millimetres(F.col("dc"), F.col("unit"))).alias("type_max_mm"),
        )
        .withColumn("type_words", words(F.col("tool_type")))
    )
    names = F.concat_ws(
        " ",
        F.array_join(texts_in_language(F.col("node_name"), "eng"), " "),
        F.array_join(texts_in_language(F.col("preferred_name"), "eng"), " "),
    )
    named = facts.where(F.col("p21_file_name") != "").select("p21_file_name", "body_diameter")
    sized = items.join(named, "p21_file_name").select(
        "gtc_generic_class_id", "product_id", to_millimetres(F.col("body_diameter"), F.col("unit_system")).alias("d")
    )
    class_sizes = sized.groupBy(F.col("gtc_generic_class_id").alias("id")).agg(
        F.count_distinct("product_id").alias("class_products"),
        F.min("d").alias("class_min_mm"),
        F.max("d").alias("class_max_mm"),
    )
    class_words = classes.select("id", names.alias("class_name"), words(names).alias("class_words"))
    class_words = class_words.join(class_sizes, "id", "left").fillna({"class_products": 0})
    pairs = fitting_words(
        types.select("tool_type", F.explode("type_words").alias("type_word")),
        class_words.select("id", F.explode("class_words").alias("class_word")),
    )
    scored = pairs.join(types, "tool_type").join(class_words, "id")
    similarity = (F.size("shared_words") + F.size("shared_class_words")) / (F.size("type_words") + F.size("class_words"))
    overlap_lo = F.greatest("type_min_mm", "class_min_mm")
    overlap_hi = F.least("type_max_mm", "class_max_mm")
    span = F.greatest("type_max_mm", "class_max_mm") - F.least("type_min_mm", "class_min_mm")
    size_fit = F.coalesce(
        F.when(span > 0, F.greatest(F.lit(0.0), overlap_hi - overlap_lo) / span).when(overlap_hi >= overlap_lo, 1.0),
        F.lit(0.0),
    )
    result = scored.select(
        "tool_type",
        F.col("id").alias("gtc_generic_class_id"),
        "class_name",
        "shared_words",
        similarity.cast("double").alias("word_similarity"),
        size_fit.cast("double").alias("size_overlap"),
        (F.lit(0.8) * similarity + F.lit(0.2) * size_fit).cast("double").alias("score"),
        "class_products",
    )
    w = Window.partitionBy("tool_type").orderBy(F.col("score").desc(), F.col("gtc_generic_class_id"))
    ranked = result.withColumn("rank", F.row_number().over(w).cast("int"))
    columns = [*result.columns[:-1], "type_entries", "class_products", "rank"]
    return types.select("tool_type", "type_entries").join(ranked, "tool_type", "left").select(*columns)
