"""Joins that link the raw inputs, all planned as equi-joins.

* classes: equality on the generic class id (the hierarchy is small and
  fixed, so the planner broadcasts it by its measured size).
* product files: equality on the declared file name; ``""`` matches nothing.
* pictures: equality between each named picture and a picture's file name.
  Many files share one picture; adaptive execution splits such hot keys.
* type pictures: "label contains type" is answered by an equi-join of the
  type with every substring of each label (labels are short file names of a
  small picture folder), so no nested-loop join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.functions.names import image_base_name, image_label, texts_in_language


def decodable(pictures: DataFrame) -> DataFrame:
    """Pictures an image reader could decode (undecodable ones have height -1)."""
    return pictures.where(F.col("height") != -1)


def image_struct() -> Column:
    """A landed picture row as the image struct of the tools table."""
    return F.struct(
        F.col("origin").alias("origin"),
        F.col("height").alias("height"),
        F.col("width").alias("width"),
        F.col("n_channels").alias("nChannels"),
        F.col("mode").alias("mode"),
        F.col("data").alias("data"),
    )


def bare_image(origin: Column) -> Column:
    """The image struct of a picture known by its origin alone; NULL without one."""
    return F.when(origin.isNotNull(), F.struct(origin.alias("origin")))


def class_names(classes: DataFrame, language: str = "eng", *keep: str) -> DataFrame:
    """Classes with their names in one language and the columns ``keep``, ready to attach to items."""
    return classes.select(
        "id",
        "parent_id",
        F.col("modified_date").alias("class_modified"),
        texts_in_language(F.col("node_name"), language).alias("node_names"),
        texts_in_language(F.col("preferred_name"), language).alias("preferred_names"),
        *keep,
    )


def attach_classes(items: DataFrame, classes: DataFrame, language: str = "eng") -> DataFrame:
    """Each item with its generic class (NULL class columns when unknown)."""
    named = class_names(classes, language)
    return items.join(named, items["gtc_generic_class_id"] == named["id"], "left")


def attach_product_files(items: DataFrame, facts: DataFrame) -> DataFrame:
    """Each item with every file declaring its file name (one NULL row if none).

    A file without a name clause declares ``""``, which matches nothing: its
    join key is NULL rather than filtered, so the name is not extracted twice.
    """
    keyed = facts.withColumn("_file_key", F.nullif(F.col("p21_file_name"), F.lit(""))).drop("p21_file_name")
    joined = items.join(keyed, items["p21_file_name"] == keyed["_file_key"], "left")
    return joined.drop("_file_key")


def match_pictures(facts: DataFrame, pictures: DataFrame, first_only: bool = False) -> DataFrame:
    """Each file with the origin and name of every decodable picture it names (one NULL row if none).

    Each file's names are exploded (keeping files without names) and
    left-joined with the pictures by exact name.  A window over the file's few
    rows keeps the matches, or a single empty row when nothing matched.  Only
    names and origins take part; ``attach_pixels`` adds the pictures themselves.
    """
    pics = decodable(pictures).select(image_base_name(F.col("origin")).alias("image_name"), F.col("origin").alias("image_origin"))
    names = F.array_distinct("picture_names")
    if first_only:
        names = F.slice(names, 1, 1)
    exploded = facts.select(*facts.columns, F.explode_outer(names).alias("_ref"))
    joined = exploded.join(pics, exploded["_ref"] == pics["image_name"], "left")
    ordered = Window.partitionBy("path").orderBy(F.col("_ref").asc_nulls_first())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    matched = F.col("image_origin").isNotNull()
    kept = (
        joined.withColumn("_any", F.max(matched.cast("int")).over(whole))
        .withColumn("_n", F.row_number().over(ordered))
        .where(matched | ((F.col("_any") == 0) & (F.col("_n") == 1)))
    )
    return kept.select(*facts.columns, "image_origin", "image_name")


def attach_pixels(matched: DataFrame, pictures: DataFrame) -> DataFrame:
    """Replace ``image_origin`` by the picture itself, in ``image``; the last join of a feed."""
    pics = decodable(pictures).select(F.col("origin").alias("_origin"), image_struct().alias("image"))
    return matched.join(pics, matched["image_origin"] == pics["_origin"], "left").drop("_origin", "image_origin")


def attach_pictures(facts: DataFrame, pictures: DataFrame, first_only: bool = False) -> DataFrame:
    """Each file with every decodable picture it names (one NULL row if none).

    ``first_only`` attaches only the first named picture (the product
    picture), not the family drawing after it.
    """
    with_pixels = attach_pixels(match_pictures(facts, pictures, first_only), pictures)
    return with_pixels.select(*facts.columns, "image", "image_name")


def substrings(text: Column) -> Column:
    """Every distinct substring of ``text``, the empty one included."""
    n = F.length(text)
    starts = F.sequence(F.lit(0), n)
    return F.array_distinct(
        F.flatten(
            F.transform(
                starts,
                lambda i: F.transform(F.sequence(i, n), lambda j: F.substring(text, i + 1, j - i)),
            )
        )
    )


def label_fragments(images: DataFrame) -> DataFrame:
    """``(fragment, image_label, origin)``: every substring of every decodable label.

    Built from the picture folder alone (a set of short names), without pixels.
    """
    labels = decodable(images).select(
        image_label(image_base_name(F.col("origin"))).alias("image_label"), F.col("origin").alias("_origin")
    )
    return labels.select(F.explode(substrings(F.col("image_label"))).alias("_fragment"), "image_label", "_origin")


def attach_type_pictures(entries: DataFrame, images: DataFrame, best_only: bool = False, pixels: bool = True) -> DataFrame:
    """Each library entry with every picture whose label contains its ``tool_type``.

    "Label contains type" is the equi-join ``tool_type = fragment`` against
    the labels' substrings; a NULL type matches nothing and ``""`` matches
    every label.  Pixels are attached afterwards by the picture's origin.
    ``best_only`` keeps, per type, only the shortest matching label (ties by
    text), so an entry gets at most one picture.  Without ``pixels`` the
    ``image`` holds only the origin.
    """
    fragments = label_fragments(images)
    if best_only:
        w = Window.partitionBy("_fragment").orderBy(F.length("image_label"), F.col("image_label"), F.col("_origin"))
        fragments = fragments.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
    matched = entries.join(fragments, entries["tool_type"] == fragments["_fragment"], "left").drop("_fragment")
    if not pixels:
        return matched.withColumn("image", bare_image(F.col("_origin"))).drop("_origin")
    pictures = decodable(images).select(F.col("origin").alias("_px_origin"), image_struct().alias("image"))
    with_pixels = matched.join(pictures, matched["_origin"] == pictures["_px_origin"], "left")
    return with_pixels.drop("_origin", "_px_origin")
