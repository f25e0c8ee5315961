"""The two vendor feeds, conformed to the thirteen columns of ``tools``.

Vendor A: complete items, their class, every file declaring the item's file
name and every decodable picture each file names.  Vendor B: every entry of
every parsed library and every picture whose label contains the entry's tool
type.  Both are projected in one ``select`` each and stacked by name.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.functions.library import nested, text
from toolmerge.functions.names import bracketed_list, joined_without_brackets
from toolmerge.functions.timestamps import epoch_millis_to_seconds, iso_or_space_utc
from toolmerge.operators import joins
from toolmerge.operators.assortment import complete_items
from toolmerge.operators.library import explode_entries, residual_json
from toolmerge.operators.product_files import product_facts
from toolmerge.schemas import LIBRARY_PRODUCER, PACKAGE_PRODUCER, TOOLS_COLUMNS
from toolmerge.sources.landing import Inputs

PACKAGE_FEED_COLUMNS = [
    "product_id", "gtc_generic_class_id", "gtc_vendor_class_id", "p21_file_name", "p21_file_url",
    "gtc_generic_version", "unit_system", "id", "parent_id", "class_modified", "node_names",
    "preferred_names", "path", "body_diameter", "body_length", "image", "image_name",
]

LIBRARY_FEED_COLUMNS = ["doc_path", "position", "version", "product_id", "tool_type", "image", "image_name"]


def package_feed(
    items: DataFrame, classes: DataFrame, files: DataFrame, pictures: DataFrame, facts: DataFrame | None = None, pixels: bool = True
) -> DataFrame:
    """Vendor A's assembled feed, one row per item x file x picture (or none).

    Without ``pixels`` the ``image`` holds only the picture's origin and no picture is read.
    """
    facts = product_facts(files) if facts is None else facts
    with_class = joins.attach_classes(complete_items(items), classes)
    # Files without a name clause declare "" and match no item, so they are
    # dropped up front.  The pictures themselves join last.
    named = facts.where(F.col("p21_file_name") != F.lit(""))
    matched = joins.match_pictures(named, pictures).select(
        "path", "p21_file_name", "body_diameter", "body_length", "image_origin", "image_name"
    )
    joined = with_class.join(matched, "p21_file_name", "left")
    if not pixels:
        return joined.withColumn("image", joins.bare_image(F.col("image_origin"))).select(*PACKAGE_FEED_COLUMNS)
    return joins.attach_pixels(joined, pictures).select(*PACKAGE_FEED_COLUMNS)


def library_feed(documents: DataFrame, images: DataFrame, entries: DataFrame | None = None, pixels: bool = True) -> DataFrame:
    """Vendor B's assembled feed, one row per entry x matching type picture (or none).

    Without ``pixels`` the ``image`` holds only the picture's origin.

    Keeps the open-ended ``entry`` map beside the listed columns for conforming.
    """
    entries = explode_entries(documents) if entries is None else entries
    typed = entries.select(
        "doc_path",
        "position",
        F.col("doc_version").alias("version"),
        text(F.col("entry"), "product-id").alias("product_id"),
        text(F.col("entry"), "type").alias("tool_type"),
        "entry",
    )
    matched = joins.attach_type_pictures(typed, images, pixels=pixels)
    return matched.select(*LIBRARY_FEED_COLUMNS[:-1], F.col("image_label").alias("image_name"), "entry")


def conform_package(
    feed: DataFrame, producer: str = PACKAGE_PRODUCER, plain_class: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Vendor A's feed as ``tools`` rows, with the columns of the feed named in ``keep`` after them.

    ``parent_class`` is ``[A, B]`` (``plain_class`` drops the brackets) and
    ``description`` the names without brackets; ``additional_info`` packs the
    identifiers as JSON, leaving NULL ones out.
    """
    parent = joined_without_brackets(F.col("node_names")) if plain_class else bracketed_list(F.col("node_names"))
    info = F.to_json(
        F.struct("gtc_generic_class_id", "gtc_vendor_class_id", "p21_file_name", "id", "parent_id")
    )
    return feed.select(
        F.col("p21_file_url").alias("file_url"),
        "product_id",
        "unit_system",
        iso_or_space_utc(F.col("class_modified")).alias("modified_date"),
        parent.alias("parent_class"),
        joined_without_brackets(F.col("preferred_names")).alias("description"),
        "body_diameter",
        "body_length",
        "image",
        "image_name",
        F.col("gtc_generic_version").alias("version"),
        F.lit(producer).alias("producer"),
        info.alias("additional_info"),
        *keep,
    )


def conform_library(feed: DataFrame, producer: str = LIBRARY_PRODUCER, keep: Sequence[str] = ()) -> DataFrame:
    """Vendor B's feed as ``tools`` rows, with the columns in ``keep``; sizes stay in the entry's own unit."""
    entry = F.col("entry")
    return feed.select(
        text(entry, "product-link").alias("file_url"),
        "product_id",
        text(entry, "unit").alias("unit_system"),
        epoch_millis_to_seconds(nested(entry, "holder", "$.last_modified", "bigint")).alias("modified_date"),
        text(entry, "GRADE").alias("parent_class"),
        F.col("tool_type").alias("description"),
        nested(entry, "geometry", "$.DC", "double").alias("body_diameter"),
        nested(entry, "geometry", "$.LCF", "double").alias("body_length"),
        "image",
        "image_name",
        "version",
        F.lit(producer).alias("producer"),
        residual_json(entry).alias("additional_info"),
        *keep,
    )


def union_catalogs(*feeds: DataFrame) -> DataFrame:
    """Stack conformed feeds by column name; differing column sets are an error."""
    names = [sorted(f.columns) for f in feeds]
    if any(n != names[0] for n in names):
        raise ValueError(f"feeds have different columns: {names}")
    return functools.reduce(lambda a, b: a.unionByName(b), feeds)


def build_tools(inputs: Inputs, pixels: bool = True) -> DataFrame:
    """The unified tools table from the six inputs; without ``pixels`` each ``image`` is only named by its origin."""
    a = conform_package(
        package_feed(inputs.assortment_items, inputs.gtc_classes, inputs.product_files, inputs.product_pictures, pixels=pixels)
    )
    b = conform_library(library_feed(inputs.library_documents, inputs.library_images, pixels=pixels))
    return union_catalogs(a, b).select(*TOOLS_COLUMNS)


__all__ = [
    "package_feed",
    "library_feed",
    "conform_package",
    "conform_library",
    "union_catalogs",
    "build_tools",
]
