"""Runnable jobs: one function per catalog question, each ``(spark, root, ...)``.

``root`` is the folder holding the six landed tables (``<table>.parquet``).
Every job reads whole tables with declared schemas and returns a lazy
DataFrame; jobs that must store something (the catalog run, quarantines,
round trips, refreshes) write below a given output folder, or below a fresh
folder under ``spark.checkpoint.dir`` when none is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolmerge import schemas
from toolmerge.functions import names as name_fns
from toolmerge.functions import p21
from toolmerge.functions.timestamps import epoch_millis_to_seconds, iso_or_space_utc
from toolmerge.functions.units import to_millimetres as to_mm
from toolmerge.operators import (
    assortment, dependencies, hierarchy, joins, library, pictures, product_files, quality, reports, search,
)
from toolmerge.operators.components import connected_components
from toolmerge.operators.matching import equivalent_types
from toolmerge.plans import feeds
from toolmerge.plans.catalog import catalog_from_landing
from toolmerge.session import scratch_dir
from toolmerge.sinks.files import csv_schema, read_csv, read_parquet, write_csv, write_parquet
from toolmerge.sources.landing import read_inputs, read_table

DEFAULT_KEYWORDS = ("drill", "flat")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def tools(spark: SparkSession, root: str) -> DataFrame:
    """The unified tools table built from the landed inputs (not stored)."""
    return feeds.build_tools(read_inputs(spark, root))


def lean_tools(spark: SparkSession, root: str) -> DataFrame:
    """The same rows with only the origin in ``image``, for reports: no picture is read."""
    return feeds.build_tools(read_inputs(spark, root), pixels=False)


def stored_tools(spark: SparkSession, path: str) -> DataFrame:
    """A tools table stored by :func:`catalog_end_to_end` or :func:`sink_parquet`.

    Reports and searches take any tools DataFrame, so running them on the
    stored table avoids rebuilding it and lets filters reach the Parquet scan.
    """
    return read_parquet(spark, path, schemas.TOOLS)


def _split(passing: DataFrame, failing: DataFrame, folder: str) -> DataFrame:
    """Store both halves of a check below ``folder``; return the quarantined one.

    Later jobs go on with ``<folder>/passed``, whose rows are unchanged.
    """
    write_parquet(passing, f"{folder}/passed")
    write_parquet(failing, f"{folder}/quarantine")
    return read_parquet(failing.sparkSession, f"{folder}/quarantine", failing.schema)


# --- assortment -----------------------------------------------------------

def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Assortment rows having all nine item fields."""
    return assortment.complete_items(_t(spark, root, "assortment_items"))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Assortment rows without exact copies."""
    return assortment.distinct_items(_t(spark, root, "assortment_items"))


def latest_assortment_items(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every vendor A product."""
    return assortment.latest_items(_t(spark, root, "assortment_items"))


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived after a newer version of their product."""
    return assortment.late_deliveries(_t(spark, root, "assortment_items"))


def item_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which item fields changed between consecutive versions of each product."""
    return assortment.item_change_log(_t(spark, root, "assortment_items"))


def validate_assortment_items(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Quarantine rows with missing, empty or unreadable item fields; store the others as passed."""
    passing, failing = assortment.validate_items(_t(spark, root, "assortment_items"))
    return _split(passing, failing, folder or scratch_dir(spark, "checked-assortment"))


def field_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which assortment fields determine which others, with at most one percent of exceptions."""
    return dependencies.field_dependencies(_t(spark, root, "assortment_items"), schemas.ITEM_FIELDS)


def reshape_columns(spark: SparkSession, root: str) -> DataFrame:
    """Complete items under the unified column names."""
    items = assortment.complete_items(_t(spark, root, "assortment_items"))
    return items.select(
        "product_id",
        F.col("p21_file_url").alias("file_url"),
        "unit_system",
        F.col("gtc_generic_version").alias("version"),
    )


def approx_distinct_products_by_class(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per generic class (HyperLogLog++)."""
    items = _t(spark, root, "assortment_items")
    return (
        items.where(F.col("gtc_generic_class_id").isNotNull())
        .groupBy("gtc_generic_class_id")
        .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"))
    )


# --- classes ----------------------------------------------------------------

def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Class modification texts read as UTC timestamps, NULL when unreadable."""
    classes = _t(spark, root, "gtc_classes")
    return classes.select(
        "id", F.col("modified_date").alias("modified_text"), iso_or_space_utc(F.col("modified_date")).alias("modified_date")
    )


def pick_language(spark: SparkSession, root: str, language: str = "eng") -> DataFrame:
    """Each class's node and preferred names in one language, as arrays."""
    classes = _t(spark, root, "gtc_classes")
    return classes.select(
        "id",
        name_fns.texts_in_language(F.col("node_name"), language).alias("node_names"),
        name_fns.texts_in_language(F.col("preferred_name"), language).alias("preferred_names"),
    )


def flatten_names(spark: SparkSession, root: str) -> DataFrame:
    """Each class's English names as the flat parent class and description texts."""
    picked = pick_language(spark, root, "eng")
    return picked.select(
        "id",
        name_fns.bracketed_list(F.col("node_names")).alias("parent_class"),
        name_fns.joined_without_brackets(F.col("preferred_names")).alias("description"),
    )


def class_names_by_language(spark: SparkSession, root: str) -> DataFrame:
    """One row per multilingual name entry of every class."""
    return hierarchy.class_names_by_language(_t(spark, root, "gtc_classes"))


def class_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Every class's chain of parents, with orphans and cycles flagged."""
    return hierarchy.class_ancestry(_t(spark, root, "gtc_classes"))


def class_subtree_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per class, own and including every class below it."""
    latest = assortment.latest_items(_t(spark, root, "assortment_items"))
    return hierarchy.class_subtree_counts(_t(spark, root, "gtc_classes"), latest)


# --- product files --------------------------------------------------------

def extract_file_name(spark: SparkSession, root: str) -> DataFrame:
    """The file name declared in each P21 header (``""`` without a name clause)."""
    files = _t(spark, root, "product_files")
    return files.select("path", p21.declared_file_name(F.col("content")).alias("p21_file_name"))


def extract_picture_refs(spark: SparkSession, root: str) -> DataFrame:
    """Picture names after each file's product picture marker."""
    files = _t(spark, root, "product_files")
    return files.select("path", p21.picture_names(F.col("content")).alias("picture_names"))


def extract_body_diameter(spark: SparkSession, root: str) -> DataFrame:
    """Body diameter of each file from its first statement mentioning it."""
    return product_files.labelled_value(_t(spark, root, "product_files"), "body diameter", "body_diameter")


def extract_body_length(spark: SparkSession, root: str) -> DataFrame:
    """Body length of each file from its first statement mentioning it."""
    return product_files.labelled_value(_t(spark, root, "product_files"), "body length", "body_length")


def parse_quoted_number(spark: SparkSession, root: str) -> DataFrame:
    """Every numerical property's quoted value by the strict digits-and-dots rule."""
    props = product_files.numeric_properties(_t(spark, root, "product_files"), strict=True)
    return props.select("path", "entity", "label", "value_text", "value")


def all_numeric_properties(spark: SparkSession, root: str) -> DataFrame:
    """Every numerical property with its unit and value in any decimal notation."""
    return product_files.numeric_properties(_t(spark, root, "product_files"), strict=False)


def product_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row of declared name, pictures, diameter and length per P21 file."""
    return product_files.product_facts(_t(spark, root, "product_files"))


def latest_product_facts(spark: SparkSession, root: str) -> DataFrame:
    """The newest issue of each declared product file."""
    return product_files.latest_product_facts(_t(spark, root, "product_files"))


def stepped_tools(spark: SparkSession, root: str) -> DataFrame:
    """Files declaring several body diameters, in file order."""
    return product_files.stepped_tools(_t(spark, root, "product_files"))


def picture_sharing_groups(spark: SparkSession, root: str) -> DataFrame:
    """Families of product files linked, directly or not, by shared picture names."""
    facts = product_files.product_facts(_t(spark, root, "product_files"))
    pairs = facts.select("path", F.explode_outer(F.array_distinct("picture_names")).alias("name"))
    return connected_components(pairs, "path", "name")


# --- pictures ---------------------------------------------------------------

def image_base_name(spark: SparkSession, root: str) -> DataFrame:
    """Bare file name of every picture of both folders."""
    both = _t(spark, root, "product_pictures").unionByName(_t(spark, root, "library_images"))
    return both.select("origin", name_fns.image_base_name(F.col("origin")).alias("image_name"))


def image_label(spark: SparkSession, root: str) -> DataFrame:
    """Decodable library pictures with the label tool types are matched against."""
    images = joins.decodable(_t(spark, root, "library_images"))
    named = images.select("origin", name_fns.image_base_name(F.col("origin")).alias("image_name"))
    return named.select("origin", "image_name", name_fns.image_label(F.col("image_name")).alias("image_label"))


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    """Decodable pictures of both folders, named by their file name."""

    def one(name: str) -> DataFrame:
        df = joins.decodable(_t(spark, root, name))
        return df.select(
            F.lit(name).alias("source"),
            "origin",
            name_fns.image_base_name(F.col("origin")).alias("image_name"),
            "height", "width", "n_channels", "mode", "data",
        )

    return one("product_pictures").unionByName(one("library_images"))


def duplicate_pictures(spark: SparkSession, root: str) -> DataFrame:
    """Pictures that show the same image, with the one to keep."""
    return pictures.duplicate_pictures(scan_images(spark, root))


# --- library ----------------------------------------------------------------

def _entries(spark: SparkSession, root: str) -> DataFrame:
    return library.explode_entries(_t(spark, root, "library_documents"))


def explode_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every parsed tool library."""
    e = _entries(spark, root)
    return e.select(
        "doc_path", "position", "doc_version",
        F.try_variant_get(F.col("entry").getItem("product-id"), "$", "string").alias("product_id"),
        F.try_variant_get(F.col("entry").getItem("type"), "$", "string").alias("tool_type"),
    )


def project_nested(spark: SparkSession, root: str) -> DataFrame:
    """Library entries with nested and hyphen-named fields as plain columns."""
    return library.project_nested(_entries(spark, root))


def drop_nested_fields(spark: SparkSession, root: str) -> DataFrame:
    """The field names left in each entry after removing the ten mapped ones."""
    e = _entries(spark, root)
    return e.select("doc_path", "position", F.array_sort(F.map_keys(library.residual(F.col("entry")))).alias("residual_keys"))


def pack_residual_json(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each entry, as JSON text."""
    e = _entries(spark, root)
    return e.select("doc_path", "position", library.residual_json(F.col("entry")).alias("additional_info"))


def epoch_millis_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's holder modification time as a whole-second timestamp."""
    p = library.project_nested(_entries(spark, root))
    return p.select("doc_path", "position", "last_modified_ms", epoch_millis_to_seconds(F.col("last_modified_ms")).alias("modified_date"))


def to_millimetres(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's diameter and length of cut in millimetres."""
    p = library.project_nested(_entries(spark, root))
    return p.select(
        "doc_path", "position", "unit",
        to_mm(F.col("dc"), F.col("unit")).alias("dc_mm"),
        to_mm(F.col("lcf"), F.col("unit")).alias("lcf_mm"),
    )


def latest_library_entries(spark: SparkSession, root: str) -> DataFrame:
    """The newest entry of each vendor B product."""
    latest = library.latest_entries(_entries(spark, root))
    return library.project_nested(latest).select("product_id", "doc_path", "position", "last_modified_ms")


def validate_library_entries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Quarantine entries lacking fields the tools table needs; store the others as passed."""
    passing, failing = library.validate_entries(_entries(spark, root))
    return _split(passing, failing, folder or scratch_dir(spark, "checked-entries"))


def quarantine_bad_library_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Set aside library documents that cannot be read; store the others as passed."""
    good, bad = library.quarantine_documents(_t(spark, root, "library_documents"))
    return _split(good, bad, folder or scratch_dir(spark, "checked-documents"))


# --- joins and feeds --------------------------------------------------------

def tag_producer(spark: SparkSession, root: str, package: str = schemas.PACKAGE_PRODUCER,
                 library_name: str = schemas.LIBRARY_PRODUCER) -> DataFrame:
    """Every row of both feeds with the name of its vendor."""
    a = assortment.complete_items(_t(spark, root, "assortment_items")).select(
        F.lit(package).alias("producer"), "product_id"
    )
    b = _entries(spark, root).select(
        F.lit(library_name).alias("producer"),
        F.try_variant_get(F.col("entry").getItem("product-id"), "$", "string").alias("product_id"),
    )
    return a.unionByName(b)


def join_classes(spark: SparkSession, root: str) -> DataFrame:
    """Complete items with their generic class, unknown classes kept."""
    items = assortment.complete_items(_t(spark, root, "assortment_items"))
    joined = joins.attach_classes(items, _t(spark, root, "gtc_classes"))
    return joined.select(
        "product_id", "gtc_generic_class_id", "gtc_vendor_class_id", "p21_file_name", "source_file",
        "id", "parent_id", "class_modified",
    )


def pack_columns_json(spark: SparkSession, root: str) -> DataFrame:
    """Vendor A's identifier columns packed as JSON, per joined item."""
    items = assortment.complete_items(_t(spark, root, "assortment_items"))
    joined = joins.attach_classes(items, _t(spark, root, "gtc_classes"))
    info = F.to_json(F.struct("gtc_generic_class_id", "gtc_vendor_class_id", "p21_file_name", "id", "parent_id"))
    return joined.select("product_id", info.alias("additional_info"))


def join_product_files(spark: SparkSession, root: str) -> DataFrame:
    """Complete items with every file declaring their file name."""
    items = assortment.complete_items(_t(spark, root, "assortment_items"))
    facts = product_files.product_facts(_t(spark, root, "product_files"))
    return joins.attach_product_files(items, facts).select(
        "product_id", "p21_file_name", "source_file", "path", "body_diameter", "body_length"
    )


def join_product_images(spark: SparkSession, root: str) -> DataFrame:
    """Product files with every decodable picture they name."""
    facts = product_files.product_facts(_t(spark, root, "product_files"))
    joined = joins.attach_pictures(facts, _t(spark, root, "product_pictures"))
    return joined.select("path", "image_name", F.col("image.origin").alias("origin"))


def join_type_images(spark: SparkSession, root: str) -> DataFrame:
    """Library entries with every picture whose label contains their type."""
    e = _entries(spark, root).select(
        "doc_path", "position",
        F.try_variant_get(F.col("entry").getItem("type"), "$", "string").alias("tool_type"),
    )
    joined = joins.attach_type_pictures(e, _t(spark, root, "library_images"))
    return joined.select("doc_path", "position", "tool_type", "image_label", F.col("image.origin").alias("origin"))


def unmatched_tool_types(spark: SparkSession, root: str) -> DataFrame:
    """Tool types that no library picture shows, with their entries: pictures to commission."""
    counted = explode_entries(spark, root).where(F.col("tool_type").isNotNull()).groupBy("tool_type").agg(F.count(F.lit(1)).alias("entries"))
    shown = joins.label_fragments(_t(spark, root, "library_images")).select(F.col("_fragment").alias("tool_type")).distinct()
    return counted.join(shown, "tool_type", "left_anti")


def load_package_feed(spark: SparkSession, root: str) -> DataFrame:
    """Vendor A's assembled feed before conforming."""
    i = read_inputs(spark, root)
    return feeds.package_feed(i.assortment_items, i.gtc_classes, i.product_files, i.product_pictures)


def load_library_feed(spark: SparkSession, root: str) -> DataFrame:
    """Vendor B's assembled feed before conforming."""
    i = read_inputs(spark, root)
    return feeds.library_feed(i.library_documents, i.library_images).drop("entry")


def conform_package_feed(spark: SparkSession, root: str) -> DataFrame:
    """Vendor A's feed as tools rows."""
    i = read_inputs(spark, root)
    return feeds.conform_package(feeds.package_feed(i.assortment_items, i.gtc_classes, i.product_files, i.product_pictures))


def conform_library_feed(spark: SparkSession, root: str) -> DataFrame:
    """Vendor B's feed as tools rows."""
    i = read_inputs(spark, root)
    return feeds.conform_library(feeds.library_feed(i.library_documents, i.library_images))


def union_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Both conformed feeds stacked by column name."""
    return tools(spark, root)


def catalog_end_to_end(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build, store and export the catalog; returns the stored tools table."""
    return catalog_from_landing(spark, root, out_root or scratch_dir(spark, "catalog"))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """References between the raw inputs that point at nothing."""
    i = read_inputs(spark, root)
    return quality.dangling_references(i.assortment_items, i.gtc_classes, i.product_files, i.product_pictures)


def unused_pictures(spark: SparkSession, root: str) -> DataFrame:
    """Decodable vendor A pictures that no product file names."""
    return quality.unused_pictures(_t(spark, root, "product_files"), _t(spark, root, "product_pictures"))


def equivalent_tools_across_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendor A generic classes that best correspond to each vendor B tool type."""
    i = read_inputs(spark, root)
    entries = library.project_nested(library.explode_entries(i.library_documents))
    items = assortment.complete_items(i.assortment_items)
    facts = product_files.product_facts(i.product_files)
    return equivalent_types(entries, items, i.gtc_classes, facts)


# --- reports and searches over tools ---------------------------------------

def diameter_range_by_description(spark: SparkSession, root: str) -> DataFrame:
    """Diameter range and tool count per description."""
    return reports.diameter_range_by_description(lean_tools(spark, root))


def diameter_avg_by_description(spark: SparkSession, root: str) -> DataFrame:
    """Diameter range, average and tool count per description."""
    return reports.diameter_range_by_description(lean_tools(spark, root), with_avg=True)


def diameter_range_by_description_mm(spark: SparkSession, root: str) -> DataFrame:
    """Diameter range in millimetres and tool count per description."""
    return reports.diameter_range_by_description(lean_tools(spark, root), in_mm=True)


def count_by_diameter(spark: SparkSession, root: str) -> DataFrame:
    """Rows per diameter, listed per unit system."""
    return reports.count_by_diameter(lean_tools(spark, root))


def count_by_diameter_mm(spark: SparkSession, root: str) -> DataFrame:
    """Rows per millimetre diameter, listed per unit system."""
    return reports.count_by_diameter(lean_tools(spark, root), in_mm=True)


def join_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each tool row with the number of rows sharing its diameter."""
    return reports.join_group_counts(lean_tools(spark, root))


def diameter_percentiles_by_description(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile diameter per description."""
    return reports.diameter_percentiles_by_description(lean_tools(spark, root))


def diameter_percentiles_by_description_mm(spark: SparkSession, root: str) -> DataFrame:
    """The same in millimetres, so that groups of mixed units are comparable."""
    found = reports.diameter_percentiles_by_description(lean_tools(spark, root), in_mm=True)
    return found.withColumnsRenamed({"p50": "p50_mm", "p90": "p90_mm"})


def diameter_histogram_mm(spark: SparkSession, root: str, width: float = 5.0) -> DataFrame:
    """Rows per producer and millimetre diameter bucket."""
    return reports.diameter_histogram_mm(lean_tools(spark, root), width)


def top_descriptions_by_count(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most common descriptions."""
    return reports.top_descriptions_by_count(lean_tools(spark, root), k)


def keyword_overlap(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Keywords found as whole tokens in each distinct description."""
    return reports.keyword_overlap_by_description(lean_tools(spark, root), keywords)


def keyword_ranked_search(spark: SparkSession, root: str, keywords: Sequence[str] = ("end", "mill", "drill"),
                          k: int = 10) -> DataFrame:
    """Descriptions ranked by how many keywords they contain."""
    return reports.keyword_ranked_search(lean_tools(spark, root), keywords, k)


def unit_mix_by_producer(spark: SparkSession, root: str) -> DataFrame:
    """Rows and products per producer and unit system."""
    return reports.unit_mix_by_producer(lean_tools(spark, root))


def missing_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows lacking sizes, per producer."""
    return reports.missing_size_report(lean_tools(spark, root))


def image_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Picture coverage of products, per producer."""
    return reports.image_coverage_report(lean_tools(spark, root))


def cross_vendor_diameter_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Millimetre diameters offered by both vendors."""
    return reports.cross_vendor_diameter_overlap(lean_tools(spark, root))


def catalog_freshness_by_producer(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Date span, undated and stale rows per producer."""
    return reports.catalog_freshness_by_producer(lean_tools(spark, root), cutoff)


def tool_row_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Products occupying several rows, with the causes."""
    return reports.tool_row_fanout(lean_tools(spark, root))


def search_keyword(spark: SparkSession, root: str, keyword: str = "drill") -> DataFrame:
    """Rows whose description contains a text."""
    return search.search_keyword(tools(spark, root), keyword)


def search_any_keyword(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Rows whose description has some keyword as a whole word."""
    return search.search_any_keyword(tools(spark, root), keywords)


def search_max_diameter(spark: SparkSession, root: str, bound_mm: float = 50.0) -> DataFrame:
    """Rows with a diameter of at most ``bound_mm`` millimetres."""
    return search.search_max_diameter(tools(spark, root), bound_mm)


def search_min_length(spark: SparkSession, root: str, bound_mm: float = 50.0) -> DataFrame:
    """Rows with a body length of at least ``bound_mm`` millimetres."""
    return search.search_min_length(tools(spark, root), bound_mm)


def search_keywords_and_diameter(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                                 bound_mm: float = 50.0) -> DataFrame:
    """Rows matching a keyword with a diameter of at most ``bound_mm`` millimetres."""
    return search.search_keywords_and_diameter(tools(spark, root), keywords, bound_mm)


def search_by_size(spark: SparkSession, root: str, min_diameter_mm: float = 6.0, max_diameter_mm: float = 12.0,
                   min_length_mm: float = 30.0) -> DataFrame:
    """Rows in a diameter window with a long enough body."""
    return search.search_by_size(tools(spark, root), min_diameter_mm, max_diameter_mm, min_length_mm)


# --- sinks --------------------------------------------------------------------

def sink_parquet(spark: SparkSession, root: str, out: str | None = None, by_producer: bool = False) -> DataFrame:
    """Store the tools table as Parquet and read it back."""
    target = out or scratch_dir(spark, "tools-parquet")
    write_parquet(tools(spark, root), target, by_producer=by_producer)
    return read_parquet(spark, target, schemas.TOOLS)


def sink_csv(spark: SparkSession, root: str, out: str | None = None,
             keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Export the keyword search as header-less CSV and read it back."""
    target = out or scratch_dir(spark, "search-csv")
    result = search.search_any_keyword(tools(spark, root), keywords)
    write_csv(result, target)
    return read_csv(spark, target, csv_schema(result.schema))
