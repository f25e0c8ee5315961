"""Jobs on product records: one clean row per product of both vendors, now or on past days.

Every function takes ``(spark, root)`` plus optional parameters, like those of
:mod:`toolmerge.plans.jobs`.  Records describe each product by its newest row that passes the
checks, so a bad new version leaves the last good one in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolmerge import schemas
from toolmerge.operators import assortment, library, sizes
from toolmerge.operators.hierarchy import class_ancestry
from toolmerge.operators.product_files import latest_product_facts, numeric_properties
from toolmerge.operators.reports import diameter_mm, length_mm
from toolmerge.plans import history, jobs
from toolmerge.functions.units import to_millimetres
from toolmerge.session import scratch_dir, stored
from toolmerge.sources.landing import Inputs, read_arrivals, read_inputs

RECORD_COLUMNS = [
    "producer", "product_id", "file_url", "unit_system", "modified_date", "version", "parent_class", "description",
    "diameter_mm", "length_mm", "pictures", "additional_info",
]

#: The last days of four years.
YEAR_ENDS = tuple(dt.date(year, 12, 31) for year in range(2021, 2025))


def passing_entries(documents: DataFrame) -> DataFrame:
    """Library entries that have what a record needs."""
    return library.validate_entries(library.explode_entries(documents))[0]


def passing_items(items: DataFrame) -> DataFrame:
    """Assortment rows without missing, empty or unreadable fields."""
    return assortment.validate_items(items)[0]


def _dated(inputs: Inputs, arrivals: DataFrame) -> Inputs:
    """The inputs with the day on which each row arrived."""
    def known(name: str, key: str) -> DataFrame:
        return history.arriving(getattr(inputs, name), arrivals, name, key)

    day = history.utc_day
    return replace(
        inputs,
        assortment_items=inputs.assortment_items.withColumn("arrived", day(F.col("delivered_at"))),
        product_files=inputs.product_files.withColumn("arrived", F.coalesce(day(F.col("modified_at")), F.lit(history.BEGINNING))),
        gtc_classes=known("gtc_classes", "id"),
        product_pictures=known("product_pictures", "origin"),
        library_documents=known("library_documents", "doc_path"),
        library_images=known("library_images", "origin"),
    )


def _history(inputs: Inputs, items: DataFrame, entries: DataFrame) -> DataFrame:
    package = history.package_history(items, inputs.gtc_classes, inputs.product_files, inputs.product_pictures)
    return package.unionByName(history.library_history(entries, inputs.library_images))


def as_records(rows: DataFrame, *by: str) -> DataFrame:
    """Tools rows folded to one per product, with sizes in millimetres and all pictures in a list."""
    sized = rows.withColumns({"diameter_mm": diameter_mm(), "length_mm": length_mm()})
    once = [c for c in RECORD_COLUMNS if c not in ("producer", "product_id", "pictures")]
    folded = sized.groupBy(*by, "producer", "product_id").agg(
        F.first(F.struct(*once)).alias("row"), F.array_sort(F.collect_set("image")).alias("pictures")
    )
    return folded.select(*by, "producer", "product_id", "row.*", "pictures").select(*by, *RECORD_COLUMNS)


def current_records(inputs: Inputs, items: DataFrame, entries: DataFrame) -> DataFrame:
    """Records from the given passing rows and everything in ``inputs``, whenever it arrived."""
    names = ["gtc_classes", "product_files", "product_pictures", "library_images"]
    here = replace(inputs, **{n: history.always(getattr(inputs, n)) for n in names})
    rows = _history(here, history.always(items), history.always(entries))
    return as_records(rows.drop("start", "end"))


def records(spark: SparkSession, root: str) -> DataFrame:
    """One clean record per product, without storing what fails."""
    inputs = read_inputs(spark, root)
    return current_records(inputs, passing_items(inputs.assortment_items), passing_entries(inputs.library_documents))


def product_master(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One clean record per product; rows and documents that fail are stored with the reasons.

    Below ``folder`` the subfolders ``items``, ``entries`` and ``documents`` each hold
    ``passed`` and ``quarantine``.
    """
    folder = folder or scratch_dir(spark, "product-master")
    jobs.validate_assortment_items(spark, root, f"{folder}/items")
    jobs.quarantine_bad_library_documents(spark, root, f"{folder}/documents")
    readable = spark.read.schema(schemas.LIBRARY_DOCUMENTS).parquet(f"{folder}/documents/passed")
    failing = library.validate_entries(library.explode_entries(readable))[1]
    failing.write.parquet(f"{folder}/entries/quarantine")
    items = spark.read.schema(schemas.ASSORTMENT_ITEMS).parquet(f"{folder}/items/passed")
    return current_records(read_inputs(spark, root), items, passing_entries(readable))


def catalog_as_of(spark: SparkSession, root: str, days: Sequence[dt.date] = YEAR_ENDS) -> DataFrame:
    """The records as they stood at the end of each of ``days``, from the rows that had arrived by then."""
    inputs, arrivals = read_inputs(spark, root), read_arrivals(spark, root)
    dated = _dated(inputs, arrivals)
    entries = history.arriving(passing_entries(inputs.library_documents), arrivals, "library_documents", "doc_path")
    rows = _history(dated, passing_items(dated.assortment_items), entries)
    return as_records(history.on_days(rows, list(days)), "as_of")


def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """The products whose rows in the refreshed tools table changed on each day that brought input rows."""
    inputs, arrivals = read_inputs(spark, root), read_arrivals(spark, root)
    dated = _dated(inputs, arrivals)
    first = None
    for table in vars(dated).values():
        day = table.where(F.col("arrived") != F.lit(history.BEGINNING)).agg(F.min("arrived")).first()[0]
        first = min(filter(None, [first, day]), default=None)
    entries = history.arriving(library.explode_entries(inputs.library_documents), arrivals, "library_documents", "doc_path")
    rows = _history(dated, dated.assortment_items, entries)
    # Parsed and written again, equal JSON objects are equal texts.
    comparable = rows.withColumn("additional_info", F.to_json(F.parse_json("additional_info")))
    return history.changes(comparable, first or history.BEGINNING)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of each delivery's rows: rejected by the checks, superseded, or describing a product now.

    Every received row counts in exactly one of them, and the current rows of
    a vendor are as many as its product records.
    """
    inputs = read_inputs(spark, root)
    counted = lambda rows, key, name: rows.groupBy(F.col(key).alias("delivery")).agg(F.count(F.lit(1)).alias(name))

    def account(deliveries: DataFrame, key: str, received: DataFrame, failing: DataFrame, current: DataFrame, producer: str) -> DataFrame:
        joined = deliveries
        for rows, name in ((received, "received"), (failing, "rejected"), (current, "current")):
            joined = joined.join(counted(rows, key, name), "delivery", "left")
        joined = joined.fillna(0, ["received", "rejected", "current"])
        superseded = F.col("received") - F.col("rejected") - F.col("current")
        return joined.select(F.lit(producer).alias("producer"), "delivery", "readable", "received", "rejected", superseded.alias("superseded"), "current")

    items = inputs.assortment_items
    passing, failing = assortment.validate_items(items)
    files = items.select(F.col("source_file").alias("delivery"), F.lit(True).alias("readable")).distinct()
    package = account(files, "source_file", items, failing, assortment.latest_items(passing), schemas.PACKAGE_PRODUCER)

    entries = library.explode_entries(inputs.library_documents)
    good, bad = library.quarantine_documents(inputs.library_documents)
    documents = good.select(F.col("doc_path").alias("delivery"), F.lit(True).alias("readable")).unionByName(
        bad.select(F.col("doc_path").alias("delivery"), F.lit(False).alias("readable"))
    )
    passing, failing = library.validate_entries(entries)
    return package.unionByName(
        account(documents, "doc_path", entries, failing, library.latest_entries(passing), schemas.LIBRARY_PRODUCER)
    )


def closest_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """For each vendor A product the vendor B product of the same kind that is closest in size."""
    found = records(spark, root).select("producer", "product_id", "description", "diameter_mm", "length_mm")
    found = stored(found, "product-sizes")
    return sizes.closest_alternatives(
        found.where(F.col("producer") == schemas.PACKAGE_PRODUCER), found.where(F.col("producer") == schemas.LIBRARY_PRODUCER)
    )


def size_outliers(spark: SparkSession, root: str, least_score: float = 3.5) -> DataFrame:
    """Products whose diameter or length is far from what is usual for their description."""
    return sizes.size_outliers(records(spark, root), least_score)


def _described(spark: SparkSession, root: str) -> DataFrame:
    """Vendor A's products with the class of the item and the path of the file that describe them."""
    inputs = read_inputs(spark, root)
    items = assortment.latest_items(passing_items(inputs.assortment_items)).select("product_id", "gtc_generic_class_id", "p21_file_name")
    return items.join(latest_product_facts(inputs.product_files).select("p21_file_name", "path"), "p21_file_name", "left")


def tool_datasheets(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor A product's class path and every measured property of its file."""
    inputs, products = read_inputs(spark, root), _described(spark, root)
    names = jobs.flatten_names(spark, root).select("id", F.coalesce(F.nullif("description", F.lit("")), "id").alias("name"))
    chains = class_ancestry(inputs.gtc_classes).select(F.col("id").alias("gtc_generic_class_id"), F.posexplode("path").alias("depth", "id"))
    steps = F.sort_array(F.collect_list(F.struct("depth", "name")), asc=False)
    paths = chains.join(names, "id").groupBy("gtc_generic_class_id").agg(steps.getField("name").alias("class_path"))

    measured = numeric_properties(inputs.product_files, False, "position").groupBy("path", "label", "unit").agg(
        F.array_sort(F.collect_list(F.struct("position", "value"))).getField("value").alias("values")
    )
    sheets = measured.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("label", "unit", "values"))).alias("properties"))
    return products.join(paths, "gtc_generic_class_id", "left").join(sheets, "path", "left").select(
        "product_id", "path", F.coalesce("class_path", F.array().cast("array<string>")).alias("class_path"),
        F.coalesce("properties", F.array().cast(sheets.schema["properties"].dataType)).alias("properties"),
    )


def holders_for_tools(
    spark: SparkSession, root: str, holding: str = "tool holding", bore: str = "connection diameter", play_mm: float = 0.5
) -> DataFrame:
    """The vendor A holders that take each shank size among vendor B's tools, within ``play_mm``.

    Holders are products below a class named ``holding`` whose file gives the property ``bore``.
    """
    inputs = read_inputs(spark, root)
    geometry = F.try_variant_get(F.col("entry").getItem("geometry"), "$.SFDM", "variant")
    number = F.when(F.schema_of_variant(geometry).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(geometry, "$", "double"))
    entries = library.latest_entries(passing_entries(inputs.library_documents))
    unit = F.try_variant_get(F.col("entry").getItem("unit"), "$", "string")
    shanks = entries.select(to_millimetres(number, unit).alias("shank_mm")).where("shank_mm > 0").groupBy("shank_mm").agg(
        F.count(F.lit(1)).alias("tools")
    )
    named = jobs.pick_language(spark, root).where(F.array_contains("node_names", holding)).select("id")
    below = class_ancestry(inputs.gtc_classes).select(F.col("id").alias("gtc_generic_class_id"), F.explode("path").alias("id")).join(named, "id", "left_semi")
    bores = (
        numeric_properties(inputs.product_files, False, "position")
        .where((F.col("label") == bore) & (F.col("unit") == "mm") & F.col("value").isNotNull())
        .groupBy("path").agg(F.min_by("value", "position").alias("bore_mm"))
    )
    holders = _described(spark, root).join(below, "gtc_generic_class_id", "left_semi").join(bores, "path").select(F.col("product_id").alias("holder_id"), "bore_mm")
    return sizes.within_play(shanks, holders, play_mm)
