"""Keep a stored tools table current as deliveries arrive, restartably.

All six inputs are deliveries: assortment files, product files, tool libraries,
classes and the pictures of both vendors.  A run takes in what a ledger does not list yet, whatever its
date, in one step or in one per calendar period.  Each step:

1. appends its newest item per product, newest file issue per declared name and
   newest library entry per product to three stored tables.  Winners are
   chosen by content (change time, file time stamp, holder modification time), so a late,
   older version never replaces a newer one;
2. finds the products it touches: those delivered, and those whose file was
   re-issued or whose class or picture arrived;
3. rebuilds only those products' tools rows and appends them.  Reading the tools table
   keeps each product's rows of its last step.

All four tables are :class:`MergedTable`\\ s, so what a step writes follows its deliveries.
Stored tools rows name their picture; the pixels join when the table is read.
The ledger is written last: a step stopped half-way is done again, so the result has no
duplicate or lost rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toolmerge import schemas
from toolmerge.functions.library import text
from toolmerge.functions.names import image_base_name
from toolmerge.operators import joins
from toolmerge.operators.assortment import latest_items
from toolmerge.operators.library import explode_entries, latest_entries
from toolmerge.operators.product_files import newest_per_name, timed_facts
from toolmerge.plans.feeds import conform_library, conform_package, library_feed, package_feed
from toolmerge.session import stored
from toolmerge.sinks.merged import STEP, MergedTable
from toolmerge.sources.landing import Inputs

TIMED_FACTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("p21_file_name", T.StringType()),
        T.StructField("picture_names", T.ArrayType(T.StringType())),
        T.StructField("body_diameter", T.DoubleType()),
        T.StructField("body_length", T.DoubleType()),
    ]
)

ENTRIES = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("doc_path", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("doc_version", T.StringType()),
        T.StructField("entry", T.MapType(T.StringType(), T.VariantType())),
    ]
)

#: The tools table as stored: each picture's origin in place of the picture, and
#: one row without ``live`` for every product that a step rebuilt, even if nothing is left of it.
STORED_TOOLS = T.StructType(
    [
        *[T.StructField("image_origin", T.StringType()) if f.name == "image" else f for f in schemas.TOOLS.fields],
        T.StructField("live", T.BooleanType()),
    ]
)

#: Deliveries that a store has already taken in.
APPLIED = "kind string, file string, at timestamp, mark bigint"


def _last_rebuilt(rows: DataFrame) -> DataFrame:
    newest = F.max(STEP).over(Window.partitionBy("producer", "product_id"))
    return rows.withColumn("_newest", newest).where((F.col(STEP) == F.col("_newest")) & F.col("live"))


@dataclass
class CatalogStore:
    """The stored tables of a refreshed catalog below one root."""

    items: MergedTable
    facts: MergedTable
    entries: MergedTable
    tools: MergedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> CatalogStore:
        r = root.rstrip("/")
        return cls(
            items=MergedTable(spark, f"{r}/newest_items", schemas.ASSORTMENT_ITEMS, latest_items),
            facts=MergedTable(spark, f"{r}/newest_facts", TIMED_FACTS, lambda rows: newest_per_name(rows.drop(STEP))),
            entries=MergedTable(spark, f"{r}/newest_entries", ENTRIES, lambda rows: latest_entries(rows.drop(STEP))),
            tools=MergedTable(spark, f"{r}/tools", STORED_TOOLS, _last_rebuilt),
        )


def apply_step(store: CatalogStore, step: int, part: Inputs, inputs: Inputs) -> None:
    """Take the deliveries in ``part`` into the store as ``step``; ``inputs`` holds all classes and pictures so far."""
    store.items.commit(latest_items(part.assortment_items), step)
    store.facts.commit(newest_per_name(timed_facts(part.product_files)), step)
    delivered = explode_entries(part.library_documents).withColumn("product_id", text(F.col("entry"), "product-id"))
    store.entries.commit(latest_entries(delivered), step)
    items, facts, entries = store.items.read(), store.facts.read(), store.entries.read()

    def touch(rows: DataFrame, **values: DataFrame) -> DataFrame:
        """The ``rows`` that have, in some column, one of the values listed for it."""
        marked, found = rows, F.lit(False)
        for column, listed in values.items():
            key = listed.toDF("value").distinct().select(F.struct("value").alias(f"_{column}"))
            marked = marked.join(key, F.col(column) == F.col(f"_{column}.value"), "left")
            found = found | F.col(f"_{column}").isNotNull()
        return marked.where(found).select(*rows.columns)

    shown = joins.decodable(part.product_pictures).select(image_base_name(F.col("origin")).alias("name"))
    named = facts.select("p21_file_name", F.explode("picture_names").alias("name")).join(shown, "name", "left_semi")
    files = store.facts.step(step).select("p21_file_name").union(named.select("p21_file_name"))
    items = stored(
        touch(items, product_id=store.items.step(step).select("product_id"), p21_file_name=files, gtc_generic_class_id=part.gtc_classes.select("id")),
        "touched-items",
    )
    typed = entries.withColumn("tool_type", text(F.col("entry"), "type"))
    fragments = joins.label_fragments(part.library_images).select("_fragment")
    entries = stored(touch(typed, product_id=store.entries.step(step).select("product_id"), tool_type=fragments).drop("tool_type"), "touched-entries")

    known = facts.select("path", "p21_file_name", "picture_names", "body_diameter", "body_length")
    package = conform_package(package_feed(items, inputs.gtc_classes, None, inputs.product_pictures, facts=known, pixels=False))
    library = conform_library(library_feed(None, inputs.library_images, entries=entries.drop("product_id"), pixels=False))
    rows = package.unionByName(library).withColumns({"image_origin": F.col("image.origin"), "live": F.lit(True)}).drop("image")
    rebuilt = items.select(F.lit(schemas.PACKAGE_PRODUCER).alias("producer"), "product_id").union(
        entries.select(F.lit(schemas.LIBRARY_PRODUCER), "product_id")
    )
    store.tools.commit(rows.unionByName(rebuilt.withColumn("live", F.lit(False)), allowMissingColumns=True), step)


def refresh_catalog(spark: SparkSession, inputs: Inputs, store_root: str, period: str | None = None) -> DataFrame:
    """Apply every delivery not yet applied; return the stored tools table with its pictures.

    Deliveries are known by file and time, classes by their content and pictures by their origin, so whatever turns up late
    or in a later run is applied like any other.  ``period`` (such as ``"year"``) takes
    a long backlog in steps by delivery time, the undated inputs first.
    """
    store = CatalogStore.at(spark, store_root)
    ledger = f"{store_root.rstrip('/')}/applied_deliveries"
    _deliveries(inputs).limit(0).write.mode("append").parquet(ledger)  # so that it exists
    pending = _pending(inputs, stored(spark.read.schema(APPLIED).parquet(ledger).distinct(), "applied-deliveries"))
    for part in _steps(pending, period):
        # Recorded last: a run that stops before this does the same step again.
        new = stored(_deliveries(part), "new-deliveries")
        if new.isEmpty():
            continue
        tables = (store.items, store.facts, store.entries, store.tools)
        step = 1 + max((v for t in tables for v in t.committed()), default=-1)
        apply_step(store, step, part, inputs)
        new.write.mode("append").parquet(ledger)
    return with_pictures(store.tools.read(), inputs)


def _steps(pending: Inputs, period: str | None) -> list[Inputs]:
    """The pending deliveries at once, or split by ``period`` of their time."""
    if period is None:
        return [pending]
    items = pending.assortment_items.select(F.date_trunc(period, "delivered_at").alias("k"))
    files = pending.product_files.select(F.date_trunc(period, "modified_at").alias("k"))
    keys = [r.k for r in items.union(files).distinct().orderBy("k").collect()]  # one per period
    of = lambda table, column, key: table.where(F.date_trunc(period, column).eqNullSafe(F.lit(key)))
    parts = [
        replace(pending, assortment_items=of(pending.assortment_items, "delivered_at", k), product_files=of(pending.product_files, "modified_at", k))
        for k in keys
    ]
    undated = ["library_documents", "gtc_classes", "product_pictures", "library_images"]
    later = {name: getattr(pending, name).limit(0) for name in undated}
    first = replace(pending, assortment_items=pending.assortment_items.limit(0), product_files=pending.product_files.limit(0))
    return [first, *[replace(p, **later) for p in parts]]


def with_pictures(tools: DataFrame, inputs: Inputs) -> DataFrame:
    """Stored tools rows with the pictures they name, found by vendor and origin."""

    def folder(producer: str, pictures: DataFrame) -> DataFrame:
        found = joins.decodable(pictures)
        return found.select(F.lit(producer).alias("_producer"), F.col("origin").alias("_origin"), joins.image_struct().alias("image"))

    pictures = folder(schemas.PACKAGE_PRODUCER, inputs.product_pictures).unionByName(
        folder(schemas.LIBRARY_PRODUCER, inputs.library_images)
    )
    same = (tools["producer"] == pictures["_producer"]) & (tools["image_origin"] == pictures["_origin"])
    return tools.join(pictures, same, "left").select(*schemas.TOOLS_COLUMNS)


def _identified(inputs: Inputs) -> dict[str, tuple[str, list]]:
    """For each input the kind of its deliveries and what identifies one: file, time and content mark."""
    no_time, no_mark = F.lit(None).cast("timestamp"), F.lit(None).cast("bigint")
    return {
        "assortment_items": ("items", [F.col("source_file"), F.col("delivered_at"), no_mark]),
        "product_files": ("file", [F.col("path"), F.col("modified_at"), no_mark]),
        "library_documents": ("library", [F.col("doc_path"), no_time, no_mark]),
        "gtc_classes": ("class", [F.col("id"), no_time, F.xxhash64(*inputs.gtc_classes.columns)]),
        "product_pictures": ("picture", [F.col("origin"), no_time, no_mark]),
        "library_images": ("type picture", [F.col("origin"), no_time, no_mark]),
    }


def _deliveries(inputs: Inputs) -> DataFrame:
    """The identity of each delivery in ``inputs``, once."""
    found = None
    for name, (kind, (file, at, mark)) in _identified(inputs).items():
        rows = getattr(inputs, name).select(F.lit(kind).alias("kind"), file.alias("file"), at.alias("at"), mark.alias("mark"))
        found = rows if found is None else found.unionByName(rows)
    return found.distinct()


def _pending(inputs: Inputs, applied: DataFrame) -> Inputs:
    """The inputs without the deliveries already applied."""
    rest = {}
    for name, (kind, (file, at, mark)) in _identified(inputs).items():
        done = applied.where(F.col("kind") == kind).select(F.struct("file", "at", "mark").alias("_done"))
        same = (file == F.col("_done.file")) & at.eqNullSafe(F.col("_done.at")) & mark.eqNullSafe(F.col("_done.mark"))
        rest[name] = getattr(inputs, name).join(done, same, "left_anti")
    return replace(inputs, **rest)
