"""Vendor B tool libraries: documents, entries, checks and newest entries.

A document is one multi-line JSON text ``{"version": ..., "data": [...]}``.
Its entries are first read as raw texts and then parsed one by one as
``map<string, variant>``, so unknown fields survive into ``additional_info``
without schema inference, and an unreadable entry costs only its own fields.
Each document is parsed in its own row; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolmerge.functions import library as lib
from toolmerge.schemas import LIBRARY_MAPPED_FIELDS

#: What a document is read as: the version as text, every entry as its own JSON text.
DOCUMENT_SCHEMA = "version string, data array<string>"

#: Only texts that are JSON by the standard are read.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Fields the tools table needs from an entry, with their JSON paths.
CHECKED_FIELDS = [
    ("product-id", "product-id", "$"),
    ("type", "type", "$"),
    ("unit", "unit", "$"),
    ("holder.last_modified", "holder", "$.last_modified"),
    ("geometry.DC", "geometry", "$.DC"),
    ("geometry.LCF", "geometry", "$.LCF"),
]


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one complete, valid JSON value.

    JSON readers stop after the first value, so the text is wrapped as
    ``[text, marker]``: it has two elements, the marker last, only when the
    text is one valid value with nothing after it (any syntax error, extra
    value or early closing bracket hides or moves the marker).
    The marker is a hash of the text, so the text cannot forge it.
    """
    marker = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), marker, F.lit("]"))
    elements = F.from_json(wrapped, "array<string>", STRICT_JSON)
    return F.coalesce(F.array_position(elements, marker) == 2, F.lit(False))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``valid_json``, ``is_object``, ``version`` and ``data`` to each document.

    ``data`` holds the raw text of every element (NULL for a JSON null).
    """
    text = F.col("doc_text")
    read = docs.select(
        "doc_path",
        "doc_text",
        is_single_json_value(text).alias("valid_json"),
        F.from_json(text, DOCUMENT_SCHEMA, STRICT_JSON).alias("_parsed"),
    )
    is_object = F.col("valid_json") & F.regexp_like(text, F.lit(r"^[\s]*\{"))
    return read.select(
        "doc_path",
        "doc_text",
        "valid_json",
        is_object.alias("is_object"),
        F.when(is_object, F.col("_parsed.version")).alias("version"),
        F.when(is_object, F.col("_parsed.data")).alias("data"),
    )


def parse_entry(raw: Column) -> Column:
    """One entry's raw text as ``map<string, variant>``; NULL unless it is an object.

    An entry that is no variant as a whole, such as one with a repeated key in
    a nested object, is read field by field: only the unreadable field is left
    as plain text.
    """
    whole = F.from_json(raw, "map<string, variant>", STRICT_JSON)
    texts = F.from_json(raw, "map<string, string>", STRICT_JSON)
    by_field = F.transform_values(
        texts,
        lambda _, v: F.coalesce(F.when(F.regexp_like(v, F.lit(r"^[\[{]")), F.try_parse_json(v)), v.cast("variant")),
    )
    return F.coalesce(whole, by_field)


def scan_summary(docs: DataFrame) -> DataFrame:
    """One row per document: whether it parsed, its version and entry count."""
    parsed = parse_documents(docs)
    return parsed.select(
        "doc_path",
        F.col("is_object").alias("parsed"),
        "version",
        F.when(F.col("data").isNotNull(), F.size("data")).cast("bigint").alias("entries"),
    )


def quarantine_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into (readable ones, failing ones with a reason).

    ``not_json`` when the text is not one valid JSON value; ``no_data`` when it
    is not an object or has no ``data`` array.
    """
    parsed = parse_documents(docs)
    reason = (
        F.when(~F.col("valid_json"), F.lit("not_json"))
        .when(~F.col("is_object") | F.col("data").isNull(), F.lit("no_data"))
    )
    checked = parsed.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select("doc_path", "doc_text")
    bad = checked.where(F.col("reason").isNotNull()).select(
        "doc_path", "reason", F.octet_length("doc_text").cast("bigint").alias("text_bytes")
    )
    return good, bad


def explode_entries(docs: DataFrame) -> DataFrame:
    """One row per element of each parsed document's ``data`` array.

    Columns ``doc_path``, ``position`` (0-based), ``doc_version`` and ``entry``
    (the open-ended ``map<string, variant>``, NULL for an element that is no
    object).  Unparsed documents and empty or missing arrays give no rows;
    identical entries stay separate rows.

    The elements keep their JSON type, so a text that looks like an object
    stays a text.  Only a document with a repeated key is read element by element.

    The outer explode keeps filters on the result above it, so that no
    document is parsed a second time for a filter pushed to the scan.
    """
    typed = F.from_json("doc_text", "data array<variant>", STRICT_JSON).getField("data")
    whole = F.transform(typed, lambda e: F.try_variant_get(e, "$", "map<string, variant>"))
    exploded = parse_documents(docs).select(
        "doc_path",
        F.col("version").alias("doc_version"),
        F.posexplode_outer(F.when(F.col("data").isNotNull(), F.coalesce(whole, F.transform("data", parse_entry)))).alias("position", "entry"),
    )
    return exploded.where(F.col("position").isNotNull()).select(
        "doc_path", F.col("position").cast("int").alias("position"), "doc_version", "entry"
    )


def entry_columns(entry: Column) -> list[Column]:
    """The mapped fields of an entry, lifted to typed top-level columns."""
    return [
        lib.text(entry, "product-id").alias("product_id"),
        lib.text(entry, "product-link").alias("product_link"),
        lib.text(entry, "type").alias("tool_type"),
        lib.text(entry, "unit").alias("unit"),
        lib.text(entry, "GRADE").alias("grade"),
        lib.nested(entry, "holder", "$.last_modified", "bigint").alias("last_modified_ms"),
        lib.nested(entry, "geometry", "$.DC", "double").alias("dc"),
        lib.nested(entry, "geometry", "$.LCF", "double").alias("lcf"),
    ]


def project_nested(entries: DataFrame) -> DataFrame:
    """Entries with their nested and hyphen-named fields as plain columns."""
    return entries.select("doc_path", "position", *entry_columns(F.col("entry")))


def residual(entry: Column) -> Column:
    """The entry minus the ten mapped or unwanted fields."""
    return lib.without_fields(entry, LIBRARY_MAPPED_FIELDS)


def residual_json(entry: Column) -> Column:
    """What remains of an entry, as JSON text (nested objects kept whole)."""
    return F.to_json(residual(entry))


def entry_problems(entry: Column) -> Column:
    """Sorted reasons why an entry lacks what the tools table needs."""
    reasons = []
    for name, top, path in CHECKED_FIELDS:
        value = F.try_variant_get(lib.field(entry, top), path, "variant") if path != "$" else lib.field(entry, top)
        reasons.append(F.when(lib.is_missing(value), F.lit(f"missing:{name}")))
        reasons.append(F.when(~lib.is_missing(value) & lib.is_empty_text(value), F.lit(f"empty:{name}")))
    return F.array_sort(F.filter(F.array(*reasons), lambda r: r.isNotNull()))


def validate_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into (passing entries unchanged, failing ones with reasons)."""
    checked = entries.withColumn("reasons", entry_problems(F.col("entry")))
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0).select(
        "doc_path", "position", lib.text(F.col("entry"), "product-id").alias("product_id"), "reasons"
    )
    return passing, failing


def entry_order() -> Column:
    """A key that is greatest for a product's newest entry; see :func:`latest_entries`."""
    modified = lib.nested(F.col("entry"), "holder", "$.last_modified", "bigint")
    return F.struct(modified.alias("modified"), F.col("doc_path"), F.col("position"))


def latest_entries(entries: DataFrame) -> DataFrame:
    """The newest entry of each product across all documents.

    Entries without a ``product-id`` (absent, null or ``""``) take no part.
    Newest is the greatest holder ``last_modified`` (absent lowest), then the
    greater document path, then the greater position.  One ``max_by``
    aggregate per product picks it, combining map-side.  Returns the entries'
    columns for the chosen ones.
    """
    columns = entries.columns
    keyed = entries.withColumn("_pid", lib.text(F.col("entry"), "product-id")).where(
        F.col("_pid").isNotNull() & (F.col("_pid") != F.lit(""))
    )
    picked = keyed.groupBy("_pid").agg(F.max_by(F.struct(*[F.col(c) for c in columns]), entry_order()).alias("_row"))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in columns])
