"""Declared schemas for every input and for the unified ``tools`` table.

Nothing in this package relies on schema inference: ids and versions stay
text (``007`` and ``1.10`` are kept as written), timestamps are parsed by our
own rules, and the open-ended library entries are read as maps of variants.
"""

from pyspark.sql import types as T

#: One ``<item>`` of an assortment delivery, as landed (all item fields text).
ASSORTMENT_ITEMS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("gtc_generic_class_id", T.StringType()),
        T.StructField("gtc_vendor_class_id", T.StringType()),
        T.StructField("p21_value_change_timestamp", T.StringType()),
        T.StructField("p21_structure_change_timestamp", T.StringType()),
        T.StructField("p21_file_name", T.StringType()),
        T.StructField("p21_file_url", T.StringType()),
        T.StructField("gtc_generic_version", T.StringType()),
        T.StructField("unit_system", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

#: The nine fields an ``<item>`` element must carry to be complete.
ITEM_FIELDS = [
    "product_id",
    "gtc_generic_class_id",
    "gtc_vendor_class_id",
    "p21_value_change_timestamp",
    "p21_structure_change_timestamp",
    "p21_file_name",
    "p21_file_url",
    "gtc_generic_version",
    "unit_system",
]

#: The two item fields holding ISO timestamps as text.
ITEM_TIME_FIELDS = ["p21_value_change_timestamp", "p21_structure_change_timestamp"]

#: Fields read from a delivered assortment XML file (timestamps still text).
ASSORTMENT_XML = T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])

LANGUAGE_STRINGS = T.StructType(
    [
        T.StructField(
            "string_with_language",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("language", T.StringType()),
                        T.StructField("string_value", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

#: One ``<gtc_class>`` of the class hierarchy.
GTC_CLASSES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("modified_date", T.StringType()),
        T.StructField("node_name", LANGUAGE_STRINGS),
        T.StructField("preferred_name", LANGUAGE_STRINGS),
    ]
)

#: One whole P21 product file.
PRODUCT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

#: One picture file as an image reader decodes it (-1 sizes when undecodable).
PICTURES = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

#: One vendor B tool library, the whole JSON text of the document.
LIBRARY_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_path", T.StringType()),
        T.StructField("doc_text", T.StringType()),
    ]
)

#: When one row of a table without a time of its own arrived; ``ref`` is the row's first column.
ARRIVALS = T.StructType(
    [
        T.StructField("ref", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

#: Landed tables by name.
LANDING = {
    "assortment_items": ASSORTMENT_ITEMS,
    "gtc_classes": GTC_CLASSES,
    "product_files": PRODUCT_FILES,
    "product_pictures": PICTURES,
    "library_documents": LIBRARY_DOCUMENTS,
    "library_images": PICTURES,
}

#: Spark's image struct, as carried in the ``tools`` table.
IMAGE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

#: The unified tools table: one row per product and matching picture.
TOOLS = T.StructType(
    [
        T.StructField("file_url", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("unit_system", T.StringType()),
        T.StructField("modified_date", T.TimestampType()),
        T.StructField("parent_class", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("body_diameter", T.DoubleType()),
        T.StructField("body_length", T.DoubleType()),
        T.StructField("image", IMAGE),
        T.StructField("image_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("additional_info", T.StringType()),
    ]
)

TOOLS_COLUMNS = [f.name for f in TOOLS.fields]

#: Library entry fields that are mapped to tools columns or unwanted; whatever
#: else an entry holds is kept as JSON in ``additional_info``.
LIBRARY_MAPPED_FIELDS = [
    "guid",
    "type",
    "unit",
    "GRADE",
    "holder",
    "product-id",
    "product-link",
    "post-process",
    "start-values",
    "vendor",
]

#: Default producer names of the two feeds.
PACKAGE_PRODUCER = "vendor_a"
LIBRARY_PRODUCER = "vendor_b"
