"""Vendor A assortment deliveries: completeness, versions, changes and checks.

A product appears in several deliveries, once per change; deliveries can
arrive late with older versions, and copies occur within a delivery.  Every
operator here partitions by ``product_id`` only, a key without hot values
(about two rows per product), and keeps whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.functions.ordering import reversed_text
from toolmerge.functions.timestamps import iso_utc
from toolmerge.schemas import ASSORTMENT_ITEMS, ITEM_FIELDS, ITEM_TIME_FIELDS

ALL_COLUMNS = [f.name for f in ASSORTMENT_ITEMS.fields]


def complete_items(items: DataFrame) -> DataFrame:
    """Items having all nine declared item fields (``""`` counts as present).

    ``source_file`` and ``delivered_at`` are not checked; copies are kept.
    """
    return items.dropna(how="any", subset=ITEM_FIELDS)


def distinct_items(items: DataFrame) -> DataFrame:
    """Rows repeated over all columns, once (NULL equals NULL)."""
    return items.distinct()


def change_time(items: DataFrame) -> Column:
    """The item's value-change timestamp read as UTC (NULL when unreadable)."""
    return iso_utc(items["p21_value_change_timestamp"])


def _text_order(columns: list[str]) -> list[Column]:
    return [F.col(c).cast("string").asc_nulls_first() for c in columns]


def version_order(items: DataFrame) -> Column:
    """A key that is greatest for a product's newest row; see :func:`latest_items`."""
    return F.struct(
        change_time(items).alias("changed"),
        F.col("delivered_at"),
        F.col("source_file"),
        *[reversed_text(F.col(c).cast("string")).alias(f"_{c}") for c in ALL_COLUMNS],
    )


def latest_items(items: DataFrame) -> DataFrame:
    """The newest version of each product, whatever order deliveries arrived in.

    Newest is the latest readable change timestamp (NULL earliest), then the
    later delivery, then the greater source file; remaining ties go to the row
    whose columns, as text with NULL first, are smallest.  One ``max_by``
    aggregate per product applies this rule and combines map-side, so a
    product with very many rows never lands whole in one task.
    """
    row = F.struct(*[F.col(c) for c in ALL_COLUMNS])
    picked = items.groupBy("product_id").agg(F.max_by(row, version_order(items)).alias("_row"))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in ALL_COLUMNS])


def late_deliveries(items: DataFrame) -> DataFrame:
    """Rows delivered after a newer version of the same product had arrived.

    Only rows with a readable change timestamp take part.  ``newest_seen`` is
    the latest change timestamp among the product's rows delivered strictly
    earlier; a row is late when that is strictly later than its own.  Rows
    are first reduced to one per product and delivery time (a combined
    aggregate), so the running maximum runs over deliveries, not rows, and
    its result is joined back to the rows.
    """
    dated = items.select(
        "product_id", "source_file", "delivered_at", change_time(items).alias("changed_at")
    ).where(F.col("changed_at").isNotNull())
    per_delivery = dated.groupBy("product_id", "delivered_at").agg(F.max("changed_at").alias("_newest"))
    earlier = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_micros("delivered_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = per_delivery.select(
        "product_id", "delivered_at", F.max("_newest").over(earlier).alias("newest_seen")
    ).where(F.col("newest_seen").isNotNull())
    return (
        dated.join(seen, ["product_id", "delivered_at"])
        .where(F.col("newest_seen") > F.col("changed_at"))
        .select("product_id", "source_file", "delivered_at", "changed_at", "newest_seen")
    )


def item_change_log(items: DataFrame) -> DataFrame:
    """Which item fields changed between consecutive versions of each product.

    Rows with a readable change timestamp, ordered per product by that
    timestamp, delivery time, source file and the item fields as text (NULL
    first).  An exact copy yields no changed field, so copies count once.

    The rows are range-partitioned on (product, ordering key), so a product
    with very many versions is spread over several partitions instead of one
    task.  Each row's predecessor is the previous row of its range partition;
    the first row of a partition takes the last row of the nearest earlier
    non-empty partition, carried over through a table of one row per
    partition.
    """
    dated = items.withColumn("_changed", change_time(items)).where(F.col("_changed").isNotNull())
    order = [
        F.col("product_id").asc_nulls_first(),
        F.col("_changed").asc(),
        F.col("delivered_at").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
        *_text_order(ITEM_FIELDS),
    ]
    fields = ["_changed", *ITEM_FIELDS]
    ranged = dated.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*order)
    with_prev = ranged.select(
        "_part", *fields,
        F.lag(F.struct(*fields)).over(within).alias("_prev"),
        F.row_number().over(within).alias("_n"),
    )
    last = ranged.groupBy("_part").agg(
        F.max_by(F.struct(*fields), F.struct(*_order_key_columns())).alias("_last")
    )
    carry = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    prev = F.when(F.col("_n") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    paired = with_prev.join(carry, "_part", "left").withColumn("_p", prev)
    same_product = F.col("_p").getField("product_id").eqNullSafe(F.col("product_id")) & F.col("_p").isNotNull()
    changed = F.array(
        *[F.when(~F.col(f).eqNullSafe(F.col("_p").getField(f)), F.lit(f)) for f in sorted(ITEM_FIELDS)]
    )
    return (
        paired.where(same_product)
        .select(
            "product_id",
            F.col("_p").getField("_changed").alias("from_changed_at"),
            F.col("_changed").alias("to_changed_at"),
            F.filter(changed, lambda x: x.isNotNull()).alias("changed_fields"),
        )
        .where(F.size("changed_fields") > 0)
    )


def _order_key_columns() -> list[Column]:
    """The change-log ordering as struct fields that sort the same way (NULL first)."""
    return [
        F.col("product_id"),
        F.col("_changed"),
        F.col("delivered_at"),
        F.col("source_file"),
        *[F.col(c).cast("string") for c in ITEM_FIELDS],
    ]


def item_problems(items: DataFrame) -> Column:
    """Sorted reasons why a row is not a clean item (empty array when clean)."""
    reasons = []
    for f in ITEM_FIELDS:
        reasons.append(F.when(F.col(f).isNull(), F.lit(f"missing:{f}")))
        reasons.append(F.when(F.col(f) == F.lit(""), F.lit(f"empty:{f}")))
    for f in ITEM_TIME_FIELDS:
        bad = (F.col(f) != F.lit("")) & iso_utc(F.col(f)).isNull()
        reasons.append(F.when(bad, F.lit(f"bad_time:{f}")))
    return F.array_sort(F.array_distinct(F.filter(F.array(*reasons), lambda r: r.isNotNull())))


def validate_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing rows unchanged, failing rows with reasons)."""
    checked = items.withColumn("reasons", item_problems(items))
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0).select("product_id", "source_file", "delivered_at", "reasons")
    return passing, failing
