"""Reports over the unified tools table.

Every report is a grouped aggregate with partial (map-side) aggregation, so
hot groups such as a description holding a third of all rows are combined
before the shuffle.  Sizes stay in each row's own unit unless a report says
millimetres, in which case inch rows are converted by :func:`to_millimetres`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.functions.keywords import keyword_overlap
from toolmerge.functions.units import INCHES, to_millimetres
from toolmerge.schemas import LIBRARY_PRODUCER, PACKAGE_PRODUCER, TOOLS_COLUMNS
from toolmerge.session import ensure_checkpoint_dir


def diameter_mm():
    """The row's body diameter in millimetres."""
    return to_millimetres(F.col("body_diameter"), F.col("unit_system"))


def length_mm():
    """The row's body length in millimetres."""
    return to_millimetres(F.col("body_length"), F.col("unit_system"))


def diameter_range_by_description(tools: DataFrame, in_mm: bool = False, with_avg: bool = False) -> DataFrame:
    """Largest and smallest diameter and the row count per description.

    The NULL description and groups without any diameter are left out; the
    count includes rows without a diameter and picture fan-out rows.
    """
    d = diameter_mm() if in_mm else F.col("body_diameter")
    suffix = "_mm" if in_mm else ""
    aggs = [F.max(d).alias(f"max_diameter{suffix}"), F.min(d).alias(f"min_diameter{suffix}")]
    if with_avg:
        aggs.append(F.avg(d).alias(f"avg_diameter{suffix}"))
    aggs.append(F.count(F.lit(1)).alias("tool_count"))
    return (
        tools.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(*aggs)
        .where(F.col(f"max_diameter{suffix}").isNotNull())
    )


def count_by_diameter(tools: DataFrame, in_mm: bool = False) -> DataFrame:
    """Rows per diameter, listed once for each unit system having that diameter.

    The count spans all units, so it repeats per unit and must not be summed.
    One aggregate per (diameter, unit) and a window over those few rows
    replace a self-join of the table.
    """
    name = "diameter_mm" if in_mm else "body_diameter"
    d = diameter_mm() if in_mm else F.col("body_diameter")
    per_unit = tools.select(d.alias(name), "unit_system").where(F.col(name).isNotNull()).groupBy(name, "unit_system").count()
    total = F.sum("count").over(Window.partitionBy(name))
    return per_unit.select(name, total.alias("count"), "unit_system")


def join_group_counts(tools: DataFrame) -> DataFrame:
    """Each row with a diameter and the number of rows sharing that diameter.

    The narrow rows are checkpointed once, counted per diameter (a combined
    aggregate, so a very common diameter is one row per partition) and the
    small counts joined back.  A window over the diameter would put every
    row of a common diameter into one task.
    """
    ensure_checkpoint_dir(tools.sparkSession)
    rows = (
        tools.where(F.col("body_diameter").isNotNull())
        .select("producer", "product_id", "unit_system", "body_diameter")
        .checkpoint()
    )
    counts = rows.groupBy("body_diameter").agg(F.count(F.lit(1)).alias("diameter_count"))
    return rows.join(counts, "body_diameter").select(
        "producer", "product_id", "unit_system", "body_diameter", "diameter_count"
    )


def diameter_percentiles_by_description(tools: DataFrame, accuracy: int = 10000, in_mm: bool = False) -> DataFrame:
    """Approximate median and 90th percentile diameter per description.

    ``percentile_approx`` keeps a bounded sketch per group, so its rank error
    is at most ``1 / accuracy`` of the group size; the default is well within
    one percent.  ``in_mm`` converts inch sizes first.
    """
    d = diameter_mm() if in_mm else F.col("body_diameter")
    return (
        tools.where(F.col("description").isNotNull() & F.col("body_diameter").isNotNull())
        .groupBy("description")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx(d, [0.5, 0.9], accuracy).alias("_p"),
        )
        .select("description", "n_values", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    )


def diameter_histogram_mm(tools: DataFrame, width: float = 5.0) -> DataFrame:
    """Rows per producer and fixed-width millimetre bucket of the diameter."""
    d = diameter_mm()
    bucket = (F.floor(d / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return (
        tools.where(F.col("body_diameter").isNotNull())
        .groupBy("producer", bucket.alias("bucket_from"))
        .agg(F.count(F.lit(1)).alias("tools"))
    )


def ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    A top-k keeps only ``k`` rows per partition before a single small merge,
    so no task holds more than ``k`` rows per input partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_descriptions_by_count(tools: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common descriptions, ties by description text."""
    counts = tools.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("tool_count")
    )
    order = [F.col("tool_count").desc(), F.col("description").asc()]
    return ranked(counts, order, k).select("rank", "description", "tool_count")


def keyword_overlap_by_description(tools: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """How many keywords each distinct non-NULL description has as whole tokens."""
    return (
        tools.where(F.col("description").isNotNull())
        .select("description")
        .distinct()
        .select("description", keyword_overlap(F.col("description"), keywords).cast("int").alias("overlap"))
    )


def keyword_ranked_search(tools: DataFrame, keywords: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` descriptions sharing most keywords, with their row counts."""
    counts = tools.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("tools")
    )
    scored = counts.select(
        "description", keyword_overlap(F.col("description"), keywords).cast("int").alias("overlap"), "tools"
    ).where(F.col("overlap") >= 1)
    order = [F.col("overlap").desc(), F.col("description").asc()]
    return ranked(scored, order, k).select("rank", "description", "overlap", "tools")


def unit_mix_by_producer(tools: DataFrame) -> DataFrame:
    """Rows and distinct products per producer and unit system."""
    return tools.groupBy("producer", "unit_system").agg(
        F.count(F.lit(1)).alias("tools"),
        F.count_distinct("product_id").alias("products"),
    ).withColumn("converted", F.coalesce(F.col("unit_system") == F.lit(INCHES), F.lit(False)))


def missing_size_report(tools: DataFrame) -> DataFrame:
    """Per producer: rows, and rows lacking a diameter, a length or both."""
    no_d = F.col("body_diameter").isNull()
    no_l = F.col("body_length").isNull()
    return tools.groupBy("producer").agg(
        F.count(F.lit(1)).alias("tools"),
        F.count_if(no_d).alias("no_diameter"),
        F.count_if(no_l).alias("no_length"),
        F.count_if(no_d & no_l).alias("no_size"),
    )


def image_coverage_report(tools: DataFrame) -> DataFrame:
    """Per producer: products, products with a picture, with several, picture rows.

    Products are first reduced to one row each (a pre-aggregation by product),
    then counted per producer.
    """
    per_product = (
        tools.where(F.col("product_id").isNotNull())
        .groupBy("producer", "product_id")
        .agg(
            F.count_if(F.col("image").isNotNull()).alias("image_rows"),
            F.count_distinct("image_name").alias("names"),
        )
    )
    return per_product.groupBy("producer").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("image_rows") > 0).alias("with_image"),
        F.count_if(F.col("names") >= 2).alias("multi_image"),
        F.sum("image_rows").cast("bigint").alias("image_rows"),
    )


def cross_vendor_diameter_overlap(tools: DataFrame, a: str = PACKAGE_PRODUCER, b: str = LIBRARY_PRODUCER) -> DataFrame:
    """Millimetre diameters offered by both producers, with each one's row count."""
    counts = (
        tools.where(F.col("body_diameter").isNotNull())
        .groupBy(diameter_mm().alias("diameter_mm"))
        .agg(
            F.count_if(F.col("producer") == F.lit(a)).alias(f"{a}_tools"),
            F.count_if(F.col("producer") == F.lit(b)).alias(f"{b}_tools"),
        )
    )
    return counts.where((F.col(f"{a}_tools") > 0) & (F.col(f"{b}_tools") > 0))


def catalog_freshness_by_producer(tools: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Per producer: oldest and newest date, undated rows and rows older than ``cutoff``."""
    cutoff = cutoff or dt.datetime(2024, 1, 1)
    limit = F.lit(cutoff.strftime("%Y-%m-%dT%H:%M:%S+00:00")).cast("timestamp")
    return tools.groupBy("producer").agg(
        F.min("modified_date").alias("oldest"),
        F.max("modified_date").alias("newest"),
        F.count_if(F.col("modified_date").isNull()).alias("undated"),
        F.count_if(F.col("modified_date") < limit).alias("stale"),
    )


def tool_row_fanout(tools: DataFrame) -> DataFrame:
    """Products occupying several rows, with pictures, dates and exact copies counted.

    Two combined aggregates instead of several distinct counts: rows are first
    counted per (product, whole-row digest), then per product.  The digest
    is a SHA-256 over the row's JSON with the picture named by its origin, so no
    pixels are read.  A product's distinct rows are
    few (files x pictures), so the small sets of picture names and dates
    collected per product stay small.
    """
    row = F.struct(*[F.col(c) for c in TOOLS_COLUMNS if c != "image"], F.col("image.origin").alias("origin"))
    per_row = (
        tools.where(F.col("product_id").isNotNull())
        .select("producer", "product_id", "image_name", "modified_date", F.sha2(F.to_json(row), 256).alias("_digest"))
        .groupBy("producer", "product_id", "_digest", "image_name", "modified_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_row.groupBy("producer", "product_id")
        .agg(
            F.sum("_rows").alias("tools"),
            F.size(F.collect_set("image_name")).cast("bigint").alias("images"),
            F.size(F.collect_set("modified_date")).cast("bigint").alias("versions"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .where(F.col("tools") >= 2)
        .select("producer", "product_id", F.col("tools").cast("bigint"), "images", "versions",
                (F.col("tools") - F.col("_distinct")).cast("bigint").alias("identical_rows"))
    )
