"""Searches over the unified tools table.

Searches are filters: they add no shuffle and, run on the stored Parquet
table, the keyword filter reaches the scan as a pushed-down predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.functions.keywords import has_any_keyword
from toolmerge.operators.reports import diameter_mm, length_mm

DEFAULT_KEYWORDS = ("drill", "flat")


def search_keyword(tools: DataFrame, keyword: str = "drill") -> DataFrame:
    """Rows whose description contains ``keyword`` anywhere (case-sensitive)."""
    return tools.where(F.col("description").contains(keyword))


def search_any_keyword(tools: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Rows whose description has some keyword as a whole space-separated token."""
    return tools.where(has_any_keyword(F.col("description"), list(keywords)))


def search_max_diameter(tools: DataFrame, bound_mm: float = 50.0) -> DataFrame:
    """Rows whose diameter in millimetres is at most ``bound_mm``, with that value."""
    return tools.withColumn("diameter_mm", diameter_mm()).where(F.col("diameter_mm") <= F.lit(float(bound_mm)))


def search_min_length(tools: DataFrame, bound_mm: float = 50.0) -> DataFrame:
    """Rows whose body length in millimetres is at least ``bound_mm``, with that value."""
    return tools.withColumn("body_length_mm", length_mm()).where(F.col("body_length_mm") >= F.lit(float(bound_mm)))


def search_keywords_and_diameter(
    tools: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, bound_mm: float = 50.0
) -> DataFrame:
    """Rows matching some keyword whose diameter is at most ``bound_mm`` millimetres."""
    return search_max_diameter(search_any_keyword(tools, keywords), bound_mm)


def search_by_size(
    tools: DataFrame, min_diameter_mm: float = 6.0, max_diameter_mm: float = 12.0, min_length_mm: float = 30.0
) -> DataFrame:
    """Rows with a diameter in a millimetre window and a long enough body."""
    return (
        tools.withColumn("diameter_mm", diameter_mm())
        .withColumn("body_length_mm", length_mm())
        .where(
            (F.col("diameter_mm") >= F.lit(float(min_diameter_mm)))
            & (F.col("diameter_mm") <= F.lit(float(max_diameter_mm)))
            & (F.col("body_length_mm") >= F.lit(float(min_length_mm)))
        )
    )
