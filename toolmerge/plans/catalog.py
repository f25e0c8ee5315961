"""The end-to-end catalog run: build, store, then report and search the stored table.

The tools table is written once as Parquet and every report and search reads
that stored table back, so the raw inputs are parsed and joined only once
however many outputs follow, and the searches' filters reach the Parquet
scan.  Every output goes to a new path below one output root; an existing
path is an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolmerge import schemas
from toolmerge.operators import reports, search
from toolmerge.plans.feeds import build_tools
from toolmerge.sinks.files import read_parquet, write_csv, write_parquet
from toolmerge.sources.landing import Inputs, read_inputs


@dataclass(frozen=True)
class CatalogOutputs:
    """Paths written by :func:`run_catalog`, named for what they hold."""

    tools: str
    diameter_range_by_description: str
    vendor_a_counts_by_diameter: str
    drill_or_flat_tools: str
    tools_at_most_50mm: str


def output_paths(out_root: str, max_diameter_mm: float = 50.0) -> CatalogOutputs:
    root = out_root.rstrip("/")
    return CatalogOutputs(
        tools=f"{root}/tools",
        diameter_range_by_description=f"{root}/diameter_range_by_description",
        vendor_a_counts_by_diameter=f"{root}/vendor_a_counts_by_diameter",
        drill_or_flat_tools=f"{root}/drill_or_flat_tools",
        tools_at_most_50mm=f"{root}/tools_at_most_{max_diameter_mm:g}mm",
    )


def run_catalog(
    spark: SparkSession,
    inputs: Inputs,
    out_root: str,
    keywords: tuple[str, ...] = ("drill", "flat"),
    max_diameter_mm: float = 50.0,
    by_producer: bool = False,
) -> DataFrame:
    """Build and store the tools table, export two reports and two searches as CSV.

    Returns the stored tools table as read back from Parquet.
    """
    paths = output_paths(out_root, max_diameter_mm)
    write_parquet(build_tools(inputs), paths.tools, by_producer=by_producer)
    stored = read_parquet(spark, paths.tools, schemas.TOOLS)
    write_csv(reports.diameter_range_by_description(stored), paths.diameter_range_by_description)
    vendor_a = stored.where(F.col("producer") == F.lit(schemas.PACKAGE_PRODUCER))
    write_csv(reports.count_by_diameter(vendor_a), paths.vendor_a_counts_by_diameter)
    write_csv(search.search_any_keyword(stored, keywords), paths.drill_or_flat_tools)
    write_csv(search.search_max_diameter(stored, max_diameter_mm), paths.tools_at_most_50mm)
    return stored


def catalog_from_landing(spark: SparkSession, input_root: str, out_root: str, **kwargs) -> DataFrame:
    """:func:`run_catalog` over the six landed tables below ``input_root``."""
    return run_catalog(spark, read_inputs(spark, input_root), out_root, **kwargs)
