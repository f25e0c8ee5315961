"""Landed tables: one Parquet dataset per input, named ``<table>.parquet``.

Raw deliveries are often landed as tables first (one row per ``<item>``, per
class, per file, per decoded picture, per JSON document).  The jobs of this
package read either these tables or the raw files (see the sibling modules),
always with the declared schemas of :mod:`toolmerge.schemas`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from toolmerge import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table below ``root`` with its declared schema."""
    schema = schemas.LANDING[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The six inputs of the catalog, as DataFrames in their landed shapes."""

    assortment_items: DataFrame
    gtc_classes: DataFrame
    product_files: DataFrame
    product_pictures: DataFrame
    library_documents: DataFrame
    library_images: DataFrame


def read_inputs(spark: SparkSession, root: str) -> Inputs:
    """All six landed tables below ``root``."""
    return Inputs(**{name: read_table(spark, root, name) for name in schemas.LANDING})


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """When the rows of classes, pictures and tool libraries arrived."""
    return spark.read.schema(schemas.ARRIVALS).parquet(f"{root.rstrip('/')}/arrivals.parquet")
