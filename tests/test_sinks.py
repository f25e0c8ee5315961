"""Round trips through the Parquet and CSV sinks, and the end-to-end run's outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir
from toolmerge import schemas
from toolmerge.operators import reports, search
from toolmerge.plans import jobs
from toolmerge.plans.catalog import catalog_from_landing, output_paths
from toolmerge.sinks.files import csv_safe, csv_schema, read_csv, read_parquet, write_csv, write_parquet


def awkward_tools(spark):
    image = (("file:///p/a b.jpg", 1, 2, 3, 16, bytes([0, 1, 255])),)
    # Text values made up for the test: quotes, commas, newlines, padding, empty and NULL.
    rows = [
        ("u,1", " 007 ", "", dt.datetime(2023, 11, 14, 22, 13, 20, 123456), '[A, "B"]', "line1\nline2", 1.1, None,
         image[0], "a b.jpg", "1.10", "vendor_a", '{"k":"v, \\"w\\""}'),
        (None, "", None, None, "", "", None, 2.5e-7, None, None, None, "vendor_b", None),
        ("\\N", "\\\\N", None, None, "N", "\\N\n", None, None, None, None, "\\", "vendor_b", None),
        ("\\N-like", "x", "inches", dt.datetime(1970, 1, 1), "\t", " drill ", 0.1 + 0.2, 76.19999999999999, None, "", "", "vendor_b", "{}"),
    ]
    return spark.createDataFrame(rows, schemas.TOOLS)


def test_csv_round_trip_keeps_values_and_refuses_an_existing_path(spark, scratch):
    df = awkward_tools(spark)
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, csv_schema(df.schema))
    expected = csv_safe(df)
    assert_same(spark_rows(back, expected.columns), spark_rows(expected, expected.columns))
    assert os.path.exists(path) and not any(f.endswith(".csv") and open(os.path.join(path, f)).read().startswith("file_url")
                                            for f in os.listdir(path))
    with pytest.raises(AnalysisException):
        write_csv(df, path)


def test_parquet_round_trip_with_and_without_producer_folders(spark, scratch):
    df = awkward_tools(spark)
    for by_producer in (False, True):
        path = os.path.join(scratch, f"pq-{by_producer}")
        write_parquet(df, path, by_producer=by_producer)
        back = read_parquet(spark, path, schemas.TOOLS)
        assert_same(spark_rows(back, schemas.TOOLS_COLUMNS), spark_rows(df, schemas.TOOLS_COLUMNS))
        with pytest.raises(AnalysisException):
            write_parquet(df, path)
        write_parquet(df, path, mode="overwrite", by_producer=by_producer)
    assert os.path.isdir(os.path.join(scratch, "pq-True", "producer=vendor_b"))


def test_end_to_end_outputs_equal_the_queries_on_stored_tools(spark, scratch):
    root = data_dir("odd")
    out = os.path.join(scratch, "run")
    stored = catalog_from_landing(spark, root, out)
    assert_same(spark_rows(stored, schemas.TOOLS_COLUMNS), spark_rows(jobs.tools(spark, root), schemas.TOOLS_COLUMNS))
    paths = output_paths(out)
    assert jobs.stored_tools(spark, paths.tools).count() == stored.count()
    vendor_a = stored.where(F.col("producer") == "vendor_a")
    for path, df in [
        (paths.diameter_range_by_description, reports.diameter_range_by_description(stored)),
        (paths.vendor_a_counts_by_diameter, reports.count_by_diameter(vendor_a)),
        (paths.drill_or_flat_tools, search.search_any_keyword(stored, ["drill", "flat"])),
        (paths.tools_at_most_50mm, search.search_max_diameter(stored, 50.0)),
    ]:
        safe = csv_safe(df)
        back = read_csv(spark, path, csv_schema(df.schema))
        assert_same(spark_rows(back, safe.columns), spark_rows(safe, safe.columns))
    assert paths.tools_at_most_50mm.endswith("tools_at_most_50mm")
    with pytest.raises(AnalysisException):
        catalog_from_landing(spark, root, out)
