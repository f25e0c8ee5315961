"""The incremental refresh against a one-shot build over the newest inputs."""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir
from toolmerge import schemas
from toolmerge.operators.assortment import latest_items
from toolmerge.operators.library import explode_entries, latest_entries
from toolmerge.operators.product_files import latest_product_facts
from toolmerge.plans.feeds import conform_library, conform_package, library_feed, package_feed, union_catalogs
from toolmerge.plans.refresh import CatalogStore, refresh_catalog
from toolmerge.session import checkpoint_root
from toolmerge.sources.landing import read_inputs


def expected_tools(inputs, entries=None):
    entries = latest_entries(explode_entries(inputs.library_documents)) if entries is None else entries
    facts = latest_product_facts(inputs.product_files)
    a = conform_package(
        package_feed(latest_items(inputs.assortment_items), inputs.gtc_classes, None, inputs.product_pictures,
                     facts=facts.select("path", "p21_file_name", "picture_names", "body_diameter", "body_length"))
    )
    b = conform_library(library_feed(None, inputs.library_images, entries=entries))
    return union_catalogs(a, b).select(*schemas.TOOLS_COLUMNS)


def test_refresh_equals_build_over_newest_inputs_and_reruns_are_no_ops(spark):
    inputs = read_inputs(spark, data_dir("odd"))
    store_root = f"{checkpoint_root(spark)}/test-refresh-{uuid.uuid4().hex}"
    got = refresh_catalog(spark, inputs, store_root, period="year")
    want = expected_tools(inputs)
    assert_same(spark_rows(got, schemas.TOOLS_COLUMNS), spark_rows(want, schemas.TOOLS_COLUMNS))
    versions = CatalogStore.at(spark, store_root).tools.committed()
    again = refresh_catalog(spark, inputs, store_root, period="year")
    assert CatalogStore.at(spark, store_root).tools.committed() == versions
    assert again.count() == got.count()


def new_root(spark):
    return f"{checkpoint_root(spark)}/test-refresh-{uuid.uuid4().hex}"


def test_refresh_redoes_a_step_that_stopped_half_way(spark):
    inputs = read_inputs(spark, data_dir("odd"))
    root = new_root(spark)
    early = dataclasses.replace(inputs, assortment_items=inputs.assortment_items.where(F.year("delivered_at") < 2023))
    refresh_catalog(spark, early, root)
    # The next run stopped after its first table.
    CatalogStore.at(spark, root).items.commit(latest_items(inputs.assortment_items), 1)
    resumed = refresh_catalog(spark, inputs, root)
    assert_same(spark_rows(resumed, schemas.TOOLS_COLUMNS), spark_rows(expected_tools(inputs), schemas.TOOLS_COLUMNS))


def test_any_split_of_all_inputs_gives_the_same_table(spark):
    """Every kind of input arrives in part with a later run, also rows of earlier years."""
    inputs = read_inputs(spark, data_dir("odd"))
    keys = {"assortment_items": "source_file", "product_files": "path", "library_documents": "doc_path", "gtc_classes": "id",
            "product_pictures": "origin", "library_images": "origin"}
    want = spark_rows(expected_tools(inputs), schemas.TOOLS_COLUMNS)
    for seed, period in ((1, None), (2, "year")):
        root = new_root(spark)
        for run in range(3):
            arrived = {n: getattr(inputs, n).where(F.pmod(F.xxhash64(F.col(k), F.lit(seed)), F.lit(3)) <= run) for n, k in keys.items()}
            got = refresh_catalog(spark, dataclasses.replace(inputs, **arrived), root, period)
        assert_same(spark_rows(got, schemas.TOOLS_COLUMNS), want)
