"""Shared fixtures: a local Spark session and the landed test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (small tables with NULLs, copies and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from toolmerge.session import RECOMMENDED_CONF

TABLES = ["assortment_items", "gtc_classes", "product_files", "product_pictures", "library_documents", "library_images"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("toolmerge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="toolmerge-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh local folder for files a test writes."""
    return tempfile.mkdtemp(prefix="toolmerge-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the landed tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
