"""Prepare a text corpus for training: filter, deduplicate, clean and pack documents.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)`` and
returns the documents that go on, with the columns of ``docs``; the last
returns the packed pieces.  ``run`` applies them to ``<root>/documents.parquet``
and writes each result to the shared scratch folder before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toolmerge.llm import decontamination, packing, quality, secrets, simhash
from toolmerge.llm.queries import tokenizer_file
from toolmerge.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages, and drop documents that mostly consist of them."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokenised documents into sequences, with the tokens of each piece."""
    return packing.pack(docs, tokenizer_file(), with_tokens=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmarks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed corpus of ``<root>/documents.parquet``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
