"""The corpus operators applied to landed tables, with production settings.

Each function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole
and returns one row per document, page, piece or turn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolmerge.llm import (
    context_tree, decontamination, filter_audit, html_text, packing, quality, roles, secrets, sharding, simhash, substrings,
)


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ten-word windows of benchmark items, and of which."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, root, "benchmark"))
    hit = decontamination.words_hit(F.col("passages"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document, by known form and by entropy."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.span_text(known), 256).alias("base_sha256"),
        secrets.span_text(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts, divergence from the language and the verdict for each document."""
    return quality.judge_documents(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    found = substrings.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return packing.pack(_table(spark, root, "documents"), tokenizer_file())


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document by a context tree and by word counts.

    One document in seven is held out of training.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    out = context_tree.held_out(F.col("doc_id"))
    scored = context_tree.score_documents(docs, ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def repaired_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with a legal order of turns, rendered as chat markup."""
    return roles.repair_conversations(_table(spark, root, "conversations"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard of each document and its place there; shards are nearly equal in bytes and keep copies together."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    placed = sharding.with_shard(docs, shards)
    rows = placed.select(
        "doc_id", sharding.document_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard"
    )
    return sharding.number_rows(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, per language."""
    sets = filter_audit.failure_sets(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return filter_audit.audit(sets, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
