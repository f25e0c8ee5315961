"""The corpus pipeline on small made-up tables, with odd rows and columns that clash with findings."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_odd_rows_and_clashing_columns(spark, corpus, prose, scratch):
    item = prose(77, 14)
    spark.createDataFrame([("i1", item), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [prose(k, 120) for k in range(12)]
    texts = [*clean, clean[3], None, "", prose(50, 100) + f" {item} end", prose(60, 80) + " password=made-Up-123 end"]
    docs = corpus(texts, {"n_words": F.lit("mine"), "secrets": F.lit(1), "passages": F.lit(None).cast("int")})
    for given, kept in ((docs, {*range(12), 15, 16}), (docs.limit(0), set())):
        found = given
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, found, scratch)
            assert found.columns == docs.columns
        rows = {r.doc_id: r for r in found.collect()}
        assert set(rows) == kept and {r.n_words for r in rows.values()} <= {"mine"}
        if kept:
            assert item not in rows[15].text and "made-Up" not in rows[16].text
            assert all(rows[k].text == clean[k] for k in range(12))
        packed = corpus_pipeline.STAGES[-1][1](spark, found, scratch)
        assert {r.doc_id for r in packed.select("doc_id").collect()} == kept
