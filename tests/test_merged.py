"""The table that appends steps and merges them on reading."""

from __future__ import annotations

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from toolmerge.session import checkpoint_root
from toolmerge.sinks.merged import STEP, MergedTable

SCHEMA = "k string, v long"


def last_step(rows):
    newest = F.max(STEP).over(Window.partitionBy("k"))
    return rows.withColumn("_newest", newest).where(F.col(STEP) == F.col("_newest"))


def new_table(spark, root=None, every=16):
    root = root or f"{checkpoint_root(spark)}/test-merged-{uuid.uuid4().hex}"
    return MergedTable(spark, root, spark.createDataFrame([], SCHEMA).schema, last_step, every)


def rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_steps_append_and_reads_merge(spark):
    make = lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)
    for every in (2, 3, 16):
        t = new_table(spark, every=every)
        assert rows(t) == [] and t.committed() == []
        t.commit(make(("a", 1), ("b", 1), ("b", 2)), 0)
        t.commit(make(("b", 3)), 1)
        t.commit(make(("b", 9)), 1)  # committed already
        t.commit(make(("c", 4)).limit(0), 2)
        t.commit(make(("a", 5), ("d", 5)), 7)
        assert rows(t) == [("a", 5), ("b", 3), ("d", 5)]
        again = new_table(spark, t.root, every)
        assert rows(again) == rows(t) and again.committed() == [0, 1, 2, 7]


def test_an_unfinished_step_is_ignored_and_done_again(spark):
    t = new_table(spark)
    t.commit(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    spark.createDataFrame([("a", 100)], SCHEMA).write.parquet(f"{t.root}/steps/{STEP}=1")  # never reached the log
    assert rows(new_table(spark, t.root)) == [("a", 1)]
    t.commit(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert rows(new_table(spark, t.root)) == [("a", 2)]


def test_a_step_writes_no_more_than_its_rows(spark):
    t = new_table(spark)
    t.commit(spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.col("id").alias("v")), 0)
    t.commit(spark.createDataFrame([("a", 1)], SCHEMA), 1)
    assert t.step(1).count() == 1 and len(rows(t)) == 50_001
