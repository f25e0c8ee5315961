"""The damage to the archives below is made up for these tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from toolmerge.llm import warc

PAGES = "page_id bigint, url string, html string"


def made_up_pages(spark, count):
    rows = [(k, f"http://h{k % 3}.example/{k}", f"<p>é{k}</p>" * (k % 700)) for k in range(count)] + [(None, None, None), (5, "http://again.example/", "x")]
    return spark.createDataFrame(rows, PAGES).withColumn("record", F.lit("clash"))


def test_files_are_well_formed_warc(spark):
    rows = warc.archive(made_up_pages(spark, 60), file_bytes=10_000).orderBy("file", "offset").collect()
    assert len({r.file for r in rows}) > 1 and len(rows) == 62
    for file in {r.file for r in rows}:
        at = 0
        for r in (r for r in rows if r.file == file):
            assert r.offset == at
            at += len(r.record)
            head, body = bytes(r.record).split(b"\r\n\r\n", 1)
            assert head.startswith(b"WARC/1.0\r\n") and re.search(rb"WARC-Record-ID: <urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", head)
            assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4


def test_audit_finds_exactly_the_damaged_records(spark):
    good = warc.archive(made_up_pages(spark, 900), file_bytes=1_500_000)
    assert warc.audit(good, good).count() == 0
    odd = F.col("offset") % 37 == 0
    flipped = F.when(odd, F.concat(F.substring("record", 1, 20), F.lit(b"#"), F.expr("substring(record, 22)"))).otherwise(F.col("record"))
    bad = good.withColumn("record", flipped).where("offset % 41 != 0")
    want = {}
    for side, rows in (("left", good.collect()), ("right", bad.collect())):
        for r in rows:
            want.setdefault((r.file, r.offset), {})[side] = hashlib.sha256(r.record).hexdigest()
    want = {k: (v.get("left"), v.get("right")) for k, v in want.items() if v.get("left") != v.get("right")}
    got = {(r.file, r.offset): (r.left_digest, r.right_digest) for r in warc.audit(good, bad).collect()}
    assert got == want and len(want) > 5


def test_a_lost_record_is_one_finding_though_all_later_ones_move(spark):
    good = warc.archive(made_up_pages(spark, 900), file_bytes=1_500_000)
    lost = good.orderBy("file", "offset").limit(5).collect()[4]
    rest = good.where(~((F.col("file") == lost.file) & (F.col("offset") == lost.offset)))
    moved = F.when((F.col("file") == lost.file) & (F.col("offset") > lost.offset), F.col("offset") - len(lost.record)).otherwise(F.col("offset"))
    for left, right in ((good, rest.withColumn("offset", moved)), (rest.withColumn("offset", moved), good)):
        (row,) = warc.audit(left, right).collect()
        assert (row.file, row.offset) == (lost.file, lost.offset) and (row.left_digest is None) != (row.right_digest is None)


def test_empty_replicas(spark):
    good = warc.archive(made_up_pages(spark, 3))
    none = good.limit(0)
    assert warc.audit(none, none).count() == 0
    assert warc.audit(none, good).count() == 5
    assert warc.archive(made_up_pages(spark, 0).limit(0)).count() == 0
