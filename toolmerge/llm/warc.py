"""WARC records of web pages, and an audit that finds where two copies of an archive differ.

Every record is hashed.  The records that begin in one range of byte offsets
form a leaf of their file's Merkle tree, in order; sixteen neighbouring ranges
form the next node, and so on up to the root.  Comparing two replicas starts
with the roots.  Only below nodes that differ does the comparison go on, so an
intact file costs one row, and the damage is located in a few steps.

In the ranges that differ, records are aligned by their WARC record id.  A
record that only moved, because one before it was lost, counts as intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.session import stored

_RANGE_BYTES = 64 << 10
_BRANCHES = 16
_FILE_BYTES = 64 << 20
_HEAD_BYTES = 1024


def page_record(page_id: Column, url: Column, html: Column) -> Column:
    """A WARC 1.0 resource record, with its closing blank lines, as binary."""
    body = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    name = F.sha2(F.concat_ws("\n", page_id.cast("string"), url), 256)
    parts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"),
        F.concat_ws("-", *(F.substring(name, a, n) for a, n in parts)),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def archive(pages: DataFrame, file_bytes: int = _FILE_BYTES) -> DataFrame:
    """``(file, offset, record)``: the pages laid out in WARC files of about ``file_bytes``.

    Files hold pages by a hash of the id, in order of id, address and content.
    NULL html gives an empty record body.
    """
    records = pages.select("page_id", "url", page_record(F.col("page_id"), F.col("url"), F.col("html")).alias("record"))
    total = pages.agg(F.sum(F.octet_length("html") + 300)).first()[0] or 0
    records = records.withColumn("file", F.pmod(F.xxhash64("page_id"), F.lit(1 + total // file_bytes)).cast("int"))
    order = Window.partitionBy("file").orderBy("page_id", "url", "record")
    size = F.octet_length("record").cast("bigint")
    return records.select("file", (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("offset"), "record")


def record_digests(replica: DataFrame) -> DataFrame:
    """``(file, offset, length, digest, id)`` of each record of a replica ``(file, offset, record)``.

    ``id`` is the record's WARC id, or its digest where the header names none.
    """
    head = F.decode(F.substring(F.col("record"), F.lit(1), F.lit(_HEAD_BYTES)), "ISO-8859-1")
    named = F.nullif(F.regexp_extract(head, r"WARC-Record-ID:\s*<([^>\r\n]*)>", 1), F.lit(""))
    digest = F.sha2("record", 256)
    return replica.select(
        "file", "offset", F.octet_length("record").cast("bigint").alias("length"), digest.alias("digest"), F.coalesce(named, digest).alias("id")
    )


def _joined_digests(order: Column) -> Column:
    """One hash of the digests in a group, in order."""
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order.alias("at"), "length", "digest"))), lambda r: F.concat_ws(":", r["at"], r["length"], r["digest"])), ","), 256)


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Tree nodes ``(file, node, length, digest)``, from offset ranges up to one root per file.

    A node of level ``k`` covers ``16**k`` ranges of 64 KiB; ``length`` sums its records.
    """
    last = records.agg(F.max("offset")).first()[0] or 0
    level = records.groupBy("file", F.floor(F.col("offset") / _RANGE_BYTES).alias("node")).agg(_joined_digests(F.col("offset")).alias("hash"), F.sum("length").alias("size"))
    levels = [level]
    nodes = last // _RANGE_BYTES
    while nodes:
        below = levels[-1].select("file", "node", F.col("size").alias("length"), F.col("hash").alias("digest"))
        level = below.groupBy("file", F.floor(F.col("node") / _BRANCHES).alias("parent")).agg(_joined_digests(F.col("node")).alias("hash"), F.sum("length").alias("size"))
        levels.append(level.withColumnRenamed("parent", "node"))
        nodes //= _BRANCHES
    return [x.select("file", "node", F.col("size").alias("length"), F.col("hash").alias("digest")) for x in levels]


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas ``(file, offset, record)`` of the same archive.

    Returns ``file, offset, left_length, right_length, left_digest,
    right_digest``; the columns of a side without that record are NULL and ``offset`` is
    that of the left side, if it has the record.  Equal replicas give no rows.
    Records that repeat an id are taken in order.  A damaged id leaves records without a
    partner; those at the same offset belong together.
    """
    sides = [stored(record_digests(r), "record-digests") for r in (left, right)]
    trees = [merkle_levels(s) for s in sides]
    height = max(map(len, trees))
    for tree in trees:  # a shorter archive's root stands in for the levels above it
        while len(tree) < height:
            tree.append(tree[-1])
    suspects = None
    for level in range(height - 1, -1, -1):
        a, b = (t[level] for t in trees)
        if suspects is not None:
            a, b = (x.join(suspects, [x["file"] == suspects["f"], F.floor(x["node"] / _BRANCHES) == suspects["parent"]], "left_semi") for x in (a, b))
        suspects = stored(_differing(a, b, ["node"]).select(F.col("file").alias("f"), F.col("node").alias("parent")), "differing-nodes")
    ranges = suspects
    a, b = (s.join(ranges, [s["file"] == ranges["f"], F.floor(s["offset"] / _RANGE_BYTES) == ranges["parent"]], "left_semi") for s in sides)
    found = stored(_differing(_numbered(a, "id"), _numbered(b, "id"), ["id", "n"], "offset"), "differing-records")

    def alone(side: str, other: str) -> DataFrame:
        """Records of one side without a partner."""
        columns = [F.col(f"{side}_{c}").alias(c) for c in ("offset", "length", "digest")]
        return _numbered(found.where(F.col(f"{other}_digest").isNull()).select("file", *columns), "offset")

    columns = ["left_length", "right_length", "left_digest", "right_digest"]
    damaged = found.where("left_digest is not null and right_digest is not null").select("file", F.col("left_offset").alias("offset"), *columns)
    return damaged.unionByName(_differing(alone("left", "right"), alone("right", "left"), ["offset", "n"]).select("file", "offset", *columns))


def _numbered(records: DataFrame, place: str) -> DataFrame:
    """``records`` with a number ``n`` for those that share a file and ``place``."""
    return records.withColumn("n", F.row_number().over(Window.partitionBy("file", place).orderBy("offset", "digest")))


def _differing(left: DataFrame, right: DataFrame, keys: list[str], *carried: str) -> DataFrame:
    """What differs between two tables by file and ``keys``, with length, digest and the ``carried`` columns of each side."""
    columns = ["length", "digest", *carried]
    sides = [x.select("file", *keys, *(F.col(c).alias(f"{n}_{c}") for c in columns)) for x, n in ((left, "left"), (right, "right"))]
    both = sides[0].join(sides[1], ["file", *keys], "full")
    return both.where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))
