"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced blocks.

Two fingerprints within ``radius`` bits of each other differ in at most
``radius`` of ``radius + 4`` bit groups, so they agree on some choice of four
groups.  Distinct fingerprints are bucketed once per choice.  Four groups fix
about 42 of 64 bits at radius 2, so no bucket can hold more than 2**22
fingerprints however many documents there are, and copies cost nothing: they
share one fingerprint.

Inside the buckets fingerprints lie transposed: one machine word holds the
same bit of 64 of them.  A query is compared with 64 fingerprints at once by
XOR, and the distances are counted in carry-save bit counters that overflow
just beyond the radius.  Blocks in which every lane has overflowed are
abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.llm.words import LOWER
from toolmerge.operators.components import connected_components
from toolmerge.session import stored

_SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_PAIRINGS = 1 << 19


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    Words are separated by ASCII blanks, A-Z lowered.  A text of fewer words
    than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    width = min(shingle, len(words))
    starts = np.concatenate([[0], gaps + 1])[: len(words) - width + 1].tolist()
    ends = np.concatenate([gaps, [len(line)]])[width - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], _SEED) for a, b in zip(starts, ends)]), np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    given = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return given.mapInArrow(scan, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def bucket_masks(radius: int) -> list[int]:
    """Bit masks, one of which keeps equal bits of any two values within ``radius`` bits."""
    groups = radius + 4
    cuts = [64 * k // groups for k in range(groups + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, 4)]


def link_buckets(values: np.ndarray, bounds: np.ndarray, radius: int) -> np.ndarray:
    """Group the fingerprints of each bucket that chains of close ones connect.

    ``bounds`` cuts ``values`` into buckets.  Returns for each value the index
    of its group's first value.
    """
    sizes = np.diff(bounds)
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - bounds[bucket]
    blocks = (sizes + 63) // 64
    block_from = np.concatenate([[0], np.cumsum(blocks)])
    block = block_from[bucket] + place // 64
    lane = (place % 64).astype(np.uint64)
    heads = np.flatnonzero(lane == 0)
    one = np.uint64(1)
    planes = [np.bitwise_or.reduceat(((values >> np.uint64(b)) & one) << lane, heads) for b in range(64)]
    filled = np.bitwise_or.reduceat(one << lane, heads)

    parent = np.arange(len(values))
    todo = block_from[bucket + 1] - block  # blocks from its own on that each value is compared with
    ends = np.cumsum(todo)
    row = 0
    while row < len(values):
        done = int(ends[row - 1]) if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + _PAIRINGS, side="right")))
        query = np.repeat(np.arange(row, stop), todo[row:stop])
        against = block[query] + np.arange(len(query)) - (ends[query] - todo[query] - done)
        _join(parent, *_close(values, planes, filled, heads, lane, block, query, against, radius))
        row = stop
    return _roots(parent)


def _close(values, planes, filled, heads, lane, block, query, against, radius) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i before j, within the radius among queries and their blocks."""
    own = block[query] == against
    passed = ~filled[against]
    passed[own] |= (np.uint64(2) << lane[query[own]]) - np.uint64(1)  # itself and those before it
    digits = max(1, radius.bit_length())
    begin = (1 << digits) - 1 - radius  # the counters overflow at radius + 1
    counters = [np.full(len(query), _ALL if begin >> k & 1 else np.uint64(0)) for k in range(digits)]
    for b in range(64):
        if b % 8 == 0:
            open_ = np.flatnonzero(passed != _ALL)
            if len(open_) < len(query):
                query, against, passed = query[open_], against[open_], passed[open_]
                counters = [c[open_] for c in counters]
            bits = values[query]
        carry = planes[b][against] ^ (np.uint64(0) - ((bits >> np.uint64(b)) & np.uint64(1)))
        for k in range(digits):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        passed |= carry
    near = ~passed
    found = [np.flatnonzero((near >> np.uint64(k)) & np.uint64(1)) for k in range(64)]
    left = np.concatenate([query[f] for f in found])
    right = np.concatenate([heads[against[f]] + k for k, f in enumerate(found)])
    return left, right


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def _join(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked values in place; a group's root is its first value."""
    while len(left):
        parent[:] = _roots(parent)
        a, b = parent[left], parent[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """``(fingerprint, hub)`` links that connect all fingerprints within ``radius`` bits.

    ``distinct`` has one row per ``fingerprint``.  Each bucket adds one row per
    linked fingerprint, never all pairs.
    """
    keys = [F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
            for k, m in enumerate(bucket_masks(radius))]
    buckets = (
        distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            bounds = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            values = members.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            hubs = link_buckets(values.view(np.uint64), bounds, radius)
            linked = np.isin(np.arange(len(hubs)), hubs[hubs != np.arange(len(hubs))]) | (hubs != np.arange(len(hubs)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[hubs[linked]])], ["fingerprint", "hub"])

    return buckets.mapInArrow(link, "fingerprint bigint, hub bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``radius``
    differing bits reach, the document itself included.  Texts without words
    (NULL, empty, blank) have fingerprint 0 and are linked like any other.
    Rows that repeat an id each keep their row; NULL ids belong to a component
    but never name it.  Other columns of ``docs`` are not read.
    """
    printed = stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_fingerprints(distinct, radius), "fingerprint", "hub")
    grouped = distinct.join(linked.select("fingerprint", "group_id"), "fingerprint", "left").withColumn(
        "group_id", F.coalesce("group_id", "fingerprint")
    )
    smallest = grouped.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "group_id").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without the documents that repeat one with a smaller id.

    Rows that share an id are one document and stay or go together; rows
    without an id cannot be told apart and stay.
    """
    found = near_duplicates(docs, shingle, radius)
    repeats = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
