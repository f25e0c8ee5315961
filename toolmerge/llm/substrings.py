"""Removal of passages that an earlier document already holds, by partitioned suffix trees.

A suffix starts at every word.  Repeats of at least ``length`` words are the
internal nodes at that depth of the suffix tree of all documents, which no
memory holds.  So the tree is cut into subtrees: suffixes are counted by the
first byte of their first word's hash; where too many share it, the second
word's hash splits them, and if need be the words after it.  Each
variable-length prefix thus leads to a group of suffixes that fits in memory.

Inside a group a suffix is its path down to ``length`` words, kept as a 56-bit
fingerprint.  Sorted, the fingerprints are the subtree's leaves in order, and
each run of equal ones is an internal node.  Its smallest document keeps the
passage; all other starts under the node are covered.

Before anything is sent, each task settles the nodes among its own documents:
of a passage that millions of documents share, every task sends the starts in
one document to the subtree.  The covered starts bypass it: they travel by
document, so a passage's group grows with the tasks, not with the copies.  Word
positions travel as packed byte planes, which compress well.
Each subtree answers with a few packed rows, not one per document; a second,
small exchange joins the answers about a document into runs of covered words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.llm.words import BLANKS, Words, bounded_slices, mixed, rolling_hashes, split_words

#: Text held at once by a task, and suffixes in a subtree.
_SLICE_BYTES = 10 << 20
_GROUP_SUFFIXES = 3 << 20


def _packed(values: np.ndarray) -> bytes:
    """The bytes of integers, lowest bytes first, so that equal high bytes lie together."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _suffixes(batch: pa.RecordBatch, length: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, the text of each word and the starts of suffixes of ``length`` words."""
    words = split_words(batch.column(1), BLANKS, lower=False)
    hashes, text = words.hashes(), words.texts()
    named = ~np.asarray(batch.column(0).is_null().to_numpy(zero_copy_only=False), bool)
    last = len(text) - length + 1
    starts = np.flatnonzero((text[:last] == text[length - 1 :]) & named[text[:last]]) if last > 0 else np.empty(0, np.int64)
    return words, hashes, text, starts


def _prefixes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One byte each of the first two words' hashes."""
    first, second = hashes[starts], hashes[starts + 1]
    return ((first >> np.uint64(56)) << np.uint64(8) | second >> np.uint64(56)).astype(np.int64)


def plan_groups(counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Lead each two-byte prefix to a group of about ``most`` suffixes.

    Returns the first group of each prefix, over how many groups the words
    after the prefix spread it, and the number of groups.  Prefixes of one
    word stay whole where they fit.
    """
    group, spread = np.zeros(65536, np.int64), np.ones(65536, np.int64)
    at, filled = 0, 0
    by_first = counts.reshape(256, 256)
    for first in range(256):
        whole = int(by_first[first].sum())
        parts = [slice(first * 256, first * 256 + 256)] if whole <= most else [slice(k, k + 1) for k in range(first * 256, first * 256 + 256)]
        for part in parts:
            size = int(counts[part].sum())
            if filled and filled + size > most:
                at, filled = at + 1, 0
            pieces = max(1, -(-size // most))
            group[part], spread[part] = at, pieces
            if pieces > 1:
                at, filled = at + pieces, 0
            else:
                filled += size
    return group, spread, at + 1


def _counted(docs: DataFrame, length: int) -> np.ndarray:
    """Suffixes of the corpus by two-byte prefix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65536, np.int64)
        for batch in bounded_slices(batches, "text", _SLICE_BYTES):
            _, hashes, _, starts = _suffixes(batch, length)
            total += np.bincount(_prefixes(hashes, starts), minlength=65536)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["prefix", "n"])

    rows = docs.mapInArrow(count, "prefix bigint, n bigint").groupBy("prefix").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(65536, np.int64)
    counts[rows["prefix"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _first_documents(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts suffixes by fingerprint, and which of them (in that order) an earlier document has."""
    order = np.argsort(keys, kind="stable")
    ids, keys = ids[order], keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    if not len(heads):
        return order, np.empty(0, bool)
    least = np.minimum.reduceat(ids, heads)
    return order, ids > np.repeat(least, np.diff(np.append(heads, len(keys))))


def _by_owner(ids: np.ndarray, places: np.ndarray, owners: int) -> pa.Table:
    """Covered windows packed into one row for each owner, which a document's id decides."""
    owner = (mixed(ids.view(np.uint64)) % np.uint64(owners)).astype(np.int32)
    order = np.lexsort((places, ids, owner))
    ids, places = ids[order], places[order]
    edges = np.searchsorted(owner[order], np.arange(owners + 1))
    used = np.flatnonzero(np.diff(edges))
    parts = [slice(edges[k], edges[k + 1]) for k in used]
    steps = [_packed(np.diff(ids[part], prepend=np.int64(0))) for part in parts]
    return pa.table({"owner": pa.array(used, pa.int32()), "ids": pa.array(steps, pa.binary()), "places": pa.array([_packed(places[part]) for part in parts], pa.binary())})


def _spans(ids: np.ndarray, places: np.ndarray, length: int) -> pa.Table:
    """One row per document with the runs of words that its covered windows form, as packed begins and ends."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order].astype(np.int64)
    apart = np.concatenate([[True], (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + length)])
    heads = np.flatnonzero(apart)
    spans = np.column_stack([places[heads], places[np.append(heads[1:], len(ids)) - 1] + length]).astype("<i4")
    ids = ids[heads]
    firsts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    packed = [spans[i:j].tobytes() for i, j in zip(firsts, np.append(firsts[1:], len(ids)))]
    return pa.table({"doc_id": pa.array(ids[firsts]), "spans": pa.array(packed, pa.binary())})


def covered_words(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, spans)``: words in windows of ``length`` that a document with a smaller id also has.

    ``spans`` packs the begin and end of each run of such words as 32-bit
    integers.  Documents without any have no row.
    """
    group, spread, groups = plan_groups(_counted(docs, length), _GROUP_SUFFIXES)

    def row(group: int, *packed: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), *(pa.array([p], pa.binary()) for p in packed)], ["group", "keys", "ids", "places"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", _SLICE_BYTES):
            words, hashes, text, starts = _suffixes(batch, length)
            prefix = _prefixes(hashes, starts)
            keys = rolling_hashes(hashes, length)[starts]
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)[text[starts]]
            places = (starts - words.first[text[starts]]).astype(np.uint32)
            target = group[prefix] + (mixed(keys) % spread[prefix].astype(np.uint64)).astype(np.int64)
            order, later = _first_documents(keys, ids)
            settled, order = order[later], order[~later]
            order = order[np.argsort(target[order], kind="stable")]  # keeps fingerprints in order
            edges = np.searchsorted(target[order], np.arange(groups + 1))
            for g in np.flatnonzero(np.diff(edges)).tolist():
                sent = order[edges[g] : edges[g + 1]]
                steps = np.diff(keys[sent] >> np.uint64(8), prepend=np.uint64(0))
                yield row(g, _packed(steps), _packed(ids[sent]), _packed(places[sent]))
            for owner, *covers in zip(*_by_owner(ids[settled], places[settled], groups).to_pydict().values()):
                yield row(groups + owner, b"", *covers)

    def settle(table: pa.Table) -> pa.Table:
        owner = table.column("group")[0].as_py() - groups
        if owner >= 0:  # covered starts on their way to their documents
            return pa.table({"owner": pa.array([owner] * len(table), pa.int32()), "ids": table.column("ids"), "places": table.column("places")})
        keys = np.concatenate([np.cumsum(_unpacked(v.as_py(), np.uint64)) for v in table.column("keys")])
        ids = np.concatenate([_unpacked(v.as_py(), np.int64) for v in table.column("ids")])
        places = np.concatenate([_unpacked(v.as_py(), np.uint32) for v in table.column("places")])
        order, later = _first_documents(keys, ids)
        found = order[later]
        return _by_owner(ids[found], places[found], groups)

    def gather(table: pa.Table) -> pa.Table:
        ids = np.concatenate([np.cumsum(_unpacked(v.as_py(), np.int64)) for v in table.column("ids")])
        return _spans(ids, np.concatenate([_unpacked(v.as_py(), np.uint32) for v in table.column("places")]), length)

    parts = docs.mapInArrow(send, "group int, keys binary, ids binary, places binary")
    settled = parts.groupBy("group").applyInArrow(settle, "owner int, ids binary, places binary")
    return settled.groupBy("owner").applyInArrow(gather, "doc_id bigint, spans binary")


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``, one row per row of ``docs``.

    A word goes if it lies in a window of ``length`` words that also starts in
    a document with a smaller ``doc_id``; windows are judged on the input.
    The other words are joined by single spaces.  Words are separated by ASCII
    blanks; NULL has none.  An id names one text: rows that repeat an id and
    its text get equal results.  Rows without an id lose nothing and cover nothing.
    """
    given = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    covers = covered_words(given, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", _SLICE_BYTES):
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode("utf-8").split()
                gone = np.zeros(len(words) + 1, np.int32)
                if spans.is_valid:
                    edges = np.minimum(np.frombuffer(spans.as_py(), "<i4"), len(words))
                    np.add.at(gone, edges[::2], 1)
                    np.add.at(gone, edges[1::2], -1)
                    kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()
                    texts.append(b" ".join([words[k] for k in kept]).decode("utf-8"))
                    removed.append(len(words) - len(kept))
                else:
                    texts.append(b" ".join(words).decode("utf-8"))
                    removed.append(0)
                counts.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return given.join(covers, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
