"""Packing of tokenised documents into sequences of fixed capacity.

The plan is made on a histogram: documents of equal length are alike, and
there are fewer lengths than the capacity, so planning costs the same for a
thousand documents as for a trillion.

1. Large lengths are divided into groups of equal cardinality, and each is
   rounded up to the largest of its group.
2. Fillings for the few rounded sizes are chosen: each contains the largest
   size left and the sizes that fill the rest of a sequence best.  A filling is
   used as often as the supply allows.
3. Actual lengths replace the rounded ones, which frees some room.
4. Small documents go where they fit best.

Pieces are numbered by length while they are cut, within their partition.  A
small table of how many earlier partitions hold makes that a rank in the
corpus, by which each piece finds its place.  So the tokens are written once
and need no exchange.
"""

from __future__ import annotations

import functools
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.session import stored

#: A separator id follows each document.
SEPARATOR = 0
_AFTER_LATIN = "\u0250"
#: Byte-level vocabularies write a visible Latin-1 character for its byte, and those from U+0100 on for the other bytes.
_BYTE_SYMBOLS = {byte: 0x100 + k for k, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
_CACHED, _LONGEST_CACHED = 1_000_000, 64
_OTHER_BLANK = re.compile(r"[^\S \n]")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _irregular(text: str) -> bool:
    """Whether blanks stand together or at an end, or are neither spaces nor line feeds."""
    together = any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))
    return together or text[0] in " \n" or text[-1] in " \n" or _OTHER_BLANK.search(text) is not None


class TokenBytes(dict):
    """Token ids, as little-endian 32-bit integers, of the pieces that texts are cut into.

    A byte-level tokenizer never joins what lies on both sides of a single
    space between two other characters, so pieces can be looked up one by one.
    A piece of letters is a single run for the tokenizer's model, which takes
    it without the steps before.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.mark = functools.cache(self.encode)

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and max(piece) < _AFTER_LATIN:
            run = f" {piece}".encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            ids = np.array([t.id for t in self.model.tokenize(run)], "<u4").tobytes()
        elif len(piece) > 1 and piece[-1] in ".,;:!?" and piece[-2].isalpha():  # a mark is a token run of its own
            ids = self[piece[:-1]] + self.mark(piece[-1])
        else:
            ids = self.encode(piece if piece.startswith("\n") else " " + piece)
        if len(piece) <= _LONGEST_CACHED:
            if len(self) >= _CACHED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def document(self, text: str | None) -> bytes:
        """The ids of a whole text and the separator; NULL is empty."""
        if not text:
            return bytes(4)
        if _irregular(text):
            first, *rest = _SINGLE_SPACE.split(text)
            parts = [self[p] if not p.startswith("\n") else self.encode(" " + p) for p in rest]
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
            parts = map(self.__getitem__, rest)
        return b"".join([self.encode(first), *parts, SEPARATOR.to_bytes(4, "little")])


@functools.cache
def _tokens(path: str) -> TokenBytes:
    """One cache per Python worker, which serves many tasks."""
    return TokenBytes(path)


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_tokens: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, part, nth)`` and, if asked for, the ``tokens`` themselves.

    Documents longer than ``capacity`` are cut into full pieces; the first
    piece holds what is left over.  ``nth`` numbers the pieces of one length
    in one partition, ``part``.  Both hold only once the rows are written.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer)
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows, of = [], []
            for row, text in enumerate(batch.column(1)):
                ids = tokens.document(text.as_py())
                size = len(ids) // 4
                stop, start, piece = (size - 1) % capacity + 1, 0, 0
                while start < size:
                    part = ids[4 * start : 4 * stop]
                    rows.append((piece, start, stop - start, zlib.crc32(part), seen[stop - start], part))
                    of.append(row)
                    seen[stop - start] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            if not rows:
                continue
            of = pa.array(of)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            columns = [batch.column(0).take(of), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds)), batch.column(2).take(of)]
            if with_tokens:
                columns.append(pa.array([np.frombuffer(r[-1], "<i4") for r in rows], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, nth bigint, part int" + ", tokens array<int>" * with_tokens
    names = [c.strip().split()[0] for c in schema.split(",")]
    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(cut, schema)


@dataclass
class Bins:
    """``count`` sequences that all hold documents of the same lengths."""

    count: int
    free: int
    held: list[tuple[int, int]]  # (length, how many)


def _rounded(supply: np.ndarray, least: int, groups: int) -> list[list[int]]:
    """Lengths from ``least`` on, longest first, in groups of about equal cardinality."""
    lengths = [n for n in range(len(supply) - 1, least - 1, -1) if supply[n]]
    share = max(1, -(-int(supply[least:].sum()) // groups))
    out, filled = [], share
    for n in lengths:
        if filled >= share:
            out.append([])
            filled = 0
        out[-1].append(n)
        filled += int(supply[n])
    return out


def _best_filling(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """Which sizes, each at most as often as counted, fill ``room`` best; larger ones first."""
    reach, steps = 1, []
    within = (1 << room + 1) - 1
    for k, size in enumerate(sizes):
        if counts[k] and size <= room:
            for _ in range(min(counts[k], room // size)):
                wider = (reach | reach << size) & within
                if wider == reach:
                    break
                steps.append((k, reach))
                reach = wider
        if reach >> room & 1:
            break
    at, chosen = reach.bit_length() - 1, {}
    for k, before in reversed(steps):
        if not before >> at & 1:
            chosen[k] = chosen.get(k, 0) + 1
            at -= sizes[k]
    return chosen


def plan_sequences(supply: np.ndarray, groups: int = 4096, small_share: int = 16) -> list[Bins]:
    """Sequences for ``supply[n]`` documents of each length ``n``; the last index is the capacity."""
    capacity = len(supply) - 1
    least = capacity // small_share + 1
    members = _rounded(supply, least, groups)
    sizes = [g[0] for g in members]
    stock = [[[n, int(supply[n])] for n in g] for g in members]
    counts = [sum(c for _, c in g) for g in stock]
    bins: list[Bins] = []
    first = 0
    while first < len(sizes):
        if not counts[first]:
            first += 1
            continue
        counts[first] -= 1
        filling = _best_filling(sizes[first:], counts[first:], capacity - sizes[first])
        counts[first] += 1
        filling = {first + k: n for k, n in filling.items()}
        filling[first] = filling.get(first, 0) + 1
        times = min(counts[k] // n for k, n in filling.items())
        for k, n in filling.items():
            counts[k] -= n * times
        bins += _substituted([stock[k] for k, n in filling.items() for _ in range(n)], times, capacity)
    return _add_small(bins, supply, least, capacity)


def _substituted(slots: list[list[list[int]]], times: int, capacity: int) -> list[Bins]:
    """Fill ``times`` sequences with the actual lengths next in line for each slot."""
    out = []
    while times:
        used: dict[int, int] = {}
        heads = []
        for slot in slots:
            while not slot[0][1]:
                slot.pop(0)
            heads.append(slot[0])
            used[id(slot[0])] = used.get(id(slot[0]), 0) + 1
        run = min([times, *(h[1] // used[id(h)] for h in heads)])
        if not run:  # one length runs out inside a sequence
            run, heads = 1, []
            for slot in slots:
                while not slot[0][1]:
                    slot.pop(0)
                heads.append([slot[0][0]])
                slot[0][1] -= 1
        else:
            for h in heads:
                h[1] -= run
        lengths = [h[0] for h in heads]
        out.append(Bins(run, capacity - sum(lengths), [(n, lengths.count(n)) for n in dict.fromkeys(lengths)]))
        times -= run
    return out


def _add_small(bins: list[Bins], supply: np.ndarray, least: int, capacity: int) -> list[Bins]:
    """Best fit for the small lengths, longest first, many equal documents at a time."""
    by_room: dict[int, list[Bins]] = {}
    rooms: list[int] = []

    def put(b: Bins) -> None:
        if b.free not in by_room:
            by_room[b.free] = []
            insort(rooms, b.free)
        by_room[b.free].append(b)

    for b in bins:
        put(b)
    for length in range(least - 1, 0, -1):
        left = int(supply[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put(Bins(-(-left // (capacity // length)), capacity, []))
                continue
            room = rooms[at]
            old = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            each = min(room // length, left)
            count = min(old.count, left // each)
            put(Bins(count, room - each * length, [*old.held, (length, each)]))
            if count < old.count:
                put(Bins(old.count - count, room, old.held))
            left -= count * each
    return [b for same in by_room.values() for b in same]


def _places(bins: list[Bins], capacity: int) -> dict[str, np.ndarray]:
    """Where documents of each length go, by their rank among those of that length."""
    rows, next_rank, sequence = [], {}, 0
    for b in bins:
        offset = 0
        for length, each in b.held:
            rank = next_rank.get(length, 0)
            rows.append((length, rank, sequence, each, offset))
            next_rank[length] = rank + b.count * each
            offset += length * each
        sequence += b.count
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "each", "offset"), columns))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_tokens: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset[, tokens]``.

    Every document goes in whole, followed by the separator; NULL is an empty
    text.  Rows that repeat an id are packed like any others.  Sorting the
    pieces of a ``sequence_id`` by ``offset`` gives the sequence, without gaps.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer, capacity, with_tokens), "token-pieces")
    earlier = Window.partitionBy("length").orderBy("part")
    counted = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counted = stored(counted.withColumn("before", F.sum("n").over(earlier) - F.col("n")), "pieces-by-length")
    supply = np.zeros(capacity + 1, np.int64)
    for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect():
        supply[row["length"]] = row["n"]
    places = _places(plan_sequences(supply), capacity)
    keys = places["length"] << 44 | places["rank"]
    ranked = pieces.join(counted.drop("n"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "rank"))
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            step = rank - places["rank"][at]
            sequence = places["sequence"][at] + step // places["each"][at]
            offset = places["offset"][at] + step % places["each"][at] * length
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return ranked.select(*kept, "rank").mapInArrow(assign, f"{schema}, sequence_id bigint, offset bigint")
