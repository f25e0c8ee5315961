"""Which columns of a table determine which others, with few exceptions.

Rows that agree in a set of columns agree in each column of the set.  Rows are therefore dealt by the
values of one column at a time, and all sets with that column are counted where the rows
lie, from the smallest up.  A row that shares its values with no other is no exception for
any larger set either, and is left out there.  Only counts are exchanged.

Columns with very frequent values deal no rows.  Sets of such columns alone have their
groups in many tasks, whose counts are put together by aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.session import stored


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each distinct value, NULL included."""
    return column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _refined(groups: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Group numbers from 0 for rows that agree in both."""
    return np.unique(groups * (codes.max(initial=0) + 1) + codes, return_inverse=True)[1]


def _agreeing(groups: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each group, how many of its rows have its most frequent code."""
    pairs, counts = np.unique(groups * (codes.max(initial=0) + 1) + codes, return_counts=True)
    return np.maximum.reduceat(counts, np.flatnonzero(np.diff(pairs // (codes.max(initial=0) + 1), prepend=-1)))


def _exceptions(columns: list[np.ndarray], first: int) -> Iterator[tuple[int, int, int]]:
    """``(set, dependent, exceptions)`` for the sets of column ``first`` and later ones, as bits; zeros are left out."""
    open_ = [(1 << first, first, np.arange(len(columns[first])), columns[first])]
    while open_:
        chosen, last, rows, groups = open_.pop()
        shared = np.bincount(groups)[groups] > 1
        rows, groups = rows[shared], groups[shared]
        if not len(rows):
            continue
        for k, codes in enumerate(columns):
            if not chosen >> k & 1:
                wrong = len(rows) - int(_agreeing(groups, codes[rows]).sum())
                if wrong:
                    yield chosen, k, wrong
            if k > last:
                open_.append((chosen | 1 << k, k, rows, _refined(groups, codes[rows])))


def _subsets(columns: Sequence[int]) -> list[tuple[int, ...]]:
    return [c for size in range(len(columns) + 1) for c in combinations(columns, size)]


def _bits(chosen: Sequence[int]) -> int:
    return sum(1 << k for k in chosen)


def _by_value(rows: DataFrame, names: list[str], even: int) -> DataFrame:
    """``(chosen, dependent, wrong, agreeing)`` for all sets with one of the first ``even`` columns, or that column as dependent."""
    late = names[even:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = list(batches)
        table = pa.Table.from_batches(given) if given else None
        for first in range(even if given else 0):
            part = table.filter(pc.equal(table["first"], first))
            if not len(part):
                continue
            columns = [_codes(part[n]) for n in names]
            found = list(_exceptions(columns, first))
            if found:
                chosen, dependent, wrong = (pa.array(c, pa.int64()) for c in zip(*found))
                nothing = [pa.nulls(len(found), part.schema.field(n).type) for n in late]
                yield pa.RecordBatch.from_arrays([chosen, dependent, wrong, pa.array(np.zeros(len(found), np.int64)), *nothing], out)
            for chosen in _subsets(range(even, len(names))):
                groups = np.zeros(len(part), np.int64)
                for k in chosen:
                    groups = _refined(groups, columns[k])
                agreeing = _agreeing(groups, columns[first])
                one = part.take(np.unique(groups, return_index=True)[1]).combine_chunks()
                same = lambda value: pa.array(np.full(len(one), value, np.int64))
                key = [one[names[k]].combine_chunks() if k in chosen else pa.nulls(len(one), one[names[k]].type) for k in range(even, len(names))]
                yield pa.RecordBatch.from_arrays([same(_bits(chosen)), same(first), same(0), pa.array(agreeing), *key], out)

    out = ["chosen", "dependent", "wrong", "agreeing", *[f"key{k}" for k in range(len(late))]]
    types = ["bigint"] * 4 + [rows.schema[n].dataType.simpleString() for n in late]
    dealt = rows.select(F.posexplode(F.array(*[F.xxhash64(n) for n in names[:even]])).alias("first", "value"), *names)
    found = dealt.repartition("first", "value").mapInArrow(count, ", ".join(f"{n} {t}" for n, t in zip(out, types)))
    return found.groupBy("chosen", "dependent", *out[4:]).agg(F.sum("wrong").alias("wrong"), F.max("agreeing").alias("agreeing")).drop(*out[4:])


def _by_set(rows: DataFrame, names: list[str], even: int) -> Iterator[DataFrame]:
    """The same for sets and dependents among the other columns, from their distinct rows with counts."""
    late = range(even, len(names))
    counted = stored(rows.groupBy(*names[even:]).agg(F.count(F.lit(1)).alias("n")), "frequent-values") if late else None
    for chosen in _subsets(late):
        rest = [k for k in late if k not in chosen]
        if rest:
            key = [F.col(names[k]).alias(f"key{k}") for k in chosen]
            others = F.explode(F.array(*[F.struct(F.lit(k).cast("bigint").alias("dependent"), F.col(names[k]).cast("string").alias("value")) for k in rest]))
            by = [f"key{k}" for k in chosen]
            pairs = counted.select(*key, "n", others.alias("o")).groupBy(*by, "o.dependent", "o.value").agg(F.sum("n").alias("n"))
            yield pairs.groupBy(*by, "dependent").agg(F.max("n").alias("agreeing")).select(
                F.lit(_bits(chosen)).cast("bigint").alias("chosen"), "dependent", F.lit(0).cast("bigint").alias("wrong"), "agreeing"
            )


def field_dependencies(table: DataFrame, fields: Sequence[str], exceptions_percent: float = 1.0, largest_group: int = 100_000) -> DataFrame:
    """``(determinants, dependent, exceptions)`` for each smallest set that determines a field.

    ``exceptions`` is the least number of distinct rows without which rows that agree in the
    set agree in the field.  A set determines a field if those are at most
    ``exceptions_percent`` of the distinct rows.  NULL is a value like any other.  No rows
    give no dependencies.  The number of results depends on the fields, not on the rows.
    Rows with one value of a field lie in one task, if they are at most ``largest_group``.
    """
    rows = stored(table.select(*fields).distinct(), "distinct-fields")
    values = rows.select(F.posexplode(F.array(*[F.xxhash64(f) for f in fields])).alias("field", "value")).groupBy("field", "value").count()
    largest = {fields[r.field]: r.n for r in values.groupBy("field").agg(F.max("count").alias("n")).collect()}
    names = sorted(largest, key=largest.get)
    even = sum(n <= largest_group for n in largest.values())
    total = rows.count()
    counts = ([_by_value(rows, names, even)] if even else []) + list(_by_set(rows, names, even))
    wrong = {}
    for part in counts:
        for r in part.groupBy("chosen", "dependent").agg(F.sum("wrong").alias("wrong"), F.sum("agreeing").alias("agreeing")).collect():
            alone = r.chosen >> even << even == r.chosen  # no column that deals rows
            wrong[r.chosen, r.dependent] = total - r.agreeing if alone else r.wrong
    found: list[tuple[list[str], str, int]] = []
    for chosen in _subsets(range(len(names))):
        determinants = sorted(names[k] for k in chosen)
        for k, name in enumerate(names):
            exceptions = wrong.get((_bits(chosen), k), 0)
            if k not in chosen and 100 * exceptions <= exceptions_percent * total:
                if not any(d == name and set(s) <= set(determinants) for s, d, _ in found):
                    found.append((determinants, name, exceptions))
    return table.sparkSession.createDataFrame(found, "determinants array<string>, dependent string, exceptions bigint")
