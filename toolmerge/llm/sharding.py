"""Shards of nearly equal size that never split a group of equal texts.

Rows with equal texts fall into the same unit, one of 65,536 slices of the
hash space.  The ordered unit sizes are cut into consecutive shards: a binary
search finds the smallest capacity for which a greedy pass needs no more shards
than asked for.  Among the cuts that keep to it, a second search finds those whose
smallest shard is largest.  Units as large as an average shard come first
in the order, so that a text holding a third of all bytes fills a shard of its
own and the others share the rest evenly.

Only the unit sizes, a table of bounded length, reach the driver.  Rows are
numbered inside a shard by input partition, so no task sees a whole shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolmerge.session import stored

UNITS = 1 << 16

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8


def document_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus the fixed bytes of its row; NULL has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("bigint")


def _unit(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(UNITS)).cast("int")


def fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    """Whether filling one shard after the other up to ``capacity`` places every unit.

    ``ends`` holds the running total of the unit sizes, starting with 0.
    """
    at = 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
    return at == len(ends) - 1


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """The smallest shard capacity that still places every unit."""
    low, high = 0, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, shards, middle) else (middle + 1, high)
    return low


def _reached(ends: np.ndarray, shards: int, capacity: int, floor: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Where each shard can end if all sizes lie between ``floor`` and ``capacity``."""
    first = np.searchsorted(ends, ends - capacity, side="left")
    last = np.minimum(np.searchsorted(ends, ends - floor, side="right"), np.arange(len(ends)) + 1)
    here = np.arange(len(ends)) == 0
    steps = [here]
    for _ in range(shards):
        before = np.concatenate([[0], np.cumsum(here)])
        here = before[np.maximum(last, first)] > before[first]
        steps.append(here)
    return first, last, steps


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit: consecutive, the largest as small and then the smallest as large as can be."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    capacity = smallest_capacity(ends, shards)
    low, high = 0, int(ends[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        possible = _reached(ends, shards, capacity, middle)[2][-1][-1]
        low, high = (middle, high) if possible else (low, middle - 1)
    first, last, steps = _reached(ends, shards, capacity, low)
    shard, stop = np.zeros(len(sizes), dtype=np.int32), len(sizes)
    for k in range(shards - 1, -1, -1):
        start = int(first[stop]) + int(np.flatnonzero(steps[k][first[stop] : last[stop]])[-1])
        shard[start:stop], stop = k, start
    return shard


def plan_shards(units: DataFrame, shards: int) -> DataFrame:
    """``(unit, shard)`` for a table of at most 65,536 ``(unit, size)`` rows."""
    found = units.orderBy("unit").toPandas()
    large = found["size"] * shards >= found["size"].sum()
    found = found.loc[np.concatenate([np.flatnonzero(large), np.flatnonzero(~large)])]
    found["shard"] = cut(found["size"].to_numpy(dtype=np.int64), shards)
    rows = [(int(u), int(s)) for u, s in zip(found["unit"], found["shard"])]
    return units.sparkSession.createDataFrame(rows, "unit int, shard int")


def with_shard(docs: DataFrame, shards: int, text_column: str = "text", shard_column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row, a number from 0, in ``shard_column``.

    Equal texts share a shard; NULL counts as the empty text.  Only a column
    that already has the name ``shard_column`` is replaced.  An empty table stays
    empty, and with fewer different texts than shards some shards stay empty.
    """
    text = docs[text_column]
    units = docs.select(_unit(text).alias("unit"), document_size(text).alias("size")).groupBy("unit").agg(F.sum("size").alias("size"))
    planned = plan_shards(units, shards).select(F.struct("unit", "shard").alias("_planned"))
    # The plan has at most one short row per unit, so it is small at any input size.
    joined = docs.join(F.broadcast(planned), _unit(text) == F.col("_planned.unit"))
    return joined.withColumn(shard_column, F.col("_planned.shard")).drop("_planned")


def number_rows(rows: DataFrame, shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each shard.

    The rows are stored once with the partition they were written from.  Rows
    of one shard and partition are numbered together, after those of earlier partitions.
    """
    placed = stored(rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.col(shard_column).alias("shard"),
                                F.spark_partition_id().alias("part")), "sharded-rows")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.lit(0)))
    numbered = placed.select("row", "shard", "part", within.alias("n")).join(before, ["shard", "part"])
    slot = (F.col("before") + F.col("n") - 1).cast("bigint").alias(slot_column)
    return numbered.select(*[F.col("row").getField(c).alias(c) for c in rows.columns if c != slot_column], slot)


def write_shards(docs: DataFrame, folder: str, shards: int, text_column: str = "text", shard_column: str = "shard") -> None:
    """Write ``docs`` as Parquet below ``folder``, one subfolder ``<shard_column>=<number>`` per shard."""
    with_shard(docs, shards, text_column, shard_column).write.partitionBy(shard_column).parquet(folder)
