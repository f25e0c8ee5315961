"""Pictures that show the same image, in whatever size.

Each picture is reduced to the mean brightness of 8 x 8 cells, as exact
fractions of whole numbers.  Repeating all pixels of a picture therefore gives the very same
cells, and copies collapse to one look.  Looks are divided by the brightness of one cell
after another, each time about in half; those close to the border are looked for on both sides.
The first divisions deal the looks to tasks, the others go on inside a task, so few looks
that differ are ever compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.operators.components import connected_components
from toolmerge.session import stored

CELLS = 8

#: How many divisions deal the looks to tasks.
_DEALING = 8

#: So many comparisons are made at once rather than by further divisions.
_AT_ONCE = 1 << 14


def _overlap(pixels: int) -> np.ndarray:
    """How much of each of the 8 cells along one side every pixel covers, in 1/8 pixels times 1/``pixels`` cells."""
    cell, pixel = np.arange(CELLS)[:, None] * pixels, np.arange(pixels)[None, :] * CELLS
    return np.clip(np.minimum(cell + pixels, pixel + CELLS) - np.maximum(cell, pixel), 0, None).astype(float)


def cell_brightness(data: bytes, height: int, width: int, channels: int) -> tuple[np.ndarray, int]:
    """``(sums, area)`` in lowest terms: each cell's brightness is its sum divided by the area."""
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels).sum(axis=2, dtype=np.int64).astype(float)
    sums = (_overlap(height) @ pixels @ _overlap(width).T).astype(np.int64).ravel()  # whole numbers below 2**53
    area = height * width * channels
    shared = int(np.gcd(np.gcd.reduce(sums), area))
    return sums // shared, area // shared


def _looks(pictures: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, areas, steps = [], [], []
            for data, *shape in zip(*(batch.column(n).to_pylist() for n in ("data", "height", "width", "n_channels"))):
                sums, area = cell_brightness(data, *shape)
                cells.append(sums)
                areas.append(area)
                steps.append((sums // area).astype(np.uint8).tobytes())
            pixels = np.multiply(batch.column("height"), batch.column("width"), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("origin"), pa.array(pixels), pa.array(areas, pa.int64()),
                 pa.array(cells, pa.list_(pa.int64())), pa.array(steps, pa.binary())],
                ["source", "origin", "pixels", "area", "cells", "steps"],
            )

    given = pictures.select("source", "origin", "height", "width", "n_channels", "data")
    schema = "source string, origin string, pixels bigint, area bigint, cells array<bigint>, steps binary"
    return given.mapInArrow(measure, schema).withColumn("look", F.sha2(F.to_json(F.struct("cells", "area")), 256))


def close_pairs(steps: np.ndarray, home: np.ndarray, tolerance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of looks and of ``home`` looks that differ by at most ``tolerance`` in every cell.

    Looks that are surely alike all together are only paired with one of them.
    """
    open_ = [(np.arange(len(steps)), np.flatnonzero(home))]
    while open_:
        near, own = open_.pop()
        if not len(near) or not len(own):
            continue
        low, high = steps[own].min(axis=0), steps[own].max(axis=0)
        near = near[((steps[near] >= low - tolerance) & (steps[near] <= high + tolerance)).all(axis=1)]
        if (np.ptp(steps[near], axis=0) < tolerance).all():  # less than one step apart from whole steps
            yield near, np.full(len(near), own[0])
            continue
        cell = int(np.argmax(high - low))
        if len(near) * len(own) > _AT_ONCE and high[cell] > low[cell]:
            border = (int(high[cell]) + int(low[cell]) + 1) // 2
            at, mine = steps[near, cell], steps[own, cell]
            open_ += [(near[at < border + tolerance], own[mine < border]), (near[at >= border - tolerance], own[mine >= border])]
            continue
        for some in np.array_split(near, len(near) * len(own) // (64 * _AT_ONCE) + 1):
            a, b = np.repeat(some, len(own)), np.tile(own, len(some))
            for k in np.argsort(low - high):  # the cells that differ most come first
                close = np.abs(steps[a, k] - steps[b, k]) <= tolerance
                a, b = a[close], b[close]
            yield a, b


def _candidates(looks: DataFrame, tolerance: int) -> DataFrame:
    """``(a, b)``: looks whose whole steps of brightness are close in all cells, enough pairs to link all that are alike."""
    bright = lambda k: F.col("cells")[k] / F.col("area")
    usual = looks.agg(*[f(bright(k)).alias(f"{n}{k}") for k in range(CELLS**2) for n, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    if usual["mean0"] is None:
        return looks.select(F.col("look").alias("a"), F.col("look").alias("b")).limit(0)
    dealing = sorted(range(CELLS**2), key=lambda k: -usual[f"spread{k}"])[:_DEALING]
    borders = [round(usual[f"mean{k}"]) for k in dealing]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.frombuffer(b"".join(batch.column("steps").to_pylist()), np.uint8).reshape(-1, CELLS**2).astype(np.int16)
            at, part, home = np.arange(len(steps)), np.zeros(len(steps), np.int64), np.ones(len(steps), bool)
            for cell, border in zip(dealing, borders):
                value = steps[at, cell]
                below, above = value < border + tolerance, value >= border - tolerance
                home = np.concatenate([home[below] & (value[below] < border), home[above] & (value[above] >= border)])
                part = np.concatenate([2 * part[below], 2 * part[above] + 1])
                at = np.concatenate([at[below], at[above]])
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(home), *(batch.column(n).take(pa.array(at)) for n in ("look", "steps"))], ["part", "home", "look", "steps"])

    def compare(table: pa.Table) -> pa.Table:
        steps = np.frombuffer(b"".join(table["steps"].to_pylist()), np.uint8).reshape(-1, CELLS**2).astype(np.int16)
        found = [(a[a != b], b[a != b]) for a, b in close_pairs(steps, table["home"].to_numpy(), tolerance)]
        a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*found) if found else ([], [])))
        return pa.table({"a": table["look"].take(pa.array(a)), "b": table["look"].take(pa.array(b))})

    dealt = looks.select("look", "steps").mapInArrow(deal, "part bigint, home boolean, look string, steps binary")
    return dealt.groupBy("part").applyInArrow(compare, "a string, b string")


def duplicate_pictures(pictures: DataFrame, tolerance: int = 4) -> DataFrame:
    """``(source, origin, keep_source, keep_origin, copies)``, one row per decodable picture.

    Pictures are alike if no cell's brightness (0 to 255) differs by more than ``tolerance``; likeness links
    them to groups, directly or through others.  Of each group the picture with the most
    pixels is to be kept, then the one with the smallest source and origin.
    """
    seen = stored(_looks(pictures), "picture-looks")
    looks = stored(seen.groupBy("look").agg(*[F.first(c).alias(c) for c in ("area", "cells", "steps")]), "looks")
    side = lambda name: looks.select(F.col("look").alias(name), F.struct("look", "area", "cells").alias(f"{name}_look"))
    pairs = _candidates(looks, tolerance).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").select(F.col("a_look").alias("a"), F.col("b_look").alias("b"))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    gap = F.zip_with("a.cells", "b.cells", lambda x, y: F.abs(x.cast("decimal(19,0)") * exact("b.area") - y.cast("decimal(19,0)") * exact("a.area")))
    alike = F.forall(gap, lambda g: g <= tolerance * exact("a.area") * exact("b.area"))
    pairs = pairs.where(alike)
    links = pairs.select(F.explode(F.array(F.col("a.look"), F.col("b.look"))).alias("look"), F.col("a.look").alias("hub"))
    alone = looks.select("look", F.lit(None).cast("string").alias("hub"))
    groups = connected_components(links.unionByName(alone), "look", "hub").select("look", "group_id")
    grouped = seen.select("look", "source", "origin", "pixels").join(groups, "look")
    best = grouped.groupBy("group_id").agg(F.min(F.struct((-F.col("pixels")).alias("p"), "source", "origin")).alias("best"), F.count(F.lit(1)).alias("copies"))
    return grouped.join(best, "group_id").select(
        "source", "origin", F.col("best.source").alias("keep_source"), F.col("best.origin").alias("keep_origin"), "copies"
    )
