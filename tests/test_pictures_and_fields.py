"""Duplicate pictures and field dependencies against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import data_dir
from toolmerge.operators import dependencies, pictures
from toolmerge.plans import jobs
from toolmerge.schemas import ITEM_FIELDS
from toolmerge.sources.landing import read_table

PICTURE = "source string, origin string, height int, width int, n_channels int, data binary"


def slow_cells(p):
    """Mean brightness per cell, pixel by pixel in fractions."""
    cells = [Fraction(0)] * 64
    share = lambda cell, pixel, n: max(Fraction(0), min(Fraction((cell + 1) * n, 8), pixel + 1) - max(Fraction(cell * n, 8), pixel))
    for y in range(p.height):
        for x in range(p.width):
            at = (y * p.width + x) * p.n_channels
            bright = Fraction(sum(p.data[at : at + p.n_channels]), p.n_channels)
            for i in range(y * 8 // p.height, min(7, ((y + 1) * 8 - 1) // p.height) + 1):
                for j in range(x * 8 // p.width, min(7, ((x + 1) * 8 - 1) // p.width) + 1):
                    cells[8 * i + j] += bright * share(i, y, p.height) * share(j, x, p.width)
    return [c * 64 / (p.height * p.width) for c in cells]


def slow_groups(rows):
    cells = [slow_cells(p) for p in rows]
    label = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if label[a] != label[b] and max(abs(x - y) for x, y in zip(cells[a], cells[b])) <= 4:
            label = [label[a] if k == label[b] else k for k in label]
    out = {}
    for k in set(label):
        group = [r for r, own in zip(rows, label) if own == k]
        keep = min(group, key=lambda r: (-r.height * r.width, r.source, r.origin))
        out |= {(r.source, r.origin): (keep.source, keep.origin, len(group)) for r in group}
    return out


def test_made_up_pictures_group_like_comparing_all(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 250, (5, 7, 3), np.uint8)
    flat = lambda v, h=3, w=2: np.full((h, w, 1), v, np.uint8)
    images = [base, base.repeat(3, 0).repeat(3, 1), base + 4, base + 5, rng.integers(0, 255, (9, 8, 1), np.uint8), flat(100), flat(104, 9, 9), flat(108), flat(113), flat(0, 1, 1)]
    rows = [("a" if k % 2 else "b", f"p{k}", *i.shape, i.tobytes()) for k, i in enumerate(images)]
    df = spark.createDataFrame(rows, PICTURE)
    got = {(r.source, r.origin): (r.keep_source, r.keep_origin, r.copies) for r in pictures.duplicate_pictures(df).collect()}
    assert got == slow_groups(df.collect())
    assert pictures.duplicate_pictures(df.limit(0)).count() == 0


def test_landed_pictures_group_like_comparing_all(spark):
    root = data_dir("sf0.001")
    got = {(r.source, r.origin): (r.keep_source, r.keep_origin, r.copies) for r in jobs.duplicate_pictures(spark, root).collect()}
    assert got == slow_groups(jobs.scan_images(spark, root).collect())


def test_close_pairs_link_like_comparing_all():
    rng = np.random.default_rng(5)
    centres = rng.integers(90, 160, (300, 64))  # made-up brightness: many unlike looks and a few crowds
    steps = np.concatenate([centres, *(centres[k] + rng.integers(0, spread, (150, 64)) for k, spread in enumerate((2, 4, 5, 7)))]).astype(np.int16)
    home = rng.random(len(steps)) < 0.7
    made = [(a, b) for some, own in pictures.close_pairs(steps, home, 4) for a, b in zip(some.tolist(), own.tolist())]
    close = np.abs(steps[:, None] - steps[None]).max(axis=2) <= 4
    assert all(close[a, b] and home[b] for a, b in made)

    def labels(pairs):
        label = np.arange(len(steps))
        for a, b in pairs:
            if label[a] != label[b]:
                label[label == max(label[a], label[b])] = min(label[a], label[b])
        return label.tolist()

    assert labels(made) == labels(np.argwhere(close & home[None]).tolist())


def test_unlike_pictures_are_not_compared(spark):
    rng = np.random.default_rng(6)
    rows = [("a", f"p{k}", 8, 8, 1, rng.normal(127, 12, 64).astype(np.uint8).tobytes()) for k in range(3000)]
    looks = pictures._looks(spark.createDataFrame(rows, PICTURE))
    assert pictures._candidates(looks, 4).count() == 0


def slow_dependencies(rows, fields, percent=1.0):
    rows = list({tuple(r[f] for f in fields) for r in rows})
    found = {}
    for size in range(len(fields)):
        for chosen in combinations(sorted(fields), size):
            for dependent in fields:
                if dependent in chosen or any(d == dependent and set(s) <= set(chosen) for s, d in found):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[fields.index(f)] for f in chosen)][r[fields.index(dependent)]] += 1
                wrong = len(rows) - sum(max(g.values()) for g in groups.values())
                if rows and 100 * wrong <= percent * len(rows):
                    found[chosen, dependent] = wrong
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dependencies_equal_trying_all_sets(spark, folder):
    items = read_table(spark, data_dir(folder), "assortment_items")
    got = {(tuple(r.determinants), r.dependent): r.exceptions for r in jobs.field_dependencies(spark, data_dir(folder)).collect()}
    assert got == slow_dependencies(items.collect(), ITEM_FIELDS)


def test_dependencies_of_made_up_rows(spark):
    rng = random.Random(1)
    rows = [(str(k % 7), rng.choice("xy"), None if k % 7 < 3 else "v", "same") for k in range(60)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    for percent in (0.0, 10.0, 45.0):
        got = {(tuple(r.determinants), r.dependent): r.exceptions for r in dependencies.field_dependencies(df, df.columns, percent).collect()}
        assert got == slow_dependencies(df.collect(), df.columns, percent)
    assert dependencies.field_dependencies(df.limit(0), df.columns).count() == 0


@pytest.mark.parametrize("largest_group", [0, 10, 25, 1000])
def test_dependencies_do_not_depend_on_how_rows_are_dealt(spark, largest_group):
    rng = random.Random(2)
    rows = [(f"p{k // 2}", f"f{k // 2 % 40}", rng.choice(["x", "y", None]), str(k % 9)) for k in range(90)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    for percent in (1.0, 30.0):
        found = dependencies.field_dependencies(df, df.columns, percent, largest_group).collect()
        assert {(tuple(r.determinants), r.dependent): r.exceptions for r in found} == slow_dependencies(df.collect(), df.columns, percent)
