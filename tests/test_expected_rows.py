"""Expected rows written out by hand for small inputs (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from toolmerge import schemas
from toolmerge.operators import assortment, hierarchy, product_files


def classes(spark, links):
    return spark.createDataFrame([(i, p, None, None, None) for i, p in links], schemas.GTC_CLASSES)


def items(spark, rows):
    """Items from (product, class, change time, file name, delivery day) tuples."""
    full = [
        (product, cls, "v", changed, changed, file, "url", "1.10", "metric", f"/d{day}.xml", dt.datetime(2024, 1, day))
        for product, cls, changed, file, day in rows
    ]
    return spark.createDataFrame(full, schemas.ASSORTMENT_ITEMS)


def files(spark, texts):
    return spark.createDataFrame([(path, text, dt.datetime(2024, 1, 1)) for path, text in texts], schemas.PRODUCT_FILES)


LINKS = [("root", None), ("kind", "root"), ("leaf", "kind"), ("lost", "gone"), ("a", "b"), ("b", "a"), ("own", "own")]


def test_ancestry_of_chains_orphans_and_cycles(spark):
    got = {r.id: (r.root_id, r.depth, r.path, r.status) for r in hierarchy.class_ancestry(classes(spark, LINKS)).collect()}
    assert got == {
        "root": ("root", 0, ["root"], "ok"),
        "kind": ("root", 1, ["kind", "root"], "ok"),
        "leaf": ("root", 2, ["leaf", "kind", "root"], "ok"),
        "lost": ("lost", 0, ["lost"], "orphan"),
        "a": ("b", 1, ["a", "b"], "cycle"),
        "b": ("a", 1, ["b", "a"], "cycle"),
        "own": ("own", 0, ["own"], "cycle"),
    }


def test_subtree_counts_include_every_class_below(spark):
    products = spark.createDataFrame([("leaf",), ("leaf",), ("kind",), ("a",), ("gone",), (None,)], "gtc_generic_class_id string")
    got = {r.id: (r.own_products, r.subtree_products) for r in hierarchy.class_subtree_counts(classes(spark, LINKS), products).collect()}
    assert got == {"root": (0, 3), "kind": (1, 3), "leaf": (2, 2), "lost": (0, 0), "a": (1, 1), "b": (0, 1), "own": (0, 0)}


def test_late_rows_follow_a_newer_version_delivered_earlier(spark):
    old, new = "2023-01-01T00:00:00", "2023-06-01T00:00:00"
    rows = items(spark, [
        ("1", "c", new, "f", 2), ("1", "c", old, "f", 3),  # late
        ("2", "c", new, "f", 2), ("2", "c", old, "f", 2),  # the same delivery
        ("3", "c", old, "f", 2), ("3", "c", new, "f", 3),  # in order
        ("4", "c", new, "f", 2), ("4", "c", "", "f", 3),  # no time to compare
    ])
    (row,) = assortment.late_deliveries(rows).collect()
    assert (row.product_id, row.source_file, row.delivered_at) == ("1", "/d3.xml", dt.datetime(2024, 1, 3))
    assert row.newest_seen - row.changed_at == dt.timedelta(days=151)


VALUES = """HEADER;
FILE_NAME (/* name */ '1.p21', /* time_stamp */ '2024-01-01T00:00:00');
DATA;
#1 = UNIT ('mm');
#2 = NUMERICAL_VALUE ('body diameter', $, #1, '12');
#3 = NUMERICAL_VALUE ('body diameter', $, #1, '9.5');
#4 = NUMERICAL_VALUE ('angle', $, $, '-5E-1');
"""


def test_stepped_tools_list_their_diameters(spark):
    rising = VALUES.replace("'9.5'", "'20'")
    single = VALUES.replace("'9.5'", "'20'").replace("#3 = NUMERICAL_VALUE ('body diameter'", "#3 = NUMERICAL_VALUE ('length'")
    got = product_files.stepped_tools(files(spark, [("/a", VALUES), ("/b", rising), ("/c", single)])).collect()
    assert {r.path: (r.p21_file_name, r.step_count, r.diameters, r.first_is_largest) for r in got} == {
        "/a": ("1.p21", 2, [12.0, 9.5], True),
        "/b": ("1.p21", 2, [12.0, 20.0], False),
    }


def test_numeric_properties_resolve_units(spark):
    got = product_files.numeric_properties(files(spark, [("/a", VALUES)])).collect()
    assert sorted((r.entity, r.label, r.unit, r.value_text, r.value) for r in got) == [
        (2, "body diameter", "mm", "12", 12.0),
        (3, "body diameter", "mm", "9.5", 9.5),
        (4, "angle", None, "-5E-1", -0.5),
    ]
