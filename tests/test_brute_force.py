"""Jobs without a plain relational statement, checked by brute force on small data."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from toolmerge.operators.components import connected_components
from toolmerge.plans import jobs


def union_find_groups(members, edges):
    parent = {m: m for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for m, k in edges:
        by_key[k].append(m)
    for ms in by_key.values():
        for other in ms[1:]:
            a, b = find(ms[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for m in members:
        groups[find(m)].append(m)
    out = {}
    for ms in groups.values():
        for m in ms:
            out[m] = (min(ms), len(ms))
    return out


def test_picture_sharing_groups_match_union_find(spark):
    root = data_dir("odd")
    got = {r.path: (r.group_id, r.group_size) for r in jobs.picture_sharing_groups(spark, root).collect()}
    facts = jobs.product_facts(spark, root).collect()
    expected = union_find_groups([f.path for f in facts], [(f.path, n) for f in facts for n in f.picture_names])
    assert got == expected
    assert any(size > 2 for _, size in got.values())


def test_connected_components_collapse_a_long_chain(spark):
    n = 40
    edges = spark.createDataFrame([(f"m{i:03d}", f"k{i // 2 if i % 2 == 0 else (i + 1) // 2}") for i in range(n)]
                                  + [("lonely", None)], "m string, k string")
    got = {r.m: (r.group_id, r.group_size) for r in connected_components(edges, "m", "k").collect()}
    assert got.pop("lonely") == ("lonely", 1)
    expected = union_find_groups([f"m{i:03d}" for i in range(n)], [(r.m, r.k) for r in edges.collect()])
    assert got == expected


def test_percentiles_lie_within_the_stated_rank_error(spark):
    root = data_dir("sf0.01")
    tools = jobs.tools(spark, root).where(F.col("description").isNotNull() & F.col("body_diameter").isNotNull())
    values = defaultdict(list)
    for r in tools.select("description", "body_diameter").collect():
        values[r.description].append(r.body_diameter)
    got = jobs.diameter_percentiles_by_description(spark, root).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[r.description])
        n = len(vs)
        assert r.n_values == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks), (r.description, q, v)


def test_approximate_distinct_products_within_five_percent(spark):
    root = data_dir("sf0.1")
    got = {r.gtc_generic_class_id: r.approx_products for r in jobs.approx_distinct_products_by_class(spark, root).collect()}
    exact = {
        r.gtc_generic_class_id: r.n
        for r in jobs._t(spark, root, "assortment_items")
        .where(F.col("gtc_generic_class_id").isNotNull())
        .groupBy("gtc_generic_class_id")
        .agg(F.count_distinct("product_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_equivalent_types_rank_candidates_sharing_words(spark):
    rows = jobs.equivalent_tools_across_vendors(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r.gtc_generic_class_id is None or (r.rank >= 1 and r.shared_words and 0 < r.word_similarity <= 1)
    best = {r.tool_type: r for r in rows if r.rank == 1}
    assert "drill" in best and "drill" in best["drill"].shared_words


def test_change_log_of_a_product_with_very_many_versions(spark):
    import datetime as dt

    from toolmerge import schemas
    from toolmerge.operators.assortment import item_change_log

    rows = []
    for i in range(60):
        version = f"1.{i // 3}"  # changes every third delivery
        unit = "metric" if i % 7 else "inches"
        ts = f"2024-01-01T00:{i // 60:02d}:{i % 60:02d}"
        rows.append(("HOT", "c", "v", ts, ts, "h.p21", "/h.p21", version, unit, f"/d{i:03d}.xml",
                     dt.datetime(2024, 2, 1) + dt.timedelta(hours=i)))
    rows.append(rows[10])  # an exact copy
    rows += [("P2", "c", "v", "2024-01-01T00:00:00", "x", "p.p21", "/p.p21", "1.0", "metric", "/a.xml",
              dt.datetime(2024, 1, 1)),
             ("P2", "c", "v", "2024-01-02T00:00:00", "x", "p.p21", "/p.p21", "1.1", None, "/b.xml",
              dt.datetime(2024, 1, 2))]
    items = spark.createDataFrame(rows, schemas.ASSORTMENT_ITEMS)
    # Keep the range partitions apart so the product's versions span several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread_over = (items.repartitionByRange("product_id", "p21_value_change_timestamp")
                       .select(F.spark_partition_id()).distinct().count())
        got = sorted((r.product_id, r.from_changed_at, r.to_changed_at, tuple(r.changed_fields))
                     for r in item_change_log(items).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spread_over > 3

    expected = []
    by_product = {}
    for r in dict.fromkeys(rows):
        by_product.setdefault(r[0], []).append(r)
    for pid, versions in by_product.items():
        versions.sort(key=lambda r: (r[3], r[10], r[9]))
        for a, b in zip(versions, versions[1:]):
            diff = tuple(sorted(f for i, f in enumerate(schemas.ITEM_FIELDS) if a[i] != b[i]))
            if diff:
                expected.append((pid, dt.datetime.fromisoformat(a[3]), dt.datetime.fromisoformat(b[3]), diff))
    assert got == sorted(expected)
    assert len(got) > 25


def test_quarantine_splits_lose_nothing(spark):
    from toolmerge.operators import assortment, library
    from toolmerge.sources.landing import read_table

    root = data_dir("odd")
    items = read_table(spark, root, "assortment_items")
    passing, failing = assortment.validate_items(items)
    assert passing.count() + failing.count() == items.count()
    assert passing.exceptAll(items).isEmpty()

    docs = read_table(spark, root, "library_documents")
    good, bad = library.quarantine_documents(docs)
    assert good.count() + bad.count() == docs.count()
    entries = library.explode_entries(docs)
    ok, failed = library.validate_entries(entries)
    assert ok.count() + failed.count() == entries.count()
