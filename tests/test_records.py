"""Product records and the jobs on them, against separate builds and brute force."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, norm, spark_rows
from tests.conftest import data_dir
from tests.test_refresh import expected_tools
from toolmerge import schemas
from toolmerge.operators import sizes
from toolmerge.operators.assortment import latest_items
from toolmerge.operators.library import explode_entries, latest_entries
from toolmerge.plans import jobs, records
from toolmerge.sources.landing import read_arrivals, read_inputs

SIZED = "producer string, product_id string, description string, diameter_mm double, length_mm double"


def built_at_once(inputs):
    """Records from one build over the newest passing rows."""
    passing = dataclasses.replace(inputs, assortment_items=latest_items(records.passing_items(inputs.assortment_items)))
    entries = latest_entries(records.passing_entries(inputs.library_documents))
    tools = expected_tools(passing, entries).withColumn("image", F.col("image.origin"))
    return records.as_records(tools)


def arrived_by(inputs, arrivals, day: dt.date):
    """The input rows that had arrived by the end of ``day``."""
    end = F.lit(f"{day + dt.timedelta(days=1)}T00:00:00+00:00").cast("timestamp")
    late = arrivals.where(F.col("arrived_at") >= end)

    def early(name, key):
        table = getattr(inputs, name)
        gone = late.where(F.col("source_table") == name)
        return table.join(gone, table[key] == gone["ref"], "left_anti")

    return dataclasses.replace(
        inputs,
        assortment_items=inputs.assortment_items.where(F.col("delivered_at") < end),
        product_files=inputs.product_files.where(F.col("modified_at") < end),
        **{n: early(n, k) for n, k in [("gtc_classes", "id"), ("product_pictures", "origin"), ("library_documents", "doc_path"), ("library_images", "origin")]},
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_master_equals_a_build_from_the_newest_passing_rows(spark, scratch, folder):
    root = data_dir(folder)
    got = records.product_master(spark, root, f"{scratch}/master")
    assert got.columns == records.RECORD_COLUMNS
    assert_same(spark_rows(got, got.columns), spark_rows(built_at_once(read_inputs(spark, root)), got.columns))
    assert got.count() == got.select("producer", "product_id").distinct().count()
    for name, job in [("items", jobs.validate_assortment_items), ("entries", jobs.validate_library_entries), ("documents", jobs.quarantine_bad_library_documents)]:
        stored, failing = spark.read.parquet(f"{scratch}/master/{name}/quarantine"), job(spark, root)
        assert_same(spark_rows(stored, failing.columns), spark_rows(failing, failing.columns))


def test_past_days_hold_only_what_had_arrived(spark):
    root = data_dir("odd")
    inputs, arrivals = read_inputs(spark, root), read_arrivals(spark, root)
    days = [dt.date(2021, 12, 31), dt.date(2023, 6, 14), dt.date(2026, 1, 1)]
    got = records.catalog_as_of(spark, root, [*days, days[0]])
    for day in days:
        want = built_at_once(arrived_by(inputs, arrivals, day))
        assert_same(spark_rows(got.where(F.col("as_of") == F.lit(day)), want.columns), spark_rows(want, want.columns))
    assert got.select("as_of").distinct().count() == len(days)


def test_changes_are_the_differences_between_full_builds(spark):
    root = data_dir("odd")
    inputs, arrivals = read_inputs(spark, root), read_arrivals(spark, root)
    rows = records.refresh_changes(spark, root).collect()
    steps = sorted({r.step for r in rows})
    columns = schemas.TOOLS_COLUMNS

    def build(day):
        found = defaultdict(Counter)
        for r in expected_tools(arrived_by(inputs, arrivals, day)).collect():
            found[r.producer, r.product_id][tuple(norm(r[c], c) for c in columns)] += 1
        return found

    for step in [steps[0], steps[len(steps) // 3], steps[-2], steps[-1]]:
        before, after = build(step - dt.timedelta(days=1)) if step > steps[0] else {}, build(step)
        want = {p: "added" if p not in before else "removed" if p not in after else "replaced"
                for p in {*before, *after} if before.get(p) != after.get(p)}
        assert {(r.producer, r.product_id): r.change for r in rows if r.step == step} == want
    last = {}
    for r in sorted(rows, key=lambda r: r.step):
        last[r.producer, r.product_id] = r.change
    assert {p for p, change in last.items() if change != "removed"} == set(build(dt.date(2030, 1, 1)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_delivered_row_is_accounted_for(spark, folder):
    root = data_dir(folder)
    audit = records.delivery_audit(spark, root).collect()
    assert all(r.received == r.rejected + r.superseded + r.current and min(r.rejected, r.superseded, r.current) >= 0 for r in audit)
    current = Counter()
    for r in audit:
        current[r.producer] += r.current
    assert current == Counter(r.producer for r in records.records(spark, root).collect())
    received = Counter(r.source_file for r in read_inputs(spark, root).assortment_items.collect())
    assert {r.delivery: r.received for r in audit if r.producer == "vendor_a"} == received
    bad = {r.doc_path for r in jobs.quarantine_bad_library_documents(spark, root).collect()}
    documents = {r.doc_path for r in read_inputs(spark, root).library_documents.collect()}
    assert {r.delivery: r.readable for r in audit if r.producer == "vendor_b"} == {d: d not in bad for d in documents}


def slow_alternative(a, others):
    words = lambda text: set(re.findall(r"[^\W_]+", text.lower()))
    found = []
    if a.description is not None and a.diameter_mm is not None:
        for b in others:
            if b.diameter_mm is None or b.description is None:
                continue
            shared = sum(w in a.description.lower() for w in words(b.description))
            if shared:
                far = a.length_mm is None or b.length_mm is None
                found.append((-shared, len(words(b.description)) - shared, abs(a.diameter_mm - b.diameter_mm),
                              far, 0 if far else abs(a.length_mm - b.length_mm), b.product_id))
    best = min(found, default=None)
    return (best[5], -best[0], best[2]) if best else (None, None, None)


def check_alternatives(rows, found):
    others = [r for r in rows if r.producer == "vendor_b"]
    want = {r.product_id: slow_alternative(r, others) for r in rows if r.producer == "vendor_a"}
    assert {r.product_id: (r.alternative_id, r.shared_words, r.diameter_gap_mm) for r in found} == want


def test_alternatives_equal_comparing_all_products(spark):
    for folder in ["sf0.01", "odd"]:
        root = data_dir(folder)
        check_alternatives(records.records(spark, root).collect(), records.closest_alternatives(spark, root).collect())


def test_alternatives_with_ties_and_rounded_differences(spark):
    inch = 0.125 * 25.4  # 3.175, and the next double above it
    above = math.nextafter(inch, 4)
    b = [("tap", 5.0, 10.0), ("tap", 7.0, 10.0), ("tap", 7.0, 12.0), ("tap", 7.0, None), ("Tap", 5.0, 12.0), ("long drill", inch, 50.0),
         ("long drill", above, 40.0), ("drill", 9.0, 1.0), ("mill", None, 1.0), (None, 1.0, 1.0), ("drill long", above, 41.0)]
    a = [("machine TAP", 6.0, 11.0), ("machine tap", 6.0, None), ("tapping", 6.0, 12.5), ("a long-drill", 12.0, 44.0), ("drill", 12.0, 44.0),
         ("mill", 2.0, 2.0), ("", 1.0, 1.0), (None, 1.0, 1.0), ("tap", None, 1.0), ("long drill", 3.0, 40.5)]
    rows = [("vendor_a", f"a{i}", *r) for i, r in enumerate(a)] + [("vendor_b", f"b{i}", *r) for i, r in enumerate(b)]
    df = spark.createDataFrame(rows, SIZED)
    found = sizes.closest_alternatives(df.where("producer = 'vendor_a'"), df.where("producer = 'vendor_b'"))
    check_alternatives(df.collect(), found.collect())
    assert sizes.closest_alternatives(df.limit(0), df.limit(0)).count() == 0


def test_nearest_values_read_each_range_once(spark):
    asked, offered = [k * 0.37 for k in range(900)], [k * k * 0.01 for k in range(150)]
    frame = lambda values: spark.createDataFrame([("tap", v) for v in values], "kind string, size double")
    found = sizes.nearest_values(frame(asked), frame(offered), ["kind"], "size")
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    least = {a: min(abs(a - o) for o in offered) for a in asked}
    assert {(r["size"], r.found) for r in found.collect()} == {(a, o) for a in asked for o in offered if abs(a - o) == least[a]}


def test_outliers_equal_exact_medians(spark):
    root = data_dir("sf0.01")
    groups = defaultdict(list)
    for r in records.records(spark, root).collect():
        for measure, size in (("diameter", r.diameter_mm), ("length", r.length_mm)):
            if r.description and size is not None and size > 0:
                groups[measure, r.description].append((r.producer, r.product_id, math.log(size)))
    want = {}
    for (measure, _), members in groups.items():
        usual = statistics.median(x for *_, x in members)
        spread = max(0.1, 1.4826 * statistics.median(abs(x - usual) for *_, x in members))
        want |= {(p, i, measure): (math.exp(usual), abs(x - usual) / spread) for p, i, x in members if abs(x - usual) / spread > 3.5}
    got = {(r.producer, r.product_id, r.measure): (r.usual_mm, r.score) for r in records.size_outliers(spark, root).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_datasheets_hold_every_property(spark, folder):
    root = data_dir(folder)
    inputs = read_inputs(spark, root)
    ancestry = {r.id: r.path for r in jobs.class_ancestry(spark, root).collect()}
    names = {r.id: r.description or r.id for r in jobs.flatten_names(spark, root).collect()}
    items = {r.product_id: r for r in latest_items(records.passing_items(inputs.assortment_items)).collect()}
    files = {r.p21_file_name: r.path for r in jobs.latest_product_facts(spark, root).collect()}
    properties = defaultdict(lambda: defaultdict(list))
    for r in jobs.all_numeric_properties(spark, root).coalesce(1).collect():
        properties[r.path][r.label, r.unit].append(r.value)
    sheets = records.tool_datasheets(spark, root).collect()
    assert {s.product_id for s in sheets} == set(items)
    for s in sheets:
        item = items[s.product_id]
        assert s.path == files.get(item.p21_file_name)
        assert s.class_path == [names[c] for c in reversed(ancestry.get(item.gtc_generic_class_id, []))]
        want = properties.get(s.path, {}) if s.path else {}
        order = sorted(want, key=lambda k: [(x is not None, x or "") for x in k])
        assert [(p.label, p.unit, p["values"]) for p in s.properties] == [(*k, want[k]) for k in order]


def test_holders_fit_within_the_play(spark):
    shanks = spark.createDataFrame([(6.0, 2), (6.3, 1), (50.0, 4), (0.3, 1)], "shank_mm double, tools bigint")
    holders = spark.createDataFrame([("h1", 6.5), ("h2", 6.0), ("h3", 5.999), ("h4", 6.7), ("h5", 0.8)], "holder_id string, bore_mm double")
    for play in (0.5, 0.0, 3.0):
        got = {(r.shank_mm, r.holder_id, r.tools) for r in sizes.within_play(shanks, holders, play).collect()}
        want = set()
        for s in shanks.collect():
            taken = {(s.shank_mm, h.holder_id, s.tools) for h in holders.collect() if 0 <= h.bore_mm - s.shank_mm <= play}
            want |= taken or {(s.shank_mm, None, s.tools)}
        assert got == want
    root = data_dir("sf0.1")
    rows = records.holders_for_tools(spark, root).collect()
    assert all(r.bore_mm is None or 0 <= r.bore_mm - r.shank_mm <= 0.5 for r in rows) and any(r.holder_id for r in rows)


def test_texts_in_a_library_are_no_entries(spark):
    text = '{"version": 1, "data": ["{\\"type\\": \\"drill\\"}", {"type": "tap"}, null, 3]}'
    entries = explode_entries(spark.createDataFrame([("a", text)], schemas.LIBRARY_DOCUMENTS)).orderBy("position")
    types = entries.select(F.try_variant_get(F.col("entry").getItem("type"), "$", "string")).collect()
    assert [r[0] for r in types] == [None, "tap", None, None]
