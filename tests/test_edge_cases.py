"""Edge cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from toolmerge import schemas
from toolmerge.functions import p21
from toolmerge.functions.keywords import keyword_overlap
from toolmerge.functions.names import image_base_name, image_label
from toolmerge.functions.timestamps import epoch_millis_to_seconds, iso_or_space_utc, iso_utc
from toolmerge.operators import joins, library, reports, search
from toolmerge.operators.assortment import complete_items, latest_items
from toolmerge.operators.product_files import product_facts
from toolmerge.plans.feeds import union_catalogs


def tools_rows(spark, rows):
    """Tools rows from (description, body_diameter, unit_system, producer, body_length) tuples."""
    full = [
        (None, f"p{i}", unit, None, None, desc, diam, length, None, None, None, producer or "vendor_a", None)
        for i, (desc, diam, unit, producer, length) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.TOOLS)


def test_image_names_for_any_scheme(spark):
    df = spark.createDataFrame([("hdfs://host/any/a_b.png",), ("file:///x/P1%20alt.jpg",)], "origin string")
    got = df.select(image_base_name(F.col("origin")).alias("n")).select("n", image_label(F.col("n")).alias("l")).collect()
    assert [(r.n, r.l) for r in got] == [("a_b.png", "a b.png"), ("P1%20alt.jpg", "P1%20alt.jpg")]


P21 = """ISO-10303-21;
HEADER;
FILE_DESCRIPTION (('x'), '2;1');
FILE_NAME (
/* name */ '123.p21',
/* time_stamp */ '2024-01-01T00:00:00');
ENDSEC;
DATA;
#1 = LANGUAGE ($, 'eng');
#2 = STRING_WITH_LANGUAGE ('product_picture', #1);
#3 = EXTERNAL_FILE_ID_AND_LOCATION ('pic 5.jpg', $);
#4 = STRING_WITH_LANGUAGE ('product_family_drawing', #1);
#5 = EXTERNAL_FILE_ID_AND_LOCATION ('drawing_5.jpg', $);
#6 = EXTERNAL_FILE_ID_AND_LOCATION ('pic 5.jpg', $);
#7 = UNIT ('mm');
#8 = NUMERICAL_VALUE ('chamfer body length', $, #7, '8');
#9 = NUMERICAL_VALUE ('body diameter', $, #7, '20');
#10 = NUMERICAL_VALUE ('body diameter', $, #7, '10');
#11 = NUMERICAL_VALUE ('body diameter', $, #7, '30');
#12 = NUMERICAL_VALUE ('body length', $, #7, '7.5');
ENDSEC;
END-ISO-10303-21;
"""


def test_p21_facts_first_statement_wins(spark):
    files = spark.createDataFrame([("/a/123.p21", P21, dt.datetime(2024, 1, 1))], schemas.PRODUCT_FILES)
    (row,) = product_facts(files).collect()
    assert row.p21_file_name == "123.p21"
    assert row.picture_names == ["pic 5.jpg", "drawing_5.jpg"]
    assert row.body_diameter == 20.0
    assert row.body_length == 8.0  # the chamfer length comes first and contains "body length"


def test_p21_exact_labels_and_numbers(spark):
    text = ("DATA;\n#1 = NUMERICAL_VALUE ('chamfer body length', $, $, '8');\n"
            "#2 = NUMERICAL_VALUE ('body diameter', $, $, '-2');\n#3 = NUMERICAL_VALUE ('body diameter', $, $, '9');\n")
    files = spark.createDataFrame([("/e.p21", text, dt.datetime(2024, 1, 1))], schemas.PRODUCT_FILES)
    loose = product_facts(files).first()
    exact = product_facts(files, exact=True).first()
    assert (loose.body_diameter, loose.body_length) == (None, 8.0)
    assert (exact.body_diameter, exact.body_length) == (-2.0, None)


def test_p21_positional_header_and_crlf(spark):
    text = "HEADER;\r\nFILE_NAME ('9.p21', 'x');\r\nDATA;\r\n#1 = NUMERICAL_VALUE ('body diameter', $, $, '5.');\r\n"
    files = spark.createDataFrame([("/b.p21", text, dt.datetime(2024, 1, 1))], schemas.PRODUCT_FILES)
    (row,) = product_facts(files).collect()
    assert (row.p21_file_name, row.picture_names, row.body_diameter, row.body_length) == ("", [], 5.0, None)


@pytest.mark.parametrize(
    "text,strict,loose",
    [("7", 7.0, 7.0), ("6.25", 6.25, 6.25), (".5", 0.5, 0.5), ("5.", 5.0, 5.0), ("-2", None, -2.0),
     ("+0.01", None, 0.01), ("5E-05", None, 0.00005), ("1.2.3", None, None), ("", None, None), (".", None, None)],
)
def test_number_rules(spark, text, strict, loose):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(p21.plain_number(F.col("t")).alias("s"), p21.any_number(F.col("t")).alias("a")).first()
    assert (row.s, row.a) == (strict, loose)


def test_semicolon_inside_a_string_does_not_end_a_statement(spark):
    text = "DATA;\n#1 = NUMERICAL_VALUE ('body diameter; step 1', $, $, '12');\n"
    df = spark.createDataFrame([(text,)], "content string")
    assert df.select(p21.labelled_value_text(F.col("content"), "body diameter")).first()[0] == "12"


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2023-11-14T22:13:20",), ("2023-11-14T22:13:20.5Z",), ("2023-11-14 22:13:20",), ("20.06.2023",), ("",)],
            "t string",
        )
        got = df.select(
            F.unix_micros(iso_utc(F.col("t"))).alias("a"), F.unix_micros(iso_or_space_utc(F.col("t"))).alias("b")
        ).collect()
        micros = 1700000000 * 1_000_000
        assert [(r.a, r.b) for r in got] == [
            (micros, micros), (micros + 500_000, None), (None, micros), (None, None), (None, None)
        ]
        ms = spark.createDataFrame([(1700000000999,), (-1500,), (None,)], "m long")
        secs = [r[0] for r in ms.select(F.unix_seconds(epoch_millis_to_seconds(F.col("m")))).collect()]
        assert secs == [1700000000, -1, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keyword_matching_is_whole_token_and_case_sensitive(spark):
    tools = tools_rows(spark, [(d, 1.0, "metric", None, 1.0) for d in ["spot drill", "drilling", "drill, long", "Drill", None]])
    assert {r.description for r in search.search_keyword(tools, "drill").collect()} == {"spot drill", "drilling", "drill, long"}
    assert [r.description for r in search.search_any_keyword(tools, ["drill"]).collect()] == ["spot drill"]
    assert search.search_any_keyword(tools, []).count() == 0
    assert search.search_any_keyword(tools, ["spot drill"]).count() == 0
    df = spark.createDataFrame([("a  drill drill",)], "d string")
    assert df.select(keyword_overlap(F.col("d"), ["drill", "a", ""])).first()[0] == 3


def test_unit_conversion_only_for_exact_inches(spark):
    tools = tools_rows(spark, [("a", 50.0, "metric", None, 1.0), ("b", 2.0, "inches", None, 3.0),
                               ("c", 2.0, "inch", None, 1.0), ("d", None, "metric", None, 1.0)])
    assert {r.description for r in search.search_max_diameter(tools, 50).collect()} == {"a", "c"}
    assert search.search_min_length(tools, 76.2).count() == 0  # 3 in is 76.19999999999999 mm
    assert search.search_min_length(tools, 76.19).count() == 1


def test_diameter_reports(spark):
    tools = tools_rows(spark, [("a", 1.0, "metric", None, None), ("a", 3.0, "metric", None, None),
                               ("a", None, "metric", None, None), ("b", None, "metric", None, None),
                               (None, 5.0, "metric", None, None)])
    rows = reports.diameter_range_by_description(tools, with_avg=True).collect()
    assert [tuple(r) for r in rows] == [("a", 3.0, 1.0, 2.0, 3)]
    counts = spark.createDataFrame(
        [(2.0, "metric"), (2.0, "metric"), (2.0, "inches"), (3.0, None), (None, "metric")], "body_diameter double, unit_system string"
    )
    got = {tuple(r) for r in reports.count_by_diameter(counts).collect()}
    assert got == {(2.0, 3, "metric"), (2.0, 3, "inches"), (3.0, 1, None)}


def test_type_pictures_fan_out_and_empty_type_matches_all(spark):
    images = spark.createDataFrame(
        [(f"file:///i/{n}", 1, 1, 3, 16, b"x") for n in ["drill.png", "spot_drill.png", "tap.png"]]
        + [("file:///i/Thumbs.db", -1, -1, -1, -1, b"")],
        schemas.PICTURES,
    )
    entries = spark.createDataFrame([(0, "drill"), (1, "reamer"), (2, ""), (3, None)], "position int, tool_type string")
    got = joins.attach_type_pictures(entries, images).groupBy("position").agg(F.count("image_label").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert {(r.position, r.n, r.rows) for r in got.collect()} == {(0, 2, 2), (1, 0, 1), (2, 3, 3), (3, 0, 1)}
    best = joins.attach_type_pictures(entries, images, best_only=True).collect()
    assert {(r.position, r.image_label) for r in best} == {(0, "drill.png"), (1, None), (2, "tap.png"), (3, None)}


def test_product_pictures_both_one_or_none(spark):
    facts = spark.createDataFrame(
        [("/a", ["p.jpg", "d.jpg"]), ("/b", ["p.jpg", "x.jpg"]), ("/c", ["x.jpg"]), ("/d", [])],
        "path string, picture_names array<string>",
    )
    pics = spark.createDataFrame(
        [("file:///pics/p.jpg", 1, 1, 3, 16, b"a"), ("hdfs://nn/pics/d.jpg", 1, 1, 3, 16, b"b")], schemas.PICTURES
    )
    got = joins.attach_pictures(facts, pics).groupBy("path").agg(F.count("image_name").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert {(r.path, r.n, r.rows) for r in got.collect()} == {("/a", 2, 2), ("/b", 1, 1), ("/c", 0, 1), ("/d", 0, 1)}
    first = joins.attach_pictures(facts, pics, first_only=True).collect()
    assert {(r.path, r.image_name) for r in first} == {("/a", "p.jpg"), ("/b", "p.jpg"), ("/c", None), ("/d", None)}


def test_file_names_match_exactly(spark):
    items = spark.createDataFrame([("1", "123.p21"), ("2", "777.p21")], "product_id string, p21_file_name string")
    facts = spark.createDataFrame([("/x", "123.p21"), ("/y", "9123.p21"), ("/z", "")], "path string, p21_file_name string")
    got = {(r.product_id, r.path) for r in joins.attach_product_files(items, facts).collect()}
    assert got == {("1", "/x"), ("2", None)}


def test_complete_items_keep_empty_text_and_copies(spark):
    row = ("007", "c", "v$", "", "", "007.p21", "/p21/007.p21", "1.10", "metric", "/d.xml", dt.datetime(2024, 1, 1))
    items = spark.createDataFrame([row, row, row[:8] + (None,) + row[9:]], schemas.ASSORTMENT_ITEMS)
    got = complete_items(items).collect()
    assert len(got) == 2 and got[0].gtc_generic_version == "1.10" and got[0].product_id == "007"


def test_latest_item_ignores_late_older_versions(spark):
    def item(ts, delivered, version):
        return ("1", "c", "v", ts, ts, "1.p21", "/1.p21", version, "metric", f"/{delivered}.xml",
                dt.datetime(2024, 1, delivered))

    items = spark.createDataFrame([item("2024-01-02T00:00:00", 2, "new"), item("2023-01-01T00:00:00", 9, "old"),
                                   item("", 10, "undated")], schemas.ASSORTMENT_ITEMS)
    assert latest_items(items).first().gtc_generic_version == "new"


@pytest.mark.parametrize(
    "versions,winner",
    [(["b", "ab", "a", ""], ""), (["b", None, "a"], None), (["ab", "b", "a"], "a"), (["é", "z", "ü"], "z")],
)
def test_latest_item_ties_go_to_the_smallest_text(spark, versions, winner):
    def item(version):
        return ("1", "c", "v", "2024-01-02T00:00:00", "x", "1.p21", "/1.p21", version, "metric", "/d.xml",
                dt.datetime(2024, 1, 2))

    items = spark.createDataFrame([item(v) for v in versions], schemas.ASSORTMENT_ITEMS)
    assert latest_items(items).first().gtc_generic_version == winner


def test_library_documents_validity(spark):
    docs = spark.createDataFrame(
        [("a", '{"version": 1.3, "data": [{"type": "drill", "note": "kept"}]}'),
         ("b", '{"version": "1.3", "data": []}'),
         ("c", '{"version": 1, "data": [{"type": "x"}'),
         ("d", '{"data": []} trailing'),
         ("e", "[1, 2]"),
         ("f", '{"version": 2}'),
         ("g", '{"a": 1}{"b": 2}'),
         ("h", '{"data": []}]'),
         ("i", '{"data": []}, 5'),
         ("j", '{"data": [1]}, 5] tail'),
         ("k", "  \n "),
         ("l", "null"),
         ("m", '\n {"data": [{"type": "x"}]}\n')],
        schemas.LIBRARY_DOCUMENTS,
    )
    summary = {r.doc_path: (r.parsed, r.version, r.entries) for r in library.scan_summary(docs).collect()}
    assert summary == {"a": (True, "1.3", 1), "b": (True, "1.3", 0), "c": (False, None, None), "d": (False, None, None),
                       "e": (False, None, None), "f": (True, "2", None), "g": (False, None, None),
                       "h": (False, None, None), "i": (False, None, None), "j": (False, None, None),
                       "k": (False, None, None), "l": (False, None, None), "m": (True, None, 1)}
    _, bad = library.quarantine_documents(docs)
    assert {(r.doc_path, r.reason) for r in bad.collect()} == {
        ("c", "not_json"), ("d", "not_json"), ("e", "no_data"), ("f", "no_data"), ("g", "not_json"),
        ("h", "not_json"), ("i", "not_json"), ("j", "not_json"), ("k", "not_json"), ("l", "no_data")}


def test_library_entry_residual_and_checks(spark):
    doc = ('{"version": 1, "data": [{"product-id": "B-1", "product-link": "https://example.com/p/1", "type": "flat end mill",'
           ' "unit": "inches", "GRADE": "general", "geometry": {"DC": 0.25, "LCF": 0.75, "flutes": 2},'
           ' "holder": {"last_modified": 1700000000999}, "guid": "g-1", "vendor": "b", "post-process": {"n": 1},'
           ' "start-values": {"n": 1}, "note": "kept"}, {"product-id": "", "holder": null, "geometry": {"DC": 1}}]}')
    entries = library.explode_entries(spark.createDataFrame([("p", doc)], schemas.LIBRARY_DOCUMENTS))
    keys = [sorted(r[0].keys()) for r in entries.select(library.residual(F.col("entry"))).collect()]
    assert keys == [["geometry", "note"], ["geometry"]]
    _, failing = library.validate_entries(entries)
    (row,) = failing.collect()
    assert row.reasons == ["empty:product-id", "missing:geometry.LCF", "missing:holder.last_modified",
                           "missing:type", "missing:unit"]


def test_union_by_name_rejects_different_columns(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2)], "b string, a int")
    assert sorted(tuple(r) for r in union_catalogs(a, b).collect()) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        union_catalogs(a, spark.createDataFrame([(1,)], "a int"))


def test_percentiles_in_millimetres(spark):
    tools = tools_rows(spark, [("a", 1.0, "inches", None, None), ("a", 2.0, "inches", None, None),
                               ("a", 30.0, "metric", None, None)])
    own = reports.diameter_percentiles_by_description(tools).first()
    mm = reports.diameter_percentiles_by_description(tools, in_mm=True).first()
    assert (own.n_values, own.p50, own.p90) == (3, 2.0, 30.0)
    assert (mm.n_values, mm.p50, mm.p90) == (3, 30.0, 50.8)


def test_long_quoted_names_and_numbers_with_line_ends(spark):
    from toolmerge.functions import p21

    name = "x" * 100_000 + ".p21"
    row = spark.createDataFrame([(f"/* name */ '{name}'", "7\n", "7.5")], "content string, bad string, good string").select(
        p21.declared_file_name(F.col("content")).alias("name"), p21.plain_number(F.col("bad")).alias("bad"), p21.plain_number(F.col("good")).alias("good")
    ).first()
    assert (row.name, row.bad, row.good) == (name, None, 7.5)


def test_unmatched_types_account_for_entries_without_a_picture(spark):
    from tests.conftest import data_dir
    from toolmerge.plans import jobs

    missing = jobs.join_type_images(spark, data_dir("odd")).where("tool_type IS NOT NULL AND image_label IS NULL")
    want = {(r.tool_type, r["count"]) for r in missing.groupBy("tool_type").count().collect()}
    assert {tuple(r) for r in jobs.unmatched_tool_types(spark, data_dir("odd")).collect()} == want


def test_an_odd_entry_costs_only_its_own_fields(spark):
    # Made-up library texts with deliberate faults.
    docs = spark.createDataFrame(
        [("a", '{"data": [{"product-id": "1", "type": "drill", "geometry": {"DC": 1, "DC": 2}}, 5, null, "t",'
               ' {"product-id": "2", "geometry": {"DC": 3.5}}]}'),
         ("b", "{'data': []}"),
         ("c", '{"data": ["line\nbreak"]}'),
         ("d", '{"data": [NaN]}')],
        schemas.LIBRARY_DOCUMENTS,
    )
    entries = library.project_nested(library.explode_entries(docs)).select("position", "product_id", "tool_type", "dc")
    assert sorted(tuple(r) for r in entries.collect()) == [
        (0, "1", "drill", None), (1, None, None, None), (2, None, None, None), (3, None, None, None), (4, "2", None, 3.5)]
    good, bad = library.quarantine_documents(docs)
    assert [r.doc_path for r in good.collect()] == ["a"]
    assert {(r.doc_path, r.reason) for r in bad.collect()} == {("b", "not_json"), ("c", "not_json"), ("d", "not_json")}


def test_compound_words_fit_their_parts(spark):
    from toolmerge.operators.matching import fitting_words

    types = spark.createDataFrame(
        [("counter sink", "counter"), ("counter sink", "sink"), ("holder", "holder"), ("tap", "tap"), ("drillbit", "drillbit")],
        "tool_type string, type_word string")
    classes = spark.createDataFrame(
        [("S", "countersink"), ("H", "toolholder"), ("D", "drill"), ("D", "bits"), ("T", "tape")], "id string, class_word string")
    got = {(r.tool_type, r.id): (r.shared_words, r.shared_class_words) for r in fitting_words(types, classes).collect()}
    assert got == {("counter sink", "S"): (["counter", "sink"], ["countersink"]),
                   ("holder", "H"): (["holder"], ["toolholder"]),
                   ("drillbit", "D"): (["drillbit"], ["drill"])}


def test_checks_store_both_halves(spark, scratch):
    from tests.conftest import data_dir
    from toolmerge.plans import jobs
    from toolmerge.sources.landing import read_table

    root = data_dir("odd")
    entries = library.explode_entries(read_table(spark, root, "library_documents")).count()
    for job, total in ((jobs.validate_assortment_items, read_table(spark, root, "assortment_items").count()),
                       (jobs.validate_library_entries, entries),
                       (jobs.quarantine_bad_library_documents, read_table(spark, root, "library_documents").count())):
        folder = f"{scratch}/{job.__name__}"
        assert job(spark, root, folder).count() + spark.read.parquet(f"{folder}/passed").count() == total
