"""Each job against its reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, duck
from toolmerge.plans import jobs
from toolmerge.plans import reference_sql as R

CASES = {
    "drop_incomplete": (jobs.drop_incomplete, R.COMPLETE_ITEMS),
    "distinct_rows": (jobs.distinct_rows, R.DISTINCT_ITEMS),
    "reshape_columns": (jobs.reshape_columns, R.RESHAPED_ITEMS),
    "latest_assortment_items": (jobs.latest_assortment_items, R.LATEST_ITEMS),
    "late_deliveries": (jobs.late_deliveries, R.LATE_DELIVERIES),
    "item_change_log": (jobs.item_change_log, R.ITEM_CHANGE_LOG),
    "validate_assortment_items": (jobs.validate_assortment_items, R.ITEM_PROBLEMS),
    "cast_columns": (jobs.cast_columns, R.CLASS_DATES),
    "pick_language": (jobs.pick_language, R.ENGLISH_NAMES),
    "flatten_names": (jobs.flatten_names, R.FLAT_NAMES),
    "class_names_by_language": (jobs.class_names_by_language, R.NAMES_BY_LANGUAGE),
    "class_ancestry": (jobs.class_ancestry, R.CLASS_ANCESTRY),
    "class_subtree_counts": (jobs.class_subtree_counts, R.CLASS_SUBTREE_COUNTS),
    "extract_file_name": (jobs.extract_file_name, R.DECLARED_NAMES),
    "extract_picture_refs": (jobs.extract_picture_refs, R.PICTURE_REFS),
    "extract_body_diameter": (jobs.extract_body_diameter, R.BODY_DIAMETERS),
    "extract_body_length": (jobs.extract_body_length, R.BODY_LENGTHS),
    "parse_quoted_number": (jobs.parse_quoted_number, R.STRICT_NUMBERS),
    "all_numeric_properties": (jobs.all_numeric_properties, R.NUMERIC_PROPERTIES),
    "product_facts": (jobs.product_facts, R.PRODUCT_FACTS),
    "latest_product_facts": (jobs.latest_product_facts, R.LATEST_FACTS),
    "stepped_tools": (jobs.stepped_tools, R.STEPPED_TOOLS),
    "image_base_name": (jobs.image_base_name, R.IMAGE_NAMES),
    "image_label": (jobs.image_label, R.IMAGE_LABELS),
    "scan_images": (jobs.scan_images, R.DECODED_IMAGES),
    "explode_entries": (jobs.explode_entries, R.ENTRY_KEYS),
    "project_nested": (jobs.project_nested, R.ENTRY_FIELDS),
    "drop_nested_fields": (jobs.drop_nested_fields, R.RESIDUAL_KEYS),
    "epoch_millis_to_timestamp": (jobs.epoch_millis_to_timestamp, R.ENTRY_TIMES),
    "to_millimetres": (jobs.to_millimetres, R.ENTRY_MILLIMETRES),
    "latest_library_entries": (jobs.latest_library_entries, R.LATEST_ENTRIES),
    "validate_library_entries": (jobs.validate_library_entries, R.ENTRY_PROBLEMS),
    "quarantine_bad_library_documents": (jobs.quarantine_bad_library_documents, R.BAD_DOCUMENTS),
    "tag_producer": (jobs.tag_producer, R.PRODUCER_TAGS),
    "join_classes": (jobs.join_classes, R.ITEMS_WITH_CLASS),
    "pack_columns_json": (jobs.pack_columns_json, R.PACKED_IDENTIFIERS),
    "join_product_files": (jobs.join_product_files, R.ITEMS_WITH_FILES),
    "join_product_images": (jobs.join_product_images, R.FILES_WITH_PICTURES),
    "join_type_images": (jobs.join_type_images, R.ENTRIES_WITH_PICTURES),
    "load_package_feed": (jobs.load_package_feed, R.PACKAGE_FEED),
    "conform_package_feed": (jobs.conform_package_feed, R.PACKAGE_TOOLS),
    "conform_library_feed": (jobs.conform_library_feed, R.LIBRARY_TOOLS),
    "union_catalogs": (jobs.union_catalogs, R.TOOLS),
    "dangling_references": (jobs.dangling_references, R.DANGLING_REFERENCES),
    "unused_pictures": (jobs.unused_pictures, R.UNUSED_PICTURES),
    "diameter_range_by_description": (jobs.diameter_range_by_description, R.DIAMETER_RANGE),
    "diameter_avg_by_description": (jobs.diameter_avg_by_description, R.DIAMETER_AVERAGE),
    "diameter_range_by_description_mm": (jobs.diameter_range_by_description_mm, R.DIAMETER_RANGE_MM),
    "count_by_diameter": (jobs.count_by_diameter, R.COUNT_BY_DIAMETER),
    "count_by_diameter_mm": (jobs.count_by_diameter_mm, R.COUNT_BY_DIAMETER_MM),
    "join_group_counts": (jobs.join_group_counts, R.DIAMETER_GROUP_COUNTS),
    "diameter_histogram_mm": (jobs.diameter_histogram_mm, R.DIAMETER_HISTOGRAM),
    "top_descriptions_by_count": (jobs.top_descriptions_by_count, R.TOP_DESCRIPTIONS),
    "keyword_overlap": (jobs.keyword_overlap, R.KEYWORD_OVERLAP),
    "keyword_ranked_search": (jobs.keyword_ranked_search, R.KEYWORD_RANKING),
    "unit_mix_by_producer": (jobs.unit_mix_by_producer, R.UNIT_MIX),
    "missing_size_report": (jobs.missing_size_report, R.MISSING_SIZES),
    "image_coverage_report": (jobs.image_coverage_report, R.IMAGE_COVERAGE),
    "cross_vendor_diameter_overlap": (jobs.cross_vendor_diameter_overlap, R.DIAMETER_OVERLAP),
    "catalog_freshness_by_producer": (jobs.catalog_freshness_by_producer, R.FRESHNESS),
    "tool_row_fanout": (jobs.tool_row_fanout, R.ROW_FANOUT),
    "search_keyword": (jobs.search_keyword, R.SEARCH_KEYWORD),
    "search_any_keyword": (jobs.search_any_keyword, R.SEARCH_ANY_KEYWORD),
    "search_max_diameter": (jobs.search_max_diameter, R.SEARCH_MAX_DIAMETER),
    "search_min_length": (jobs.search_min_length, R.SEARCH_MIN_LENGTH),
    "search_keywords_and_diameter": (jobs.search_keywords_and_diameter, R.SEARCH_KEYWORDS_AND_DIAMETER),
    "search_by_size": (jobs.search_by_size, R.SEARCH_BY_SIZE),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    df = job(spark, root)
    columns = df.columns
    assert_same(spark_rows(df, columns), duck_rows(duck(root), sql, columns))
