"""Plan shape: equi-joins only, no Python evaluation, filters pushed to Parquet."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from toolmerge import schemas
from toolmerge.operators import search
from toolmerge.plans import jobs
from toolmerge.sinks.files import read_parquet, write_parquet


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()




def test_tools_and_feeds_plans(spark):
    root = data_dir("sf0.01")
    for df in (jobs.tools(spark, root), jobs.picture_sharing_groups(spark, root), jobs.dangling_references(spark, root),
               jobs.equivalent_tools_across_vendors(spark, root), jobs.join_type_images(spark, root)):
        plan = physical_plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_searches_on_stored_tools_push_filters_and_prune_pixels(spark, scratch):
    path = os.path.join(scratch, "tools")
    write_parquet(jobs.tools(spark, data_dir("sf0.01")), path)
    stored = read_parquet(spark, path, schemas.TOOLS)
    plan = physical_plan(search.search_keyword(stored, "drill"))
    assert "StringContains(description,drill)" in plan
    report = jobs.reports.diameter_range_by_description(stored)
    assert "image" not in physical_plan(report).split("ReadSchema:")[1].split("\n")[0]
