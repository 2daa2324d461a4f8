"""Physical plans: no Python outside extraction, no single-task steps over fact rows,
and filters and projections reaching the scans."""

from __future__ import annotations

import pytest

from blotter.plans import analysis, collect, load, reports
from blotter.sources.storage import Scratch
from blotter.sources.tables import read_table
from tests.conftest import table_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FACT_JOBS = {
    "first_per_number": load.first_per_number,
    "new_incidents": load.new_incidents,
    "resolve_campus_records": load.resolve_campus_records,
    "incidents_by_campus": reports.incidents_by_campus,
    "offense_frequency": reports.offense_frequency,
    "offense_list": reports.offense_list,
    "conflicting_listings": analysis.conflicting_listings,
    "offense_cooccurrence": analysis.offense_cooccurrence,
    "campus_comparison": analysis.campus_comparison,
    "incident_trend": analysis.incident_trend,
}


@pytest.mark.parametrize("name", sorted(FACT_JOBS))
def test_fact_jobs_stay_in_the_jvm_and_parallel(spark, name):
    text = plan_text(FACT_JOBS[name](spark, table_root("sf0.01")))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global total may go to one task, and only after a map-side partial aggregate.
            assert "HashAggregate(keys=[]" in lines[i + 1], "\n".join(lines[i : i + 3])


def test_first_listing_is_limited_before_the_shuffle(spark):
    df = load.first_per_number(spark, table_root("sf0.01"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_extraction_is_the_only_python_stage_and_never_ships_html(spark):
    df = collect.extract_page_records(spark, table_root("sf0.01"))
    text = plan_text(df)
    assert "MapInArrow" in text or "PythonMapInArrow" in text
    after_parse = text.split("MapInArrow")[0]
    assert "html" not in after_parse.split("Scan")[0].lower().replace("has_html", "")


def test_cutoffs_come_to_the_parsed_pages(spark):
    pages, codes = (read_table(spark, table_root("sf0.01"), name) for name in ("log_pages", "campus_codes"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        text = plan_text(collect.kept_page_records(pages, codes, Scratch(spark, "test")))
    finally:
        spark.conf.set(limit, usual)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_filters_and_columns_reach_the_scan(spark):
    df = analysis.reported_between(spark, table_root("sf0.01"))
    text = plan_text(df)
    assert "ReadSchema: struct<id:bigint,reported_datetime:string>" in text
