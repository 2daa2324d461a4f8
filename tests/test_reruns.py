"""Later crawls, repeated loads and interrupted commits leave earlier results whole."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.functions.times import report_time
from blotter.plans import collect, load
from blotter.sources.storage import CommitLog
from blotter.sources.tables import read_table
from tests.builders import write_root
from tests.conftest import normalized, table_root


def _collected(spark, pages, folder):
    root = table_root("sf0.001")
    tables = [read_table(spark, root, name) for name in ("campus_catalogue", "campus_codes")]
    return collect.collected_records(spark, pages, *tables, folder)


def test_a_later_crawl_keeps_the_records_of_earlier_ones(spark, tmp_path):
    pages = read_table(spark, table_root("sf0.001"), "log_pages")
    last = pages.agg(F.max("crawl_id")).first()[0]
    later = pages.withColumns(
        {"crawl_id": F.col("crawl_id") + last + 1, "fetched_at": F.col("fetched_at") + F.expr("INTERVAL 5 YEARS")}
    )
    alone = normalized(_collected(spark, pages, str(tmp_path / "one")).collect())
    both = _collected(spark, pages.unionByName(later), str(tmp_path / "two")).filter(F.col("batch_id") <= last)
    assert alone and normalized(both.collect()) == alone


def test_records_of_uncatalogued_campuses_have_their_own_places(spark, tmp_path):
    pages = read_table(spark, table_root("sf0.001"), "log_pages").withColumn("campus_ord", F.lit(None).cast("int"))
    records = _collected(spark, pages, str(tmp_path / "work"))
    counts = records.agg(F.count("*"), F.count("seq"), F.count_distinct("batch_id", "seq")).first()
    assert counts[0] > 0 and len(set(counts)) == 1


def test_a_second_load_adds_only_unnumbered_incidents(spark, tmp_path):
    root, out = write_root(spark, str(tmp_path / "in")), str(tmp_path / "out")
    first = load.run_load(spark, root, out=out).inserted_incidents.collect()
    second = load.run_load(spark, root, out=out).inserted_incidents.collect()
    assert any(r["incident_number"] for r in first)
    assert len(second) == sum(r["incident_number"] is None for r in first)
    assert min(r["id"] for r in second) > max(r["id"] for r in first)


def test_an_interrupted_commit_does_not_block_the_next(spark, tmp_path):
    os.makedirs(tmp_path / "commits" / "00000001" / "_temporary")
    CommitLog(spark, str(tmp_path)).commit(1, "somewhere")
    assert CommitLog(spark, str(tmp_path)).latest()["path"] == "somewhere"


def test_report_times_are_read_strictly(spark):
    texts = [("01/05/2025 11:00 AM",), ("01/05/2025 11:00 am",), ("01/05/2025 11:00 AM\n",)]
    rows = spark.createDataFrame(texts, "t string").select(report_time("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False]


def test_the_parts_of_a_report_time_are_read_by_their_place(spark):
    times = {
        "12/31/2024 12:05 AM": "2024-12-31 00:05:00",
        "02/29/2024 12:59 PM": "2024-02-29 12:59:00",
        "02/29/2023 01:00 PM": None,
        "01/05/2025 13:00 PM": None,
        "01/05/2025 01:60 PM": None,
        "é01/05/2025 01:00 PM": None,
        "2025-01-05 01:00": None,
        "TBD": None,
        "": None,
        None: None,
    }
    read = spark.createDataFrame([(t,) for t in times], "t string").select("t", report_time("t").cast("string").alias("time"))
    assert {r["t"]: r["time"] for r in read.collect()} == times
    assert "regexp_extract" not in read._jdf.queryExecution().optimizedPlan().toString()
