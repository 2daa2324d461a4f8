"""Laws of the jobs that compare sources, keep histories, repair a warehouse or read saved pages."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators import history as H
from blotter.operators import patterns as P
from blotter.plans import analysis, collect, history, load, repair, safety, streams
from blotter.sources.schemas import SCHEMAS
from blotter.sources.storage import CommitLog
from blotter.sources.tables import read_table
from blotter.sources.versions import committed_warehouse
from tests.builders import CAMPUSES, write_root
from tests.conftest import assert_same_rows, duck, normalized, table_root


@pytest.fixture(scope="module")
def root():
    return table_root("sf0.001")


def listing(batch_id, seq, number, nature, hour):
    when = dt.datetime(2025, 1, 6, hour)
    return (batch_id, seq, "Ashford", number, "AS", "01/04/2025 10:00 AM", "", nature, "THEFT", "Lot 1", when)


def test_content_that_returns_is_a_new_version(spark):
    """Batch 2 was exported last, so its listing comes last; one record is stored twice."""
    rows = [listing(2, 1, "25AS1", "Theft", 9), listing(1, 1, "25AS1", "Theft", 6), listing(1, 1, "25AS1", "Theft", 6), listing(3, 1, "25AS1", "Fire", 8)]
    rows += [listing(1, 2, None, "Fire", 6), listing(1, 3, "", "Fire", 6), listing(3, 2, "25AS1", "Theft", 7)]
    versions = H.listing_versions(spark.createDataFrame(rows, SCHEMAS["log_records"])).orderBy("version").collect()
    got = [(v["version"], v["nature_of_incident"], v["listings"], v["valid_from"].hour, v["valid_to"] and v["valid_to"].hour) for v in versions]
    assert got == [(1, "Theft", 2, 6, 8), (2, "Fire", 1, 8, 9), (3, "Theft", 1, 9, None)]


def test_a_new_warehouse_takes_only_unnumbered_incidents_twice(spark, tmp_path):
    source, out = write_root(spark, str(tmp_path / "in")), str(tmp_path / "out")
    first = load.first_warehouse_load(spark, source, out=out).collect()
    log = CommitLog(spark, f"{out}/warehouse")
    before = {name: df.count() for name, df in committed_warehouse(spark, f"{out}/base", log).as_dict().items()}
    second = load.first_warehouse_load(spark, source, out=out).collect()
    after = {name: df.count() for name, df in committed_warehouse(spark, f"{out}/base", CommitLog(spark, f"{out}/warehouse")).as_dict().items()}
    assert [r["id"] for r in sorted(first)] == list(range(1, len(first) + 1))
    assert len(second) == sum(r["incident_number"] is None for r in first) > 0
    assert all(r["incident_number"] is None for r in second)
    assert (before["campuses"], before["offense_types"]) == (after["campuses"], after["offense_types"]) == (len(CAMPUSES), after["offense_types"])


def test_a_damaged_warehouse_is_not_taken_for_a_new_one(spark, tmp_path):
    source = write_root(spark, str(tmp_path / "in"))
    os.rename(f"{source}/incidents.parquet", f"{source}/moved")
    with pytest.raises(Exception, match="incidents.parquet"):
        load.run_load(spark, source).inserted_incidents.count()


def test_repairing_twice_changes_nothing(spark, root, tmp_path):
    once = repair.repair_warehouse(spark, root, out=str(tmp_path / "one"))
    assert once.agg(F.sum("copies")).first()[0] == read_table(spark, root, "incidents").count()
    for name in ("campuses", "campus_codes", "code_aliases", "log_records"):
        os.symlink(f"{root}/{name}.parquet", tmp_path / "one" / f"{name}.parquet")
    os.symlink(f"{root}/offense_types.parquet", tmp_path / "one" / "offense_types.parquet")
    twice = repair.repair_warehouse(spark, str(tmp_path / "one"), out=str(tmp_path / "two"))
    assert normalized(twice.drop("copies").collect()) == normalized(once.drop("copies").collect())
    report = spark.read.parquet(str(tmp_path / "two" / "repair_report.parquet")).first()
    assert report["copies_removed"] == 0


def test_saved_pages_give_the_records_of_the_archive(spark, root, tmp_path):
    """Also for campuses outside the catalogue and names that an address would escape."""
    pages = read_table(spark, root, "log_pages")
    odd = pages.where("page < 2").withColumns({"campus": F.lit("Café 50% + Süd"), "crawl_id": F.col("crawl_id") + 7}).dropDuplicates(["crawl_id", "page"])
    pages = pages.unionByName(odd)
    folder = str(tmp_path / "pages")
    assert collect.save_html_pages(pages, folder) == pages.where("ok and html is not null").count()
    codes = read_table(spark, root, "campus_codes")
    got = collect.collect_saved_html(spark, folder, read_table(spark, root, "campus_catalogue"), codes)
    from blotter.sources.storage import Scratch

    want = collect.kept_page_records(pages, codes, Scratch(spark, "test"))
    assert normalized(got.collect()) == normalized(want.collect())
    assert got.where(F.col("campus") == "Café 50% + Süd").count() > 0


def test_campus_history_has_a_window_for_each_crawl(spark, root):
    """A later crawl changes no row of an earlier one, and the dates bound what is kept."""
    rows = collect.collect_campus_history(spark, root, text="mar", days=365)
    assert {r["campus"] for r in rows.select("campus").distinct().collect()} == {"Marlow Central"}
    began = {r["crawl_id"]: r["t"].date() for r in read_table(spark, root, "log_pages").groupBy("crawl_id").agg(F.min("fetched_at").alias("t")).collect()}
    for r in rows.collect():
        reported = dt.datetime.strptime(r["reported_datetime"], "%m/%d/%Y %I:%M %p").date()
        assert began[r["crawl_id"]] - dt.timedelta(days=365) <= reported <= began[r["crawl_id"]]
    assert collect.collect_campus_history(spark, root, text="nowhere").count() == 0
    day = dt.date(2024, 1, 1)
    bounded = collect.collect_campus_history(spark, root, text=None, start=day, end=day + dt.timedelta(days=60))
    assert {r["reported_datetime"][6:10] for r in bounded.collect()} <= {"2024"}


def test_no_number_is_lost_between_the_sources(spark, root):
    rows = history.reconcile_sources(spark, root).collect()
    numbers = {}
    for r in collect.extract_page_records(spark, root).where("incident_number != ''").collect():
        numbers.setdefault(r["incident_number"], [0, 0, False])[0] += 1
    for r in read_table(spark, root, "log_records").dropDuplicates(["batch_id", "seq"]).where("incident_number != ''").collect():
        numbers.setdefault(r["incident_number"], [0, 0, False])[1] += 1
    for r in read_table(spark, root, "incidents").where("incident_number != ''").collect():
        numbers.setdefault(r["incident_number"], [0, 0, False])[2] = True
    assert {r["incident_number"]: [r["page_blocks"], r["listings"], r["stored"]] for r in rows} == numbers


def test_each_report_meets_the_next_crawl_of_its_campus(spark):
    def at(day):
        return dt.datetime(2025, 1, day, 10)

    def page(crawl, campus, day, *numbers):
        return (crawl, campus, 0, at(day), [{"incident_number": n, "reported_datetime": "x", "nature_of_incident": ""} for n in numbers])

    block = "array<struct<incident_number:string,reported_datetime:string,nature_of_incident:string>>"
    pages = [page(1, "Ashford", 3, "A1"), page(5, "Ashford", 8, "A9"), page(4, "Ashford", 8, "A2"), page(2, "Dunhallow", 4)]
    parsed = spark.createDataFrame(pages, f"crawl_id long, campus string, page int, fetched_at timestamp, blocks {block}")
    reports = [("A1", 2, "01/03/2025 10:00 AM"), ("A2", 2, "01/03/2025 10:01 AM"), ("A3", 2, "01/09/2025 10:00 AM"), ("D1", 3, "01/01/2025 10:00 AM"), ("D2", 3, "TBD")]
    first = spark.createDataFrame(reports, "incident_number string, campus_id long, reported_datetime string")
    got = H.first_visits(first, spark.createDataFrame(CAMPUSES, SCHEMAS["campuses"]), parsed)
    assert {(r["incident_number"], r["crawl_id"], r["listed"]) for r in got.collect()} == {("A1", 1, True), ("A2", 4, True), ("A3", None, None), ("D1", 2, False)}
    assert "BroadcastNestedLoopJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_reports_of_one_minute_do_not_follow_each_other(spark):
    times = ["01/01/2025 10:00 AM", "01/01/2025 10:00 AM", "01/15/2025 10:00 AM", "01/29/2025 10:01 AM"]
    incidents = [(i, f"25AS{i}", 2, t, "", "", "", " Lot 1", "") for i, t in enumerate(times)]
    tables = {"incidents": incidents, "campuses": CAMPUSES, "incident_offenses": [(i, 1) for i in range(4)] + [(0, 99)], "offense_types": [(1, "THEFT", None)]}
    frames = [spark.createDataFrame(tables[name], SCHEMAS[name]) for name in ("incidents", "campuses", "incident_offenses", "offense_types")]
    assert [tuple(r) for r in P.near_repeats(*frames).collect()] == [("Ashford", "THEFT", 4, 2, 0.5)]


def test_every_campus_has_the_same_weeks(spark, root):
    rows = safety.weekly_incident_spikes(spark, root)
    assert rows.groupBy("campus_name").count().select("count").distinct().count() == 1
    assert rows.agg(F.sum("incidents")).first()[0] == analysis.incident_trend(spark, root).agg(F.sum("incidents")).first()[0]


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """The record table as a landing folder in which every batch fills two files."""
    source, top = table_root("sf0.001"), tmp_path_factory.mktemp("landed")
    for name in os.listdir(source):
        if name != "log_records.parquet":
            os.symlink(f"{source}/{name}", top / name)
    (top / "log_records.parquet").mkdir()
    records = pq.read_table(f"{source}/log_records.parquet")
    batches = records.column("batch_id").to_pylist()
    for place, batch in enumerate(sorted(set(batches))):
        rows = [i for i, b in enumerate(batches) if b == batch]
        for half, own in enumerate((rows[::2], rows[1::2])):
            path = top / "log_records.parquet" / f"{place}-{half}.parquet"
            pq.write_table(records.take(own), path)
            os.utime(path, (1_700_000_000 + 200 * place + 100 * half,) * 2)
    return str(top)


def test_files_that_cut_batches_up_change_no_result(spark, root, landed):
    got = streams.stream_load_records(spark, landed, max_bytes=1).drop("created_at")
    assert normalized(got.collect()) == normalized(load.load_records_batch(spark, root).drop("created_at").collect())
    assert_same_rows(streams.stream_weekly_counts_late_rows(spark, landed, max_bytes=1), duck(root), streams.WEEKLY_COUNTS_SQL)


def test_the_incident_feed_announces_once_and_forgets(spark, root, landed, tmp_path):
    out = str(tmp_path / "feed")
    feed = streams.stream_incident_feed(spark, landed, out=out, max_bytes=1)
    assert_same_rows(feed, duck(root), streams.INCIDENT_FEED_SQL)
    assert normalized(streams.stream_incident_feed(spark, landed, out=out).collect()) == normalized(feed.collect())
    last = CommitLog(spark, f"{out}/steps").latest()["path"]
    oldest = spark.read.parquet(f"{last}/remembered.parquet").agg(F.min("reported_at")).first()[0]
    assert oldest is None or oldest >= spark.read.parquet(f"{last}/limits.parquet").agg(F.max("limit")).first()[0]
