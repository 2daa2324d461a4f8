"""Whole jobs: round trips, incremental equivalence, restart, and accuracy of estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import analysis, cleanup, collect, incremental, load
from blotter.sources.sinks import CSV_READ_OPTIONS
from blotter.sources.tables import read_table, read_warehouse
from tests.conftest import duck, normalized, table_root


@pytest.fixture(scope="module")
def root():
    return table_root("sf0.01")


def _rows(df):
    return normalized(df.collect())


def test_incremental_equals_single_load(spark, root):
    single = load.load_records_batch(spark, root).drop("created_at")
    stepwise = incremental.load_batches_incrementally(spark, root).drop("created_at")
    assert _rows(stepwise) == _rows(single)


def test_resume_equals_uninterrupted(spark, root):
    resumed = incremental.resume_load_after_stop(spark, root, k=1)
    base = read_table(spark, root, "incidents")
    uninterrupted = base.unionByName(incremental.load_batches_incrementally(spark, root))
    assert _rows(resumed) == _rows(uninterrupted)
    assert resumed.select("id").distinct().count() == resumed.count()


def test_csv_export_round_trip(spark, root, tmp_path):
    out = str(tmp_path / "csv")
    counts = {r["table_name"]: r["rows"] for r in cleanup.export_tables_csv(spark, root, out=out).collect()}
    wh = read_warehouse(spark, root)
    assert counts == {n: df.count() for n, df in wh.as_dict().items()}
    back = spark.read.schema(wh.incidents.schema).options(**CSV_READ_OPTIONS).csv(f"{out}/incidents")
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in wh.incidents.columns]
    assert _rows(back.select(*blank)) == _rows(wh.incidents.select(*blank))


def test_raw_snapshot_is_never_overwritten(spark, root, tmp_path):
    out = str(tmp_path / "raw")
    first = {r["table_name"]: r["rows"] for r in cleanup.export_raw_snapshot_csv(spark, root, out=out).collect()}
    assert set(first) == {"campuses_raw", "incidents_raw", "offense_types_raw", "incident_offenses_raw"}
    from blotter.sources import sinks

    assert sinks.snapshot(spark, {"campuses": read_table(spark, root, "campuses")}, f"{out}/snapshot") is False


def test_archive_round_trip_and_campus_pruning(spark, root, tmp_path):
    out = str(tmp_path / "archive")
    archived = collect.archive_pages(spark, root, out=out)
    pages = read_table(spark, root, "log_pages").dropDuplicates(["crawl_id", "campus", "page"])
    assert _rows(archived) == _rows(pages)
    one = collect.read_page_archive(spark, out, campus="Ashford")
    assert one.count() == pages.where(F.col("campus") == "Ashford").count()


def test_record_json_round_trip(spark, root, tmp_path):
    out = str(tmp_path / "records.json")
    cleanup.clean_record_codes(spark, root, out=out)
    written = spark.read.json(out)
    assert written.count() == read_table(spark, root, "log_records").dropDuplicates(["batch_id", "seq"]).count()
    assert {"batch_id", "seq", "offenses", "location", "fixed"} <= set(written.columns)


def test_publication_counts(spark, root, tmp_path):
    counts = {r["table_name"]: r["rows"] for r in cleanup.publish_clean_tables(spark, root, out=str(tmp_path / "pub")).collect()}
    assert counts["incidents"] == read_table(spark, root, "incidents").count()
    assert counts["campuses"] == 23


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    r = table_root(folder)
    est = {row["campus_id"]: row["numbers_estimate"] for row in analysis.approx_distinct_numbers_by_campus(spark, r).collect()}
    exact = dict(
        duck(r)
        .execute(
            f"WITH {load.RECORDS_CTE}, {load.RESOLVE_CTE.format(campuses='campuses')} "
            "SELECT campus_id, count(DISTINCT incident_number) FROM res WHERE campus_id IS NOT NULL AND incident_number <> '' GROUP BY 1"
        )
        .fetchall()
    )
    assert set(est) == set(exact)
    for cid, n in exact.items():
        assert abs(est[cid] - n) <= 0.05 * n


def test_lag_quantiles_close_to_exact(spark, root):
    from blotter.operators.trends import report_lags

    lags = report_lags(read_table(spark, root, "incidents"), read_table(spark, root, "campuses"))
    est = {r["campus_name"]: r for r in analysis.approx_report_lag_quantiles(spark, root).collect()}
    for name, values in lags.groupBy("campus_name").agg(F.sort_array(F.collect_list("lag_hours")).alias("v")).collect():
        for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours")]:
            import math

            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(est[name][col] - exact) <= max(0.05 * abs(exact), 0.1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_one_pass_steps_equal_batch_by_batch_loads(spark, name, tmp_path):
    """One job over all pending batches leaves the same four tables as loading them one at a time."""
    from blotter.operators import load as L
    from blotter.plans.common import latest_scrape_text
    from blotter.sources.schemas import WAREHOUSE_TABLES
    from blotter.sources.storage import materialize
    from blotter.sources.tables import Warehouse
    from blotter.sources.versions import committed_warehouse

    root = table_root(name)
    records = read_table(spark, root, "log_records")
    codes = read_table(spark, root, "campus_codes")
    batches = sorted(r[0] for r in records.select("batch_id").where(F.col("batch_id").isNotNull()).distinct().collect())
    wh = read_warehouse(spark, root)
    for i, b in enumerate(batches):
        batch = records.where(F.col("batch_id") == b)
        step = L.load_batch(batch, wh, codes, latest_scrape_text(spark, batch), str(tmp_path / f"step{i}"))
        wh = Warehouse(**{n: materialize(df, str(tmp_path / f"v{i}" / n)) for n, df in step.tables.as_dict().items()})
    log = incremental.run_incremental(spark, root, str(tmp_path / "one_pass"))
    assert [r["last_batch_id"] for r in log.records()] == batches
    got = committed_warehouse(spark, root, log)
    for table in WAREHOUSE_TABLES:
        assert _rows(getattr(got, table)) == _rows(getattr(wh, table)), table
