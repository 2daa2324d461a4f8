"""The load's rules on hand-built listings (all rows invented for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleanup as C
from blotter.plans import cleanup, load, reports
from blotter.sources.tables import read_warehouse
from tests.builders import RECORDS, flatten, write_root


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_root(spark, str(tmp_path_factory.mktemp("rules")))


@pytest.fixture(scope="module")
def first_load(spark, root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("load1"))
    result = load.run_load(spark, root, loaded_at="2025-01-06 00:00:00", out=out)
    flat = flatten(spark, result.tables, root, str(tmp_path_factory.mktemp("loaded")))
    return result, flat


def test_inserted_rows(first_load):
    result, _ = first_load
    rows = {r["id"]: r for r in result.inserted_incidents.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[1]["incident_number"] == "24MC001" and rows[1]["campus_id"] == 1
    # 3 letters cut from a 4-letter alias are unknown: the label's default (its alias) is used.
    assert rows[2]["campus_id"] == 4 and rows[2]["occurred_start"] == "a" and rows[2]["occurred_end"] == ""
    # Rejected before de-duplication: the Dunhallow copy of 25ZZ003 is stored.
    assert rows[3]["campus_id"] == 3 and rows[3]["occurred_end"] == "b"
    # Unnumbered records are never de-duplicated.
    assert rows[4]["incident_number"] is None and rows[5]["incident_number"] is None
    assert rows[4]["campus_id"] == 5
    # A known code beats the label; the range separator is case-sensitive.
    assert rows[6]["campus_id"] == 1 and rows[6]["occurred_start"] == "a TO b" and rows[6]["occurred_end"] == ""
    assert {r["created_at"] for r in rows.values()} == {"2025-01-06 00:00:00"}


def test_offenses_and_links(first_load):
    result, _ = first_load
    types = {r["offense_code"]: r["offense_id"] for r in result.tables.offense_types.collect()}
    assert types == {"THEFT": 1, "TRESPASS": 2, "y" * 200: 3, "theft": 4}
    links = sorted(tuple(r) for r in result.new_links.collect())
    assert links == [(1, 1), (1, 2), (2, 2), (4, 3), (5, 3), (6, 4)]


def test_outcomes_sum_to_input(first_load):
    result, _ = first_load
    (row,) = result.outcomes.collect()
    assert (row["records"], row["inserted"], row["unresolved"], row["duplicate"]) == (8, 6, 1, 1)
    assert row["inserted"] + row["skipped"] == row["records"]


def test_views_after_load(spark, first_load):
    _, path = first_load
    by_campus = {r["campus_name"]: r for r in reports.incidents_by_campus(spark, path).collect()}
    assert by_campus["Marlow Central"]["total_incidents"] == 3
    # Text order: the 2025 report is the "earliest", the 2024 one the "latest".
    assert by_campus["Marlow Central"]["earliest_report"] == "01/02/2025 08:00 AM"
    assert by_campus["Marlow Central"]["latest_report"] == "12/31/2024 11:00 PM"
    chrono = {r["campus_name"]: r for r in reports.incidents_by_campus_chronological(spark, path).collect()}
    assert chrono["Marlow Central"]["latest_report"] == "01/05/2025 11:00 AM"
    full = {r["id"]: r["offenses"] for r in reports.incidents_full(spark, path).collect()}
    assert full[1] == "THEFT | TRESPASS" and full[3] is None
    (counts,) = reports.summary_counts(spark, path).collect()
    assert tuple(counts) == (6, 4, 4)


def test_reload_inserts_only_unnumbered(spark, first_load, tmp_path):
    _, path = first_load
    again = [r[:1] + (r[1] + 100,) + r[2:] for r in RECORDS]
    root2 = write_root(
        spark,
        str(tmp_path),
        log_records=[(2,) + r[1:] for r in again],
        campuses=[tuple(r) for r in read_warehouse(spark, path).campuses.collect()],
        incidents=[tuple(r) for r in read_warehouse(spark, path).incidents.collect()],
        offense_types=[tuple(r) for r in read_warehouse(spark, path).offense_types.collect()],
        incident_offenses=[tuple(r) for r in read_warehouse(spark, path).incident_offenses.collect()],
    )
    result = load.run_load(spark, root2, loaded_at="2025-01-07 00:00:00", out=str(tmp_path / "out"))
    rows = sorted((r["id"], r["incident_number"]) for r in result.inserted_incidents.collect())
    assert rows == [(7, None), (8, None)]
    (outcome,) = result.outcomes.collect()
    assert (outcome["inserted"], outcome["skipped"]) == (2, 6)


def test_record_cleanup(spark, root):
    (audit,) = cleanup.code_fix_audit(spark, root).collect()
    assert (audit["records"], audit["fixes"], audit["codes_after"]) == (8, 2, "AS,MC,MCT,ZZ")
    fixed = {r["seq"]: r for r in cleanup.cleaned_records(spark, root).collect()}
    assert fixed[6]["campus"] == "Ashford" and fixed[6]["campus_code"] == "AS"
    assert fixed[3]["campus_code"] == "MCT"


def test_table_cleanup(spark, first_load):
    _, path = first_load
    cleaned = {r["id"]: r["campus_id"] for r in cleanup.clean_warehouse(spark, path).collect()}
    assert cleaned == {1: 1, 2: 1, 3: 3, 4: 2, 5: 2, 6: 1}
    assert [r["campus_code"] for r in cleanup.campus_list(spark, path).collect()] == ["AS", "DH", "MC"]
    orphans = {r["stage"]: r["orphans"] for r in cleanup.orphan_incidents(spark, path).collect()}
    assert orphans == {"before": 0, "after": 0}


def test_cleanup_is_idempotent(spark, first_load, tmp_path):
    _, path = first_load
    once = cleanup.run_cleanup(spark, path, str(tmp_path / "clean"))
    aliases = spark.createDataFrame([("MCTR", "MC"), ("ASH", "AS")], "alias_code string, canonical_code string")
    incidents, campuses = once["incidents"], once["campuses"]
    assert incidents.count() == 6 and campuses.count() == 3
    assert incidents.where(F.col("campus_id").isin(4, 5)).count() == 0
    twice = C.cleaned_incidents(incidents, campuses, aliases)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, incidents.collect()))
    assert sorted(map(tuple, C.drop_alias_campuses(campuses, aliases).collect())) == sorted(map(tuple, campuses.collect()))
