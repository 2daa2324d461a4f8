"""Later listings, lost numbers, offense spellings and private counts, on small invented tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import corrections
from blotter.sources.tables import read_table
from tests.builders import SCRAPED, write_root
from tests.conftest import normalized, table_root

LATER = SCRAPED + dt.timedelta(days=7)


def incident(id, number, campus_id=1, reported="01/01/2025 10:00 AM", nature="Theft", location="Lot 1", start="a", end="b"):
    return (id, number, campus_id, reported, start, end, nature, location, "2025-01-01 00:00:00")


def listing(batch, seq, number, scraped=SCRAPED, reported="01/01/2025 10:00 AM", occurred="", nature="", offenses="", location="", campus="Marlow Central"):
    return (batch, seq, campus, number, "MC", reported, occurred, nature, offenses, location, scraped)


def next_version(root: str, version: str, names: list[str]) -> str:
    """``version`` completed by links to the tables of ``root`` that it lacks."""
    for name in names:
        os.symlink(f"{root}/{name}.parquet", f"{version}/{name}.parquet")
    return version


@pytest.fixture(scope="module")
def root():
    return table_root("sf0.001")


def test_the_latest_scrape_corrects_what_it_tells(spark, tmp_path):
    """A batch that arrives late is older than one before it; empty fields tell nothing."""
    top = write_root(
        spark,
        str(tmp_path),
        incidents=[incident(1, "25MC1"), incident(2, "25MC2"), incident(3, None), incident(4, "25MC4")],
        offense_types=[(7, "THEFT", None), (9, "FRAUD", None)],
        incident_offenses=[(1, 7), (1, 99), (2, 9), (4, 7)],
        log_records=[
            listing(1, 1, "25MC1", LATER, occurred="c", nature="Arson", offenses="ARSON\n THEFT\nARSON"),
            listing(2, 1, "25MC1", SCRAPED, nature="Old", offenses="FRAUD", location="Lot 9"),
            listing(2, 2, "25MC2", SCRAPED, reported="", location="Lot 2"),
            listing(2, 3, "25MC4", SCRAPED, occurred="a to b"),
            listing(2, 4, "", SCRAPED, nature="Arson"),
        ],
    )
    out = str(tmp_path / "out")
    rows = {r["id"]: r for r in corrections.apply_latest_listings(spark, top, out).collect()}
    one = rows[1]
    assert (one["occurred_start"], one["occurred_end"], one["nature_of_incident"], one["location"]) == ("c", "", "Arson", "Lot 1")
    assert [rows[i]["offenses"] for i in (1, 2, 3, 4)] == [["ARSON", "THEFT"], ["FRAUD"], [], ["THEFT"]]
    assert [rows[i]["changed"] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert sorted(map(tuple, read_table(spark, out, "incident_offenses").collect())) == [(1, 7), (1, 10), (2, 9), (4, 7)]
    assert (10, "ARSON", None) in [tuple(r) for r in read_table(spark, out, "offense_types").collect()]


def test_correcting_twice_changes_nothing(spark, root, tmp_path):
    once = corrections.apply_latest_listings(spark, root, str(tmp_path / "one"))
    assert once.where("changed").count() > 0
    version = next_version(root, str(tmp_path / "one"), ["log_records", "campuses"])
    twice = corrections.apply_latest_listings(spark, version, str(tmp_path / "two"))
    assert twice.where("changed").isEmpty()
    assert normalized(twice.drop("changed").collect()) == normalized(once.drop("changed").collect())


def test_a_number_is_recovered_only_where_all_agree(spark, tmp_path):
    """The alias of a campus is the same campus; other places and unreadable times match nothing."""
    at = {name: f"01/0{day}/2025 10:00 AM" for day, name in enumerate(["agreed", "disputed", "unknown"], start=1)}
    top = write_root(
        spark,
        str(tmp_path),
        incidents=[incident(1, "25MC1", campus_id=4, reported=at["agreed"], location=" Lot 1"), incident(2, None, reported=at["unknown"])],
        log_records=[
            listing(1, 1, "25MC1", reported=at["agreed"], location="Lot 1 "),
            listing(1, 2, "", reported=at["agreed"], location="Lot 1"),
            listing(1, 3, "25MC2", reported=at["disputed"], location="Lot 1"),
            listing(1, 4, "25MC3", reported=at["disputed"], location="Lot 1"),
            listing(1, 5, None, reported=at["disputed"], location="Lot 1"),
            listing(1, 6, "", reported=at["unknown"], location="Lot 1"),
            listing(1, 7, "25MC7", reported="TBD", location="Lot 1"),
            listing(1, 8, "", reported="TBD", location="Lot 1"),
            listing(1, 9, "", reported=at["agreed"], location="lot 1"),
        ],
    )
    rows = {r["seq"]: (r["incident_number"], r["candidates"]) for r in corrections.recover_incident_numbers(spark, top).collect()}
    assert rows == {2: ("25MC1", 1), 5: (None, 2), 6: (None, 0), 8: (None, 0), 9: (None, 0)}


def test_spellings_of_one_offense_merge(spark, tmp_path):
    codes = ["Théft – Attempted", "THEFT ATTEMPTED", "Hit & Run", "Hit and Run", "--", "&"]
    top = write_root(
        spark,
        str(tmp_path),
        offense_types=[(i, code, None) for i, code in enumerate(codes, start=1)],
        incident_offenses=[(1, 1), (1, 2), (2, 2), (3, 2), (4, 1), (4, 77), (5, 3)],
    )
    out = str(tmp_path / "out")
    rows = corrections.standardize_offenses(spark, top, out).collect()
    assert sorted(map(tuple, rows)) == [(2, codes[1], 2, 4), (3, codes[2], 1, 1), (4, codes[3], 1, 0), (5, "--", 1, 0), (6, "&", 1, 0)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/merged_codes.parquet").collect()] == [(1, codes[0], 2, codes[1])]
    assert sorted(map(tuple, read_table(spark, out, "incident_offenses").collect())) == [(1, 2), (2, 2), (3, 2), (4, 2), (4, 77), (5, 3)]


def test_standardizing_twice_changes_nothing(spark, root, tmp_path):
    once = corrections.standardize_offenses(spark, root, str(tmp_path / "one"))
    assert once.agg(F.sum("merged")).first()[0] == read_table(spark, root, "offense_types").count()
    before, after = (read_table(spark, top, "incident_offenses").select("incident_id").distinct() for top in (root, str(tmp_path / "one")))
    assert before.exceptAll(after).isEmpty()
    twice = corrections.standardize_offenses(spark, str(tmp_path / "one"), str(tmp_path / "two"))
    assert normalized(twice.drop("merged").collect()) == normalized(once.drop("merged").collect())


@pytest.mark.parametrize("k", [1, 3, 5, 40])
def test_every_incident_is_published_once_or_withheld(spark, root, tmp_path, k):
    rows = corrections.publish_private_counts(spark, root, k, str(tmp_path)).collect()
    assert all(r["incidents"] >= k for r in rows)
    withheld = spark.read.parquet(f"{tmp_path}/withheld.parquet").first()["withheld"]
    everything = corrections.publish_private_counts(spark, root, 1).agg(F.sum("incidents")).first()[0]
    assert sum(r["incidents"] for r in rows) + withheld == everything
    assert k > 1 or withheld == 0


def test_small_groups_go_on_to_the_next_level(spark, tmp_path):
    """Copies of an unnumbered incident count once, so two of them make no pair."""
    day = "0{}/01/2025 10:00 AM"
    told = [(1, "Theft", "A"), (2, "Theft", "A "), (1, "Theft", "B"), (1, "Theft", "C"), (3, "Theft", "D"), (4, "Theft", "E"), (5, "Arson", "A"), (6, "Fraud", "A")]
    rows = [incident(i, f"25MC{i}", reported=day.format(month), nature=nature, location=place) for i, (month, nature, place) in enumerate(told)]
    rows += [incident(20 + i, None, campus_id=2, reported=day.format(1)) for i in range(2)]
    top = write_root(spark, str(tmp_path), incidents=rows)
    jan = dt.date(2025, 1, 1)
    got = {tuple(r) for r in corrections.publish_private_counts(spark, top, 2, str(tmp_path / "out")).collect()}
    assert got == {
        (1, "Marlow Central", "Theft", "A", jan, 2),
        (2, "Marlow Central", "Theft", None, jan, 2),
        (3, "Marlow Central", "Theft", None, jan, 2),
        (4, "Marlow Central", None, None, jan, 2),
    }
    assert spark.read.parquet(f"{tmp_path}/out/withheld.parquet").first()["withheld"] == 1
