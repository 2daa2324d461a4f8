"""Reading a scraper export written as one JSON array, and intermediate tables of a run."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq

from blotter.sources.schemas import RECORD_FIELDS
from blotter.sources.sinks import read_records_json
from blotter.sources.storage import Scratch
from tests.conftest import normalized, table_root


def test_json_array_keeps_order_nulls_and_text(spark, tmp_path):
    # Records made up for the test: unicode text, a missing key, an explicit null and a newline.
    records = [
        {"campus": "Marlow Central", "incident_number": "24MC001", "offenses": "THEFT\nTRESPASS", "location": "Café"},
        {"campus": "Ashford", "incident_number": None, "nature_of_incident": "Report"},
        {"campus": "Ashford", "incident_number": "", "location": "Lot \"B\""},
    ]
    path = tmp_path / "export.json"
    path.write_text(json.dumps(records, indent=2, ensure_ascii=False), encoding="utf-8")
    when = dt.datetime(2025, 1, 6, 12, 0, 0)
    got = read_records_json(spark, str(path), 7, when).orderBy("seq").collect()
    assert [r["seq"] for r in got] == [0, 1, 2]
    assert {r["batch_id"] for r in got} == {7}
    for row, rec in zip(got, records):
        assert [row[f] for f in RECORD_FIELDS] == [rec.get(f) for f in RECORD_FIELDS]
        assert row["scraped_at"] is not None


def test_json_array_round_trip_of_a_whole_batch(spark, tmp_path):
    table = pq.read_table(f"{table_root('sf0.01')}/log_records.parquet").to_pylist()
    batch = min(r["batch_id"] for r in table)
    rows = sorted((r for r in table if r["batch_id"] == batch), key=lambda r: r["seq"])
    # Exported copies of a record keep their position, so seq is the array position here.
    rows = [dict(r, seq=i) for i, r in enumerate(rows)]
    path = tmp_path / "batch.json"
    path.write_text(json.dumps([{f: r[f] for f in RECORD_FIELDS} for r in rows], ensure_ascii=False), encoding="utf-8")
    got = read_records_json(spark, str(path), batch).select("batch_id", "seq", *RECORD_FIELDS)
    expected = [tuple([r["batch_id"], r["seq"]] + [r[f] for f in RECORD_FIELDS]) for r in rows]
    assert normalized(got.collect()) == normalized(expected)


def test_saved_html_pages_read_back_as_page_rows(spark, tmp_path):
    from blotter.plans.collect import read_html_pages
    from blotter.sources.tables import read_table

    root = table_root("sf0.01")
    pages = [r for r in pq.read_table(f"{root}/log_pages.parquet").to_pylist() if r["ok"] and r["html"]]
    chosen = {}
    for r in pages:
        chosen.setdefault((r["campus"], r["page"]), r)
    chosen = dict(list(chosen.items())[:12])
    folder = tmp_path / "saved"
    folder.mkdir()
    for (campus, page), r in chosen.items():
        (folder / f"{campus.replace(' ', '_')}_page{page}.html").write_text(r["html"], encoding="utf-8")
    (folder / "notes.txt").write_text("not a page", encoding="utf-8")
    got = read_html_pages(spark, str(folder), 9, read_table(spark, root, "campus_catalogue")).collect()
    assert sorted((r["campus"], r["page"], r["campus_ord"], r["html"]) for r in got) == sorted(
        (c, p, r["campus_ord"], r["html"]) for (c, p), r in chosen.items()
    )
    assert {(r["crawl_id"], r["ok"]) for r in got} == {(9, True)}


def test_many_saved_pages_are_read_by_few_tasks(spark, tmp_path):
    from blotter.plans.collect import read_html_pages
    from blotter.sources.tables import read_table

    crawls, pages = 4, 40 * spark.sparkContext.defaultParallelism
    for crawl in range(crawls):
        (tmp_path / str(crawl)).mkdir()
        for page in range(pages):
            (tmp_path / str(crawl) / f"A+B_%41_page{page}.html").write_text(f"<p>{crawl} é {page}</p>", encoding="utf-8")
    got = read_html_pages(spark, str(tmp_path), None, read_table(spark, table_root("sf0.01"), "campus_catalogue"))
    assert got.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    rows = sorted((r["crawl_id"], r["page"], r["campus"], r["html"]) for r in got.collect())
    assert rows == [(c, p, "A+B %41", f"<p>{c} é {p}</p>") for c in range(crawls) for p in range(pages)]


def test_parts_are_written_one_after_another_and_read_as_one_table(spark):
    """A part is only asked for once the one before it is written, so their shuffles never lie side by side."""
    scratch = Scratch(spark, "test")
    folder = Path(scratch.folder.removeprefix("file:"))
    written = []

    def parts():
        for i in range(3):
            written.append(len(list(folder.glob("*_parts/*/_SUCCESS"))))
            yield spark.range(10 * i, 10 * i + i).repartition(2)

    table = scratch.keep_parts(parts(), "parts")
    assert written == [0, 1, 2]
    assert table.columns == ["id"] and sorted(r["id"] for r in table.collect()) == [10, 20, 21]
    scratch.drop("parts")
    assert not list(folder.glob("*_parts"))
