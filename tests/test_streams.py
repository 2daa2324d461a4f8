"""Streaming jobs: final results equal the batch jobs or the reference SQL."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.plans import collect, load, streams
from blotter.sources.storage import CommitLog
from blotter.streaming.whole_batches import MAX_BYTES
from tests.conftest import assert_same_rows, duck, normalized, table_root


@pytest.fixture(scope="module")
def root():
    return table_root("sf0.01")


def test_stream_extract_equals_batch(spark, root):
    assert normalized(streams.stream_extract_pages(spark, root).collect()) == normalized(
        collect.extract_page_records(spark, root).collect()
    )


def test_stream_cutoffs_equal_batch(spark, root):
    assert normalized(streams.stream_page_cutoffs(spark, root).collect()) == normalized(
        collect.page_cutoffs(spark, root).collect()
    )


def test_stream_load_equals_batch_load(spark, root):
    got = streams.stream_load_records(spark, root).drop("created_at")
    expected = load.load_records_batch(spark, root).drop("created_at")
    assert normalized(got.collect()) == normalized(expected.collect())


def test_stream_load_restart_inserts_nothing_twice(spark, root, tmp_path):
    out = str(tmp_path / "load")
    first = streams.stream_load_records(spark, root, out=out).count()
    again = streams.stream_load_records(spark, root, out=out)
    assert again.count() == first
    assert again.select("id").distinct().count() == first


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_campus_counts, streams.CAMPUS_COUNTS_SQL),
        (streams.stream_new_offense_alerts, streams.NEW_OFFENSE_ALERTS_SQL),
        (streams.stream_weekly_counts_late_rows, streams.WEEKLY_COUNTS_SQL),
    ],
    ids=["campus_counts", "offense_alerts", "weekly_counts"],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_aggregates_match_sql(spark, job, sql, folder):
    r = table_root(folder)
    assert_same_rows(job(spark, r), duck(r), sql)


def test_stream_cutoffs_over_many_landed_files_equal_batch(spark, tmp_path):
    """Pages landing in several files (runs split across files, pages out of order, a later
    crawl of two campuses) settle to the same kept pages as the batch job over all of them."""
    import pyarrow.compute as pc

    pages = pq.read_table(os.path.join(table_root("sf0.01"), "log_pages.parquet"))
    campuses = sorted(set(pages.column("campus").to_pylist()), key=str)
    first_half = pa.array(campuses[: len(campuses) // 2])
    in_first = pc.is_in(pages.column("campus"), first_half)
    even = pc.equal(pc.bit_wise_and(pages.column("page"), 1), 0)
    # A later, shorter crawl of two campuses (copied rows with a new crawl id), made up for the test.
    later_rows = pages.filter(pc.and_(pc.is_in(pages.column("campus"), pa.array(campuses[:2])), pc.less(pages.column("page"), 2)))
    later = later_rows.set_column(later_rows.schema.get_field_index("crawl_id"), "crawl_id", pc.add(later_rows.column("crawl_id"), 1))
    parts = [
        pages.filter(pc.and_(in_first, pc.invert(even))),
        pages.filter(pc.invert(in_first)),
        pages.filter(pc.and_(in_first, even)),
        later,
    ]
    landing = tmp_path / "root" / "log_pages.parquet"
    landing.mkdir(parents=True)
    for i, part in enumerate(parts):
        path = landing / f"part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    root = str(tmp_path / "root")
    expected = normalized(collect.page_cutoffs(spark, root).collect())
    # Files that have landed are read together; a small limit reads them one by one.
    for max_bytes, steps in ((MAX_BYTES, 1), (1, len(parts))):
        out = str(tmp_path / f"out-{steps}")
        assert normalized(streams.stream_page_cutoffs(spark, root, out=out, max_bytes=max_bytes).collect()) == expected
        assert len(CommitLog(spark, f"{out}/epochs").records()) == steps


@pytest.fixture(scope="module")
def landed_records(tmp_path_factory):
    """The records of a folder in four files, the last of which repeats rows of the others."""
    root = tmp_path_factory.mktemp("landed")
    for name in os.listdir(table_root("odd")):
        if name != "log_records.parquet":
            (root / name).symlink_to(os.path.join(table_root("odd"), name))
    records = pq.read_table(os.path.join(table_root("odd"), "log_records.parquet"))
    third = records.num_rows // 3
    parts = [records.slice(0, third), records.slice(third, third), records.slice(2 * third)]
    (root / "log_records.parquet").mkdir()
    for i, part in enumerate([*parts, pa.concat_tables([p.slice(0, 500) for p in parts])]):
        pq.write_table(part, root / "log_records.parquet" / f"part-{i}.parquet")
        os.utime(root / "log_records.parquet" / f"part-{i}.parquet", (1_700_000_000 + i * 100,) * 2)
    return str(root)


@pytest.mark.parametrize("max_bytes,steps", [(MAX_BYTES, 1), (1, 4)], ids=["together", "one_by_one"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_campus_counts, streams.CAMPUS_COUNTS_SQL),
        (streams.stream_new_offense_alerts, streams.NEW_OFFENSE_ALERTS_SQL),
    ],
    ids=["campus_counts", "offense_alerts"],
)
def test_files_that_landed_are_counted_together(spark, landed_records, tmp_path, job, sql, max_bytes, steps):
    out = str(tmp_path / "out")
    assert_same_rows(job(spark, landed_records, out=out, max_bytes=max_bytes), duck(table_root("odd")), sql)
    assert len(CommitLog(spark, f"{out}/epochs").records()) == steps
    assert_same_rows(job(spark, landed_records, out=out, max_bytes=max_bytes), duck(table_root("odd")), sql)
