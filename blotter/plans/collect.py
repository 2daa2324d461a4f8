"""Collection jobs: archived listing pages to records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.functions.clock import utc_wall_clock
from blotter.operators import extract as X
from blotter.operators import filters as FL
from blotter.operators import pages as P
from blotter.operators.joins import small
from blotter.sources import sinks
from blotter.sources.files import read_files, write_files
from blotter.sources.packaging import ship_package
from blotter.sources.schemas import SCHEMAS
from blotter.sources.storage import Scratch, materialize, new_run_dir
from blotter.sources.tables import read_table

# Partition column of a page archive.
ARCHIVE_FOLDER = "archive_folder"

RECORD_COLUMNS = [
    "crawl_id",
    "campus",
    "page",
    "block",
    "incident_number",
    "campus_code",
    "reported_datetime",
    "occurred_datetime",
    "nature_of_incident",
    "offenses",
    "location",
]


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_pages")


def counted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages with block and record counts; page text never leaves the task that reads it."""
    return X.with_counts(X.parse_pages(_pages(spark, root))).drop("blocks").dropDuplicates(X.PAGE_KEY)


def extract_page_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per kept listing block of every archived page."""
    parsed = X.distinct_parsed_pages(_pages(spark, root).where(F.col("ok") & F.col("html").isNotNull()))
    return X.page_records(parsed, read_table(spark, root, "campus_codes")).select(*RECORD_COLUMNS)


def page_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    return P.page_cutoffs(counted_pages(spark, root))


def page_yield(spark: SparkSession, root: str) -> DataFrame:
    return P.page_yield(counted_pages(spark, root))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    counted = materialize(counted_pages(spark, root), f"{new_run_dir(spark, 'crawl_coverage')}/pages")
    return P.crawl_coverage(counted, P.page_cutoffs(counted))


def selector_drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    return P.selector_drift_alerts(counted_pages(spark, root))


def archive_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one copy of every page to an archive partitioned by campus and read it back.

    Copies are found by their keys and places in the files, so page text is only
    read and written.
    """
    target = out or f"{new_run_dir(spark, 'page_archive')}/pages"
    place = ["file_path", "row_index"]
    pages = _pages(spark, root).select("*", *[F.col(f"_metadata.{c}").alias(c) for c in place])
    order = Window.partitionBy(*X.PAGE_KEY).orderBy(*place)
    numbered = pages.select(*X.PAGE_KEY, *place).withColumn("copy", F.row_number().over(order))
    numbered = materialize(numbered, f"{new_run_dir(spark, 'page_archive')}/copies")
    copies = small(numbered.where("copy > 1").select(*place))
    # The folder's name is a text of its own, since an empty one would read as null.
    rows = pages.join(copies, place, "left_anti").drop(*place).withColumn(ARCHIVE_FOLDER, F.concat(F.lit("campus "), "campus"))
    rows.write.mode("errorifexists").partitionBy(ARCHIVE_FOLDER).parquet(target)
    archived = read_page_archive(spark, target)
    written, expected = archived.count(), numbered.where("copy = 1").count()
    if written != expected:
        raise RuntimeError(f"page archive holds {written} rows, expected {expected}")
    return archived


def read_page_archive(spark: SparkSession, path: str, campus: str | None = None) -> DataFrame:
    """Read a campus-partitioned page archive; a campus filter prunes to that folder."""
    schema = StructType([*SCHEMAS["log_pages"].fields, StructField(ARCHIVE_FOLDER, StringType())])
    df = spark.read.schema(schema).parquet(path)
    if campus is not None:
        df = df.where((F.col(ARCHIVE_FOLDER) == f"campus {campus}") & (F.col("campus") == campus))
    return df.select(*SCHEMAS["log_pages"].names)


# Saved pages are named after the campus label (spaces as underscores) and the page number.
HTML_PAGE_FILE = r"([^/]+)_page([0-9]+)\.html$"
SAVED_CRAWL_FILE = r"/([0-9]+)/[^/]+\.html$"


def read_html_pages(spark: SparkSession, path: str, crawl_id: int | None, catalogue: DataFrame, fetched_at=None) -> DataFrame:
    """Pages saved as ``{Campus_Name}_page{n}.html`` files, as ``log_pages`` rows.

    ``path`` holds the files of crawl ``crawl_id`` or, without one, a folder per
    crawl named after its number. Files are listed and read by the tasks, spread
    over the cluster; the campus comes from the file name,
    matched to the catalogue label with spaces written as underscores, else the
    name with underscores read as spaces. A saved page was a successful fetch,
    so ``ok`` is true.
    """
    named = read_files(spark, path, ".html", below=crawl_id is None).select(
        F.regexp_extract("path", HTML_PAGE_FILE, 1).alias("_stem"),
        F.regexp_extract("path", HTML_PAGE_FILE, 2).alias("_page"),
        (F.regexp_extract("path", SAVED_CRAWL_FILE, 1).try_cast("long") if crawl_id is None else F.lit(crawl_id).cast("long")).alias("crawl_id"),
        F.col("text").alias("html"),
    ).where((F.col("_stem") != "") & F.col("crawl_id").isNotNull())
    labels = small(
        catalogue.groupBy(F.regexp_replace("campus_name", " ", "_").alias("_stem")).agg(
            F.min_by("campus_name", "ordinal").alias("_name"), F.min("ordinal").alias("ordinal")
        )
    )
    return named.join(labels, "_stem", "left").select(
        "crawl_id",
        F.coalesce("_name", F.regexp_replace("_stem", "_", " ")).alias("campus"),
        F.col("ordinal").cast("int").alias("campus_ord"),
        F.col("_page").cast("int").alias("page"),
        F.lit(fetched_at).cast("timestamp").alias("fetched_at"),
        F.lit(True).alias("ok"),
        "html",
    )


def save_html_pages(pages: DataFrame, folder: str) -> int:
    """Save every fetched page unchanged as ``<folder>/<crawl_id>/{Campus_Name}_page{n}.html``; returns their number.

    The tasks that hold the pages write them, so ``folder`` must be one that all
    executors reach. A task that runs again writes the same files again.
    """
    ship_package(pages.sparkSession)
    fetched = pages.where(F.col("ok") & F.col("html").isNotNull())
    stem = F.concat(F.regexp_replace("campus", " ", "_"), F.lit("_page"), "page", F.lit(".html"))
    named = fetched.select(F.col("crawl_id").cast("string").alias("crawl"), stem.alias("file"), "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_files(batches, folder)

    return named.mapInArrow(write, "files bigint").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def kept_page_records(pages: DataFrame, codes: DataFrame, scratch: Scratch) -> DataFrame:
    """Records on the pages that the page cutoffs keep.

    The cutoffs are joined as one row per run, so the parsed pages are not shuffled again
    as long as the runs are few enough to broadcast.
    """
    counted = scratch.keep(X.with_counts(X.distinct_parsed_pages(pages)), "parsed_pages")
    last_kept = small(scratch.keep(P.last_kept_pages(counted), "last_kept_pages"))
    return X.page_records(P.on_kept_pages(counted, last_kept), codes).select(*RECORD_COLUMNS)


def collect_saved_html(spark: SparkSession, folder: str, catalogue: DataFrame, codes: DataFrame) -> DataFrame:
    """Collect records again from pages that ``save_html_pages`` saved, without the site or the archive."""
    return kept_page_records(read_html_pages(spark, folder, None, catalogue), codes, Scratch(spark, "collect_saved_html"))


def collect_campus_history(
    spark: SparkSession,
    root: str,
    text: str | None = "mar",
    days: int = 60,
    start: dt.date | None = None,
    end: dt.date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Records of the campus that ``text`` names (none: of all) from every crawl, written as JSON.

    Each crawl has its own window of report dates: the ``days`` before the day it
    began, and that day. ``start`` or ``end`` replaces a bound. The window
    never ends a page run early.
    """
    pages = _pages(spark, root)
    began = F.to_date(utc_wall_clock(spark, F.min("fetched_at")))
    crawls = pages.groupBy("crawl_id").agg(began.alias("crawl_date"))
    chosen = FL.choose_campus(read_table(spark, root, "campus_catalogue"), text).select(F.col("campus_name").alias("campus"))
    scratch = Scratch(spark, "collect_campus_history")
    records = kept_page_records(pages.join(small(chosen), "campus", "left_semi"), read_table(spark, root, "campus_codes"), scratch)
    first = F.date_sub("crawl_date", days) if start is None else F.lit(start)
    windowed = FL.reported_between(records.join(crawls, "crawl_id"), first, F.col("crawl_date") if end is None else F.lit(end)).select(*RECORD_COLUMNS)
    target = f"{out or scratch.folder}/records.json"
    sinks.write_records_json(windowed, target)
    return spark.read.schema(windowed.schema).json(target)


def collected_records(
    spark: SparkSession,
    pages: DataFrame,
    catalogue: DataFrame,
    codes: DataFrame,
    scratch: str,
    as_of: dt.date | None = None,
    days: int = FL.DEFAULT_DAYS,
    campus_text: str | None = None,
) -> DataFrame:
    """Pages -> records with page cutoffs, the empty-record filter, campus codes and the window.

    Each crawl is one batch (batch_id = crawl_id); seq orders records by
    campus ordinal, page and block; campuses outside the catalogue come after
    it, placed by a hash of their name. The date window ends at ``as_of``, else
    on the day each crawl began, so a later crawl never takes records from an
    earlier one. It is applied last, so pages it would empty never end a run early.
    """
    chosen = FL.choose_campus(catalogue, campus_text).select(F.col("campus_name").alias("campus"))
    pages = pages.join(F.broadcast(chosen), "campus", "left_semi") if campus_text else pages
    counted = materialize(X.with_counts(X.distinct_parsed_pages(pages)), f"{scratch}/parsed")
    kept = P.page_cutoffs(counted).select(*X.PAGE_KEY)
    recs = X.page_records(counted.join(kept, X.PAGE_KEY, "left_semi"), codes)
    if as_of is None:
        crawled = counted.groupBy("crawl_id").agg(F.coalesce(F.to_date(F.min("fetched_at")), F.current_date()).alias("crawl_date"))
        recs = FL.last_n_days(recs.join(crawled, "crawl_id"), F.col("crawl_date"), days)
    else:
        recs = FL.last_n_days(recs, as_of, days)
    uncatalogued = F.lit(1024) + F.pmod(F.xxhash64("campus"), F.lit(1 << 22))
    seq = F.shiftleft(F.coalesce(F.col("campus_ord").cast("long"), uncatalogued), 40) + F.shiftleft(F.col("page").cast("long"), 20) + F.col("block")
    return recs.select(
        F.col("crawl_id").alias("batch_id"),
        seq.alias("seq"),
        "campus",
        "incident_number",
        "campus_code",
        "reported_datetime",
        "occurred_datetime",
        "nature_of_incident",
        "offenses",
        "location",
    )


def collect_records_from_pages(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """The whole collection job; writes the records as JSON and returns them as read back."""
    folder = out or new_run_dir(spark, "collect")
    recs = collected_records(
        spark,
        _pages(spark, root),
        read_table(spark, root, "campus_catalogue"),
        read_table(spark, root, "campus_codes"),
        f"{folder}/work",
        as_of,
    )
    sinks.write_records_json(recs, f"{folder}/records.json")
    return spark.read.schema(recs.schema).json(f"{folder}/records.json")
