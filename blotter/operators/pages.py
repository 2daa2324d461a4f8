"""Crawl runs: which archived pages a collection keeps, and how they yielded.

A crawl walks one campus's listing pages 0, 1, 2, ... and stops before a page
that is missing, failed, shorter than ``MIN_PAGE_CHARS`` characters, or at the
page cap; it also stops on the third consecutive page without records and
drops those trailing empty pages. All of this is computed on per-page
metadata (numbers, flags and counts), windowed per crawl and campus; page
HTML is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pages below this many characters are error pages and end a run.
MIN_PAGE_CHARS = 500
# Pages per campus run a crawl reads at most.
MAX_PAGES = 100
# Consecutive pages without records that end a run.
EMPTY_RUN = 3

RUN_KEY = ["crawl_id", "campus"]



def page_run_status(
    counted: DataFrame, max_pages: int = MAX_PAGES, min_chars: int = MIN_PAGE_CHARS, empty_run: int = EMPTY_RUN
) -> DataFrame:
    """Pages the rules keep, with how settled their run is.

    Returns (crawl_id, campus, page, records, settled, last_nonempty_page):
    ``settled`` is true when the run ended by a rule (a failed, short or
    capped page, or ``empty_run`` empty pages) rather than by running out of
    pages; ``last_nonempty_page`` is the last kept page with records.
    """
    good = F.col("ok") & F.col("has_html") & (F.col("chars") >= min_chars) & (F.col("page") < max_pages)
    meta = counted.select(*RUN_KEY, "page", "records", good.alias("_good")).where(F.col("page") >= 0)
    run = Window.partitionBy(*RUN_KEY)
    ordered = run.orderBy("page")
    # Position i (0-based) of a page in its run; the first i with page != i is a gap.
    with_pos = meta.withColumn("_i", (F.row_number().over(ordered) - 1).cast("int"))
    first_bad = F.min(F.when(~F.col("_good"), F.col("page"))).over(run)
    first_gap = F.min(F.when(F.col("page") != F.col("_i"), F.col("_i"))).over(run)
    hard = with_pos.withColumn("_bad", first_bad).withColumn(
        "_stop", F.least(F.col("_bad"), first_gap, F.lit(max_pages), F.max(F.col("page") + 1).over(run))
    )
    walked = hard.where(F.col("page") < F.col("_stop"))
    empties = F.sum(F.when(F.col("records") == 0, 1).otherwise(0)).over(ordered.rowsBetween(-(empty_run - 1), 0))
    walked = walked.withColumn("_empties", empties)
    walked = walked.withColumn(
        "_cut", F.min(F.when(F.col("_empties") == empty_run, F.col("page") - (empty_run - 1))).over(run)
    )
    kept = walked.where(F.col("_cut").isNull() | (F.col("page") < F.col("_cut")))
    settled = F.col("_cut").isNotNull() | (F.col("_stop") == F.col("_bad")) | (F.col("_stop") == F.lit(max_pages))
    return kept.select(
        *RUN_KEY,
        "page",
        "records",
        F.coalesce(settled, F.lit(False)).alias("settled"),
        F.max(F.when(F.col("records") > 0, F.col("page"))).over(run).alias("last_nonempty_page"),
    )


def page_cutoffs(counted: DataFrame, max_pages: int = MAX_PAGES, min_chars: int = MIN_PAGE_CHARS, empty_run: int = EMPTY_RUN) -> DataFrame:
    """Kept pages (crawl_id, campus, page, records) from distinct parsed pages with counts."""
    return page_run_status(counted, max_pages, min_chars, empty_run).select(*RUN_KEY, "page", "records")


def last_kept_pages(counted: DataFrame) -> DataFrame:
    """(crawl_id, campus, last_kept): the cutoffs keep the pages of a run from 0 to some page, so one row tells them all."""
    return page_cutoffs(counted).groupBy(*RUN_KEY).agg(F.max("page").alias("last_kept"))


def on_kept_pages(counted: DataFrame, last_kept: DataFrame) -> DataFrame:
    """The rows of ``counted`` on the pages that the cutoffs keep."""
    return counted.join(last_kept, RUN_KEY).where(F.col("page").between(0, F.col("last_kept"))).drop("last_kept")


def page_yield(counted: DataFrame) -> DataFrame:
    """Per distinct page: blocks, records, running and run totals, and the no-blocks flag."""
    run = Window.partitionBy(*RUN_KEY)
    return counted.select(
        *RUN_KEY,
        "page",
        F.col("block_count").alias("blocks"),
        "records",
        F.sum("records").over(run.orderBy("page").rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_records"),
        F.sum("records").over(run).cast("long").alias("campus_records"),
        (F.col("ok") & F.col("has_html") & (F.col("block_count") == 0)).alias("no_blocks"),
    )


def crawl_coverage(counted: DataFrame, kept: DataFrame) -> DataFrame:
    """Per crawl and campus: pages, failed, short, kept, records, and whether the cap was hit."""
    base = counted.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("ok") | ~F.col("has_html")).alias("failed"),
        F.count_if(F.col("ok") & F.col("has_html") & (F.col("chars") < MIN_PAGE_CHARS)).alias("short"),
        F.max(F.col("page") >= MAX_PAGES).alias("_beyond_cap"),
    )
    kept_stats = kept.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("kept"),
        F.sum("records").cast("long").alias("records"),
        F.max(F.col("page") == MAX_PAGES - 1).alias("_last_kept"),
    )
    return base.join(kept_stats, RUN_KEY, "left").select(
        *RUN_KEY,
        "pages",
        "failed",
        "short",
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        (F.coalesce("_last_kept", F.lit(False)) & F.col("_beyond_cap")).alias("capped"),
    )


def selector_drift_alerts(counted: DataFrame) -> DataFrame:
    """Runs with two or more good pages, none holding a block, yet listing markup present."""
    good = counted.where(F.col("ok") & F.col("has_html") & (F.col("chars") >= MIN_PAGE_CHARS))
    return (
        good.groupBy(*RUN_KEY)
        .agg(
            F.count(F.lit(1)).alias("good_pages"),
            F.max(F.col("block_count") > 0).alias("_any_block"),
            F.max("has_title_marker").alias("_marker"),
        )
        .where((F.col("good_pages") >= 2) & ~F.col("_any_block") & F.col("_marker"))
        .select(*RUN_KEY, "good_pages")
    )
