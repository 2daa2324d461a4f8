"""What the log said about each incident over time, and which source knows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import blank
from blotter.functions.times import report_instant_utc
from blotter.operators.extract import PAGE_KEY, kept_block
from blotter.operators.joins import small
from blotter.operators.records import KEY

CONTENT = ["reported_datetime", "occurred_datetime", "nature_of_incident", "offenses", "location"]


def numbered_listings(records: DataFrame, *fields: str) -> DataFrame:
    """One row per numbered record: batch_id, seq, incident_number, scraped_at and ``fields`` ('' for null)."""
    numbered = records.where(F.col("incident_number") != "").select(*KEY, "incident_number", "scraped_at", *[blank(f).alias(f) for f in fields])
    return numbered.dropDuplicates(["incident_number", *KEY])


def listing_versions(records: DataFrame) -> DataFrame:
    """Each number's listings in the order they were scraped, cut into runs of equal content.

    Content that returns after a change is a version of its own. A version holds
    from its first listing until the next version's.
    """
    listings = numbered_listings(records.repartition("incident_number"), *CONTENT)
    in_order = Window.partitionBy("incident_number").orderBy("scraped_at", *KEY)
    content = F.struct(*CONTENT)
    changed = F.lag(content).over(in_order).isNull() | (F.lag(content).over(in_order) != content)
    numbered = listings.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_order).cast("int"))
    runs = numbered.groupBy("incident_number", "version").agg(
        F.min("scraped_at").alias("valid_from"), F.count(F.lit(1)).alias("listings"), *[F.first(c).alias(c) for c in CONTENT]
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("incident_number").orderBy("version"))
    return runs.select("incident_number", "version", "valid_from", valid_to.alias("valid_to"), "listings", *CONTENT)


def page_numbers(parsed: DataFrame) -> DataFrame:
    """(crawl_id, campus, page, fetched_at, incident_number) of every numbered listing on distinct parsed pages."""
    blocks = parsed.select(*PAGE_KEY, "fetched_at", F.explode(F.filter("blocks", kept_block)).alias("b"))
    return blocks.select(*PAGE_KEY, "fetched_at", F.col("b.incident_number").alias("incident_number")).where("incident_number != ''")


def reconcile(parsed: DataFrame, records: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every incident number of the pages, the records or the warehouse, with what each of them knows of it.

    The three sources are stacked and counted in one aggregation, so a number
    that one source lacks is never lost to a join.
    """

    def seen(rows: DataFrame, on_page: int, listed: int, stored: bool, when: str | None) -> DataFrame:
        time = F.col(when) if when else F.lit(None).cast("timestamp")
        return rows.select(
            "incident_number", F.lit(on_page).alias("page_blocks"), F.lit(listed).alias("listings"), F.lit(stored).alias("stored"), time.alias("last_listed")
        )

    sources = (
        seen(page_numbers(parsed), 1, 0, False, "fetched_at")
        .unionByName(seen(numbered_listings(records), 0, 1, False, "scraped_at"))
        .unionByName(seen(incidents.where(F.col("incident_number") != ""), 0, 0, True, None))
    )
    return sources.groupBy("incident_number").agg(
        F.sum("page_blocks").alias("page_blocks"), F.sum("listings").alias("listings"), F.max("stored").alias("stored"), F.max("last_listed").alias("last_listed")
    )


def first_visits(first_listings: DataFrame, campuses: DataFrame, parsed: DataFrame) -> DataFrame:
    """For each first listing, its campus's first crawl at or after the report, and whether that crawl listed it.

    ``first_listings`` has incident_number, campus_id and reported_datetime.
    Reports and crawls of a campus are walked once, from the latest back, so
    each report time meets its next crawl. Equal report times are walked as one.
    """
    names = small(campuses.select("campus_id", "campus_name"))
    reports = first_listings.withColumn("reported_at", report_instant_utc("reported_datetime")).where("reported_at is not null")
    reports = reports.join(names, "campus_id").select("incident_number", "campus_name", "reported_at")

    visits = parsed.groupBy("crawl_id", F.col("campus").alias("campus_name")).agg(F.min("fetched_at").alias("t"))
    visits = visits.select("campus_name", "t", F.struct("crawl_id", F.col("t").alias("visited_at")).alias("visit"))
    times = reports.select("campus_name", F.col("reported_at").alias("t")).distinct()
    walk = Window.partitionBy("campus_name").orderBy(F.desc("t"), F.col("visit").isNull(), F.desc("visit.crawl_id"))
    upcoming = F.last("visit", ignorenulls=True).over(walk.rowsBetween(Window.unboundedPreceding, 0))
    walked = visits.unionByName(times, allowMissingColumns=True).withColumn("upcoming", upcoming)
    met = walked.where("visit is null").select("campus_name", F.col("t").alias("reported_at"), "upcoming.*")

    listed = page_numbers(parsed).select("crawl_id", F.col("campus").alias("campus_name"), "incident_number").distinct().withColumn("found", F.lit(True))
    return (
        reports.join(met, ["campus_name", "reported_at"], "left")
        .join(listed, ["crawl_id", "campus_name", "incident_number"], "left")
        .select(
            "incident_number",
            "campus_name",
            "reported_at",
            "crawl_id",
            "visited_at",
            F.when(F.col("crawl_id").isNotNull(), F.coalesce("found", F.lit(False))).alias("listed"),
        )
    )
