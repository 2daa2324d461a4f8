"""Jobs over everything the log and the crawls ever said about an incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import extract as X
from blotter.operators import history as H
from blotter.operators import load as L
from blotter.operators.resolve import CampusLookup
from blotter.plans.sql_fragments import RECORDS_CTE
from blotter.sources.storage import Scratch
from blotter.sources.tables import read_table


def _fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    return X.distinct_parsed_pages(read_table(spark, root, "log_pages").where(F.col("ok") & F.col("html").isNotNull()))


def incident_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every numbered incident's listing, with the time it held."""
    return H.listing_versions(read_table(spark, root, "log_records"))


def reconcile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Incident numbers on archived pages, in exported records and in the warehouse, side by side."""
    return H.reconcile(_fetched_pages(spark, root), read_table(spark, root, "log_records"), read_table(spark, root, "incidents"))


def first_crawl_after_report(spark: SparkSession, root: str) -> DataFrame:
    """For each incident the first crawl of its campus after the report, and whether it was listed there."""
    campuses = read_table(spark, root, "campuses")
    lookup = CampusLookup(campuses, read_table(spark, root, "campus_codes"))
    numbered = L.resolved_records(read_table(spark, root, "log_records"), lookup, None, numbered=True)
    pages = Scratch(spark, "first_crawl_after_report").keep(_fetched_pages(spark, root), "pages")
    return H.first_visits(L.first_listing(numbered.where("campus_id is not null")), campuses, pages)


# ---- DuckDB reference SQL --------------------------------------------------

LISTING_VERSIONS_SQL = f"""WITH {RECORDS_CTE},
content AS (
  SELECT *, row(reported_datetime, occurred_datetime, nature_of_incident, offenses, location) AS c FROM recs WHERE incident_number <> ''
),
marked AS (
  SELECT *, CASE WHEN lag(c) OVER w IS DISTINCT FROM c THEN 1 ELSE 0 END AS changed FROM content
  WINDOW w AS (PARTITION BY incident_number ORDER BY scraped_at, batch_id, seq)
),
runs AS (SELECT *, sum(changed) OVER (PARTITION BY incident_number ORDER BY scraped_at, batch_id, seq) AS version FROM marked),
versions AS (
  SELECT incident_number, CAST(version AS INTEGER) AS version, min(scraped_at) AS valid_from, count(*) AS listings, any_value(c) AS c
  FROM runs GROUP BY ALL
)
SELECT incident_number, version, valid_from, lead(valid_from) OVER (PARTITION BY incident_number ORDER BY version) AS valid_to, listings,
       c[1] AS reported_datetime, c[2] AS occurred_datetime, c[3] AS nature_of_incident, c[4] AS offenses, c[5] AS location
FROM versions"""
