"""Incident counts for outsiders, each about enough incidents to protect individuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import blank, strip_ws
from blotter.operators.trends import timed_incidents
from blotter.sources.storage import Scratch

# What copies of an unnumbered incident share beside the campus name.
COPIED = ["reported_datetime", "occurred_start", "occurred_end", "nature_of_incident", "location"]


def countable_incidents(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    """(campus_name, nature_of_incident, location, month) of every incident with a campus and a report time.

    Stored copies of an unnumbered incident count once.
    """
    rows = timed_incidents(incidents, campuses, "incident_number", *COPIED[1:])
    rows = rows.select(blank("incident_number").alias("incident_number"), "campus_name", "t", *[blank(c).alias(c) for c in COPIED])
    once = rows.where("incident_number = ''").dropDuplicates(["campus_name", *COPIED])
    counted = rows.where("incident_number != ''").unionByName(once)
    what = [strip_ws(c).alias(c) for c in ("nature_of_incident", "location")]
    return counted.select("campus_name", *what, F.to_date(F.date_trunc("month", "t")).alias("month"))


def private_counts(rows: DataFrame, k: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(published, withheld): counts of at least ``k`` incidents, and one row with the number of incidents in none.

    Incidents are grouped by campus, nature, location and year; what lies in
    smaller groups then by campus, nature and month, next by campus, nature and
    year, and last by campus and year. Only counts pass from one level to the
    next, so after the first aggregation no incident is shuffled again.
    """
    kind = ["campus_name", "nature_of_incident"]
    year = F.to_date(F.date_trunc("year", "month")).alias("year")
    total = F.sum("incidents").alias("incidents")
    enough, too_few = F.col("incidents") >= k, F.col("incidents") < k

    def counts(level: int, groups: DataFrame, period: str) -> DataFrame:
        def grouped(column: str) -> Column:
            return (F.col(column) if column in groups.columns else F.lit(None).cast("string")).alias(column)

        columns = [grouped(c) for c in ("campus_name", "nature_of_incident", "location")]
        return groups.where(enough).select(F.lit(level).alias("level"), *columns, F.col(period).alias("period"), "incidents")

    monthly = rows.groupBy(*kind, "location", "month").agg(F.count(F.lit(1)).alias("incidents"))
    # At most twelve months are collected for a place and year.
    by_month = F.collect_list(F.struct("month", "incidents")).alias("months")
    places = scratch.keep(monthly.groupBy(*kind, "location", year).agg(total, by_month), "places")
    months = scratch.keep(places.where(too_few).select(*kind, F.inline("months")).groupBy(*kind, "month").agg(total), "months")
    years = scratch.keep(months.where(too_few).groupBy(*kind, year).agg(total), "years")
    campuses = scratch.keep(years.where(too_few).groupBy("campus_name", "year").agg(total), "campuses")

    published = counts(1, places, "year").unionByName(counts(2, months, "month"))
    published = published.unionByName(counts(3, years, "year")).unionByName(counts(4, campuses, "year"))
    return published, campuses.where(too_few).agg(F.coalesce(F.sum("incidents"), F.lit(0)).alias("withheld"))
