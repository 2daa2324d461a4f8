"""When and where incidents recur: repeats at a place, weekly spikes, incidents under way at once, yearly totals.

Report times have minute resolution, so events are first counted per minute.
What is then ordered by time is bounded by the log's minutes, however busy a
campus or a place is, and no event is ever paired with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import blank, strip_ws
from blotter.functions.times import report_instant_utc, report_time
from blotter.operators.joins import small
from blotter.operators.reports import with_campus_name
from blotter.operators.trends import timed_incidents

# Weeks that an expected weekly count is taken from.
WEEKS_BEFORE = 8


def offense_codes(links: DataFrame, offense_types: DataFrame) -> DataFrame:
    """(id, offense_code): each incident's distinct codes; links to unknown offense ids are left out."""
    types = small(offense_types.select("offense_id", "offense_code"))
    return links.select(F.col("incident_id").alias("id"), "offense_id").join(types, "offense_id").select("id", "offense_code").distinct()


def near_repeats(incidents: DataFrame, campuses: DataFrame, links: DataFrame, offense_types: DataFrame, days: int = 14) -> DataFrame:
    """Per campus and offense: incidents at a named place, and how many the same offense follows there within ``days``.

    The next strictly later report at the place decides; reports of the same
    minute never follow each other.
    """
    places = timed_incidents(incidents, campuses, "id", "location").select("id", "campus_name", strip_ws("location").alias("place"), "t")
    at_place = places.where(F.col("place") != "").join(offense_codes(links, offense_types), "id")
    key = ["campus_name", "offense_code", "place"]
    counted = at_place.groupBy(*key, "t").agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("t").over(Window.partitionBy(*key).orderBy("t"))
    in_time = following <= F.col("t") + F.make_dt_interval(days=F.lit(days))
    return (
        counted.withColumn("followed", F.when(in_time, F.col("n")).otherwise(0))
        .groupBy("campus_name", "offense_code")
        .agg(F.sum("n").alias("incidents"), F.sum("followed").alias("followed"))
        .withColumn("share", F.col("followed") / F.col("incidents"))
    )


def weekly_spikes(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    """Incidents per campus and week, weeks without any included, beside what the weeks before lead one to expect.

    A week is a spike when it has more incidents than m + 3 * sqrt(m), for m the
    mean of the ``WEEKS_BEFORE`` weeks before it, but 1 at least.
    """
    week = F.to_date(F.date_trunc("week", "t"))
    counted = timed_incidents(incidents, campuses).groupBy("campus_name", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    span = counted.agg(F.min("week").alias("first"), F.max("week").alias("last"))
    calendar = (
        counted.select("campus_name").distinct()
        .crossJoin(F.broadcast(span))  # one row
        .select("campus_name", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    )
    rows = calendar.join(counted, ["campus_name", "week"], "left").select("campus_name", "week", F.coalesce("n", F.lit(0)).alias("incidents"))
    before = Window.partitionBy("campus_name").orderBy("week").rowsBetween(-WEEKS_BEFORE, -1)
    full = F.count(F.lit(1)).over(before) == WEEKS_BEFORE
    usual = F.greatest("expected", F.lit(1.0))
    return rows.withColumn("expected", F.when(full, F.avg("incidents").over(before))).withColumn(
        "spike", F.col("expected").isNotNull() & (F.col("incidents") > usual + 3 * F.sqrt(usual))
    )


def stored_once(incidents: DataFrame, campus: str) -> DataFrame:
    """Numbered incidents as they are, and one of each group of equal unnumbered ones, which reloads store again."""
    content = ["reported_datetime", "occurred_start", "occurred_end", "nature_of_incident", "location"]
    unnumbered = blank("incident_number") == ""
    rows = incidents.select("incident_number", campus, *[blank(c).alias(c) for c in content])
    return rows.where(~unnumbered).unionByName(rows.where(unnumbered).dropDuplicates([campus, *content]))


def under_way(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    """Per campus and number of incidents under way at once: total minutes, and when it first was so.

    An incident is under way from its start until just before its end; those
    without both times, or with an end that isn't later, are left out.
    """
    once = stored_once(with_campus_name(incidents, campuses), "campus_name")
    spans = once.select("campus_name", report_instant_utc("occurred_start").alias("start"), report_instant_utc("occurred_end").alias("end"))
    ends = F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("step")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("step")))
    steps = spans.where(F.col("end") > F.col("start")).select("campus_name", F.inline(ends)).groupBy("campus_name", "t").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy("campus_name").orderBy("t")
    levels = steps.select(
        "campus_name",
        "t",
        F.sum("step").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("under_way"),
        F.timestamp_diff("MINUTE", F.col("t"), F.lead("t").over(in_order)).alias("length"),
    )
    return levels.where(F.col("under_way") > 0).groupBy("campus_name", "under_way").agg(F.sum("length").alias("minutes"), F.min("t").alias("first_at"))


def yearly_totals(incidents: DataFrame, campuses: DataFrame, links: DataFrame, offense_types: DataFrame) -> DataFrame:
    """Distinct incidents by campus, offense and year of report, with every subtotal and the grand total.

    An unknown campus, a missing report time and no offense are values of their
    own, shown as null; the flags tell them from totals. Incidents are counted
    once per campus, year and set of offenses. Each such set then counts for
    each of its offenses and once for all of them, so no subtotal needs a
    distinct count.
    """
    names = small(campuses.select("campus_id", "campus_name"))
    codes = offense_codes(links, offense_types).groupBy("id").agg(F.array_sort(F.collect_list("offense_code")).alias("codes"))
    sets = (
        incidents.select("id", "campus_id", F.year(report_time("reported_datetime")).alias("year"))
        .join(names, "campus_id", "left")
        .join(codes, "id", "left")
        .groupBy("campus_name", "year", "codes")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def entry(code: Column, everything: bool) -> Column:
        return F.struct(code.alias("offense_code"), F.lit(everything).alias("all_offenses"))

    nothing = F.lit(None).cast("string")
    own = F.transform(F.coalesce("codes", F.array(nothing)), lambda code: entry(code, False))
    rows = sets.select("campus_name", "year", "n", F.inline(F.array_append(own, entry(nothing, True))))
    offense = ("offense_code", "all_offenses")
    return (
        rows.groupingSets(
            [("campus_name", "year", *offense), ("campus_name", *offense), ("year", *offense), offense], "campus_name", "year", *offense
        )
        .agg(F.grouping("campus_name").alias("no_campus"), F.grouping("year").alias("no_year"), F.sum("n").alias("incidents"))
        .select(
            "campus_name",
            "offense_code",
            "year",
            (F.col("no_campus") == 1).alias("all_campuses"),
            "all_offenses",
            (F.col("no_year") == 1).alias("all_years"),
            "incidents",
        )
    )
