"""Trend and comparison analyses over the warehouse.

All analyses group incidents by campus *name* (a campus and its alias merge)
and read report times as ``MM/DD/YYYY hh:mm AM``; orphans and incidents without
a report time are left out unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import strip_ws
from blotter.functions.times import hours_between, report_time
from blotter.operators.ids import assign_ordered_ids
from blotter.operators.joins import small
from blotter.operators.reports import with_campus_name


def timed_incidents(incidents: DataFrame, campuses: DataFrame, *cols: str) -> DataFrame:
    """Incidents with a known campus and a report time: (campus_name, t, cols...)."""
    rows = with_campus_name(incidents.select("campus_id", "reported_datetime", *cols), campuses)
    return rows.withColumn("t", report_time("reported_datetime")).where(F.col("t").isNotNull())


def locations(incidents: DataFrame, scratch: str) -> DataFrame:
    """Location dimension: distinct (campus_id, stripped location), ids by first incident id."""
    loc = strip_ws(F.col("location"))
    pairs = (
        incidents.where(F.col("campus_id").isNotNull() & F.col("location").isNotNull() & (loc != ""))
        .select("id", "campus_id", loc.alias("location"))
        .groupBy("campus_id", "location")
        .agg(F.min("id").alias("first_incident_id"), F.count(F.lit(1)).alias("incidents"))
    )
    out = assign_ordered_ids(pairs, ["first_incident_id"], "location_id", 0, scratch)
    return out.select("location_id", "campus_id", "location", "first_incident_id", "incidents")


def incident_trend(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    rows = timed_incidents(incidents, campuses)
    return rows.groupBy("campus_name", F.to_date(F.date_trunc("month", "t")).alias("month")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def offense_trend(incidents: DataFrame, campuses: DataFrame, links: DataFrame, offense_types: DataFrame) -> DataFrame:
    """Distinct incidents per (campus, offense code, month).

    Links are distinct pairs and codes are unique, so counting link rows per
    group counts distinct incidents.
    """
    rows = timed_incidents(incidents, campuses, "id").select("id", "campus_name", F.to_date(F.date_trunc("month", "t")).alias("month"))
    types = small(offense_types.select("offense_id", "offense_code"))
    tagged = links.select(F.col("incident_id").alias("id"), "offense_id").join(types, "offense_id")
    return (
        tagged.join(rows, "id")
        .groupBy("campus_name", "offense_code", "month")
        .agg(F.count_distinct("id").alias("incidents"))
    )


def location_trend(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    loc = strip_ws(F.col("location"))
    rows = timed_incidents(incidents, campuses, "location").where(F.col("location").isNotNull() & (loc != ""))
    counts = rows.groupBy("campus_name", loc.alias("location"), F.to_date(F.date_trunc("month", "t")).alias("month")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    w = Window.partitionBy("campus_name", "month").orderBy(F.col("incidents").desc())
    return counts.withColumn("location_rank", F.dense_rank().over(w).cast("int"))


def campus_comparison(incidents: DataFrame, campuses: DataFrame, links: DataFrame, offense_types: DataFrame) -> DataFrame:
    """Each offense's share of a campus's links beside its overall share.

    Link counts are first reduced to (campus_name, offense_code) pairs, so the
    totals are windows over that small table, not over link rows.
    """
    inc = with_campus_name(incidents.select("id", "campus_id"), campuses).select("id", "campus_name")
    types = small(offense_types.select("offense_id", "offense_code"))
    pairs = (
        links.select(F.col("incident_id").alias("id"), "offense_id")
        .join(types, "offense_id")
        .join(inc, "id")
        .groupBy("campus_name", "offense_code")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    campus_total = F.sum("links").over(Window.partitionBy("campus_name"))
    code_total = F.sum("links").over(Window.partitionBy("offense_code"))
    grand = pairs.agg(F.sum("links").alias("_all"))
    out = pairs.withColumn("_ct", campus_total).withColumn("_ot", code_total).crossJoin(grand)
    return out.select(
        "campus_name",
        "offense_code",
        "links",
        (F.col("links") / F.col("_ct")).alias("campus_share"),
        (F.col("_ot") / F.col("_all")).alias("overall_share"),
        F.try_divide(F.col("links") / F.col("_ct"), F.col("_ot") / F.col("_all")).alias("ratio"),
    )


def hour_of_day_profile(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    rows = timed_incidents(incidents, campuses)
    counts = rows.groupBy("campus_name", F.hour("t").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("incidents"))
    return counts.withColumn("share", F.col("incidents") / F.sum("incidents").over(Window.partitionBy("campus_name")))


def report_lags(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    """(campus_name, lag_hours): report time minus occurred start, both present."""
    rows = timed_incidents(incidents, campuses, "occurred_start").withColumn("_s", report_time("occurred_start"))
    return rows.where(F.col("_s").isNotNull()).select("campus_name", hours_between(F.col("_s"), F.col("t")).alias("lag_hours"))


def report_lag_by_campus(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    return report_lags(incidents, campuses).groupBy("campus_name").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > 720).alias("over_30_days"),
    )


def yearly_change_by_campus(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    counts = timed_incidents(incidents, campuses).groupBy("campus_name", F.year("t").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    prev = counts.select("campus_name", (F.col("year") + 1).alias("year"), F.col("incidents").alias("previous"))
    return (
        counts.join(prev, ["campus_name", "year"], "left")
        .withColumn("previous", F.coalesce("previous", F.lit(0)).cast("long"))
        .withColumn(
            "change",
            F.when(F.col("previous") == 0, F.lit(None).cast("double")).otherwise(
                (F.col("incidents") - F.col("previous")) / F.col("previous")
            ),
        )
        .select("campus_name", F.col("year").cast("int"), "incidents", "previous", "change")
    )


def offense_cooccurrence(links: DataFrame, offense_types: DataFrame) -> DataFrame:
    """Unordered pairs of different codes sharing an incident, with incident counts.

    Each incident's codes are reduced to one sorted set (bounded by what one
    listing carries), identical sets are then counted once with their
    multiplicity, and only the distinct sets expand into their pairs. A very
    common combination therefore costs one row, not one row per incident.
    """
    types = small(offense_types.select("offense_id", "offense_code"))
    sets = (
        links.select("incident_id", "offense_id")
        .join(types, "offense_id")
        .groupBy("incident_id")
        .agg(F.array_sort(F.collect_set("offense_code")).alias("codes"))
        .where(F.size("codes") >= 2)
        .groupBy("codes")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(
        F.transform(
            "codes",
            lambda x, i: F.transform(
                F.slice("codes", i + 2, F.size("codes")), lambda y: F.struct(x.alias("code_a"), y.alias("code_b"))
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.code_a").alias("code_a"), F.col("p.code_b").alias("code_b"))
        .agg(F.sum("n").cast("long").alias("incidents"))
    )
