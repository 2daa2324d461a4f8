"""The warehouse's views and the summary a load prints.

Text order: the log's times are month-first text, and the views compare them
as text (so '' is the smallest and December 2021 sorts after January 2024).
Chronological variants read the text as a time instead. Every ranking breaks
ties (name, code or id ascending) so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import report_time
from blotter.operators.joins import small

OFFENSE_SEPARATOR = " | "


def with_campus_name(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    """Incidents joined to their campus name; null or unknown campus ids drop out."""
    names = small(campuses.select(F.col("campus_id").alias("_cid"), "campus_name"))
    return incidents.join(names, incidents["campus_id"] == names["_cid"]).drop("_cid")


def offense_list(links: DataFrame, offense_types: DataFrame) -> DataFrame:
    """(incident_id, offenses, count): codes ordered by offense_id, joined with ' | '.

    Only links whose offense id exists count. The aggregation is per incident
    (partial aggregation first), so no incident's list is built in one task
    with anything else.
    """
    types = small(offense_types.select("offense_id", "offense_code"))
    joined = links.select("incident_id", "offense_id").join(types, "offense_id")
    return joined.groupBy("incident_id").agg(
        F.expr(f"listagg(offense_code, '{OFFENSE_SEPARATOR}') WITHIN GROUP (ORDER BY offense_id)").alias("offenses"),
        F.count(F.lit(1)).alias("count"),
    )


def incidents_full(incidents: DataFrame, campuses: DataFrame, offense_types: DataFrame, links: DataFrame) -> DataFrame:
    """Each incident with a known campus, its campus name and its offense list (null if none)."""
    lists = offense_list(links, offense_types).select(F.col("incident_id").alias("_iid"), "offenses")
    base = with_campus_name(incidents, campuses)
    return base.join(lists, base["id"] == lists["_iid"], "left").select(
        "id",
        "incident_number",
        F.col("campus_name").alias("campus"),
        "reported_datetime",
        "occurred_start",
        "occurred_end",
        "nature_of_incident",
        "location",
        "offenses",
    )


def incidents_by_campus(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    """Count and earliest/latest report text per campus name (aliases merge by name)."""
    return (
        with_campus_name(incidents.select("campus_id", "reported_datetime"), campuses)
        .groupBy("campus_name")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.min("reported_datetime").alias("earliest_report"),
            F.max("reported_datetime").alias("latest_report"),
        )
    )


def incidents_by_campus_chronological(incidents: DataFrame, campuses: DataFrame) -> DataFrame:
    """As incidents_by_campus, but earliest/latest chosen by parsed report time."""
    rows = with_campus_name(incidents.select("campus_id", "reported_datetime"), campuses).withColumn(
        "_t", report_time("reported_datetime")
    )
    return rows.groupBy("campus_name").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.min_by("reported_datetime", "_t").alias("earliest_report"),
        F.max_by("reported_datetime", "_t").alias("latest_report"),
    )


def offense_frequency(links: DataFrame, offense_types: DataFrame) -> DataFrame:
    """Links per offense code, orphans included; case-sensitive codes.

    Links are counted per offense_id first (a tiny partial aggregate), and only
    then joined to the type table, so a hot offense never skews a join.
    """
    per_id = links.groupBy("offense_id").agg(F.count(F.lit(1)).alias("_n"))
    types = offense_types.select("offense_id", "offense_code")
    return per_id.join(types, "offense_id").groupBy("offense_code").agg(F.sum("_n").cast("long").alias("frequency"))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top k rows by ``order`` with rank 1..k (a bounded sort, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_campuses(by_campus: DataFrame, k: int = 15) -> DataFrame:
    latest = F.when(
        F.col("latest_report").isNull() | (F.col("latest_report") == ""), F.lit("N/A")
    ).otherwise(F.substring("latest_report", 1, 10))
    ranked = _ranked(by_campus, [F.col("total_incidents").desc(), F.col("campus_name").asc()], k)
    return ranked.select("rank", "campus_name", "total_incidents", latest.alias("latest"))


def top_offenses(freq: DataFrame, k: int = 10) -> DataFrame:
    ranked = _ranked(freq, [F.col("frequency").desc(), F.col("offense_code").asc()], k)
    return ranked.select("rank", "offense_code", "frequency")


def _recent(full: DataFrame, order: list, k: int) -> DataFrame:
    number = F.when(F.col("incident_number").isNull() | (F.col("incident_number") == ""), F.lit("N/A")).otherwise(
        F.col("incident_number")
    )
    ranked = _ranked(full, order, k)
    return ranked.select(
        "rank",
        "id",
        number.alias("incident_number"),
        "campus",
        F.substring(F.coalesce("nature_of_incident", F.lit("")), 1, 65).alias("nature"),
        "reported_datetime",
    )


def recent_incidents(full: DataFrame, k: int = 5) -> DataFrame:
    """Latest k incidents by report text (nulls last), ties by id."""
    return _recent(full, [F.col("reported_datetime").desc_nulls_last(), F.col("id").asc()], k)


def recent_incidents_chronological(full: DataFrame, k: int = 5) -> DataFrame:
    """Latest k incidents by parsed report time (rows without one last), ties by id."""
    with_t = full.withColumn("_t", report_time("reported_datetime"))
    return _recent(with_t, [F.col("_t").desc_nulls_last(), F.col("id").asc()], k)


def summary_counts(incidents: DataFrame, offense_types: DataFrame) -> DataFrame:
    """One row: incidents, offense types, distinct campus ids with data."""
    inc = incidents.agg(
        F.count(F.lit(1)).alias("total_incidents"), F.count_distinct("campus_id").alias("campuses_with_data")
    )
    types = offense_types.agg(F.count(F.lit(1)).alias("offense_types"))
    return inc.crossJoin(types).select("total_incidents", "offense_types", "campuses_with_data")


def summary_report(counts: DataFrame, campuses_top: DataFrame, offenses_top: DataFrame, recent: DataFrame) -> DataFrame:
    """The printed summary as rows (section, rank, item, value, detail).

    When there are no incidents only the count rows appear.
    """
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    count_rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("total_incidents").alias("item"), F.col("total_incidents").cast("long").alias("value")),
                F.struct(F.lit("offense_types").alias("item"), F.col("offense_types").cast("long").alias("value")),
                F.struct(F.lit("campuses_with_data").alias("item"), F.col("campuses_with_data").cast("long").alias("value")),
            )
        ).alias("c")
    ).select(F.lit("count").alias("section"), null_i.alias("rank"), "c.item", "c.value", null_s.alias("detail"))
    has_rows = counts.select((F.col("total_incidents") > 0).alias("_has"))
    campus_rows = campuses_top.select(
        F.lit("campus").alias("section"), "rank", F.col("campus_name").alias("item"),
        F.col("total_incidents").cast("long").alias("value"), F.col("latest").alias("detail"),
    )
    offense_rows = offenses_top.select(
        F.lit("offense").alias("section"), "rank", F.col("offense_code").alias("item"),
        F.col("frequency").cast("long").alias("value"), null_s.alias("detail"),
    )
    recent_rows = recent.select(
        F.lit("recent").alias("section"), "rank", F.col("incident_number").alias("item"),
        F.lit(None).cast("long").alias("value"),
        F.concat_ws(" - ", "campus", "nature", "reported_datetime").alias("detail"),
    )
    detail = campus_rows.unionByName(offense_rows).unionByName(recent_rows)
    detail = detail.crossJoin(has_rows).where("_has").drop("_has")
    return count_rows.unionByName(detail)
