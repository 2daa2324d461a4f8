"""One typed row per stored incident, for statistics and charting tools outside the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import null_if_blank, strip_ws
from blotter.functions.times import report_instant_utc
from blotter.operators.joins import small
from blotter.operators.patterns import offense_codes
from blotter.sources.tables import Warehouse


def analysis_rows(wh: Warehouse, aliases: DataFrame) -> DataFrame:
    """Every incident with its canonical campus code, its times as timestamps, clean texts and its offense codes.

    What is missing, unknown or no time is null; an incident without offenses has an empty list.
    """
    campuses = wh.campuses.join(aliases, F.col("campus_code") == F.col("alias_code"), "left")
    campuses = small(campuses.select("campus_id", F.coalesce("canonical_code", "campus_code").alias("campus_code"), "campus_name"))
    codes = offense_codes(wh.incident_offenses, wh.offense_types).groupBy("id").agg(F.array_sort(F.collect_list("offense_code")).alias("offenses"))

    def text(name: str) -> Column:
        return null_if_blank(strip_ws(name)).alias(name)

    return (
        wh.incidents.join(campuses, "campus_id", "left")
        .join(codes, "id", "left")
        .select(
            "id",
            text("incident_number"),
            "campus_code",
            "campus_name",
            report_instant_utc("reported_datetime").alias("reported_at"),
            report_instant_utc("occurred_start").alias("occurred_from"),
            report_instant_utc("occurred_end").alias("occurred_to"),
            text("nature_of_incident"),
            text("location"),
            F.coalesce("offenses", F.array().cast("array<string>")).alias("offenses"),
        )
    )
