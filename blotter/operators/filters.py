"""Row filters: reporting windows, date ranges and campus choice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import report_date
from blotter.operators.joins import small

# Default history of a collection run, in days.
DEFAULT_DAYS = 1095


def reported_between(df: DataFrame, start: dt.date | Column | None = None, end: dt.date | Column | None = None) -> DataFrame:
    """Rows whose report date lies in [start, end]; a missing bound is open.

    Rows without a report date fail any given bound and pass when both are absent.
    Adds ``reported_date``.
    """
    out = df.withColumn("reported_date", report_date("reported_datetime"))
    if start is not None:
        out = out.where(F.col("reported_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("reported_date") <= F.lit(end))
    return out


def last_n_days(df: DataFrame, as_of: dt.date | Column, days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows reported in [as_of - days, as_of] (days + 1 dates); rows without a date drop out."""
    return reported_between(df, F.date_sub(F.lit(as_of), days), as_of)


def choose_campus(catalogue: DataFrame, text: str | None) -> DataFrame:
    """The catalogue campus a free-text choice names: the lowest ordinal whose name
    contains the text, case ignored. No text: every campus. No match: none."""
    if text is None or text == "":
        return catalogue.select("ordinal", "campus_name")
    hits = catalogue.where(F.lower("campus_name").contains(text.lower()))
    return hits.orderBy("ordinal").limit(1).select("ordinal", "campus_name")


def select_campus_incidents(
    incidents: DataFrame, campuses: DataFrame, codes: DataFrame, catalogue: DataFrame, text: str | None
) -> DataFrame:
    """(id, campus_name) of incidents stored under any code of the chosen campus, aliases included."""
    chosen = choose_campus(catalogue, text).select("campus_name")
    chosen_ids = small(
        codes.join(chosen, "campus_name")
        .join(campuses.select("campus_id", "campus_code"), "campus_code")
        .select("campus_id", "campus_name")
        .distinct()
    )
    return incidents.select("id", "campus_id").join(chosen_ids, "campus_id").select("id", "campus_name")
