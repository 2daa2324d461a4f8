"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import utc_text


def latest_scrape_text(spark: SparkSession, records: DataFrame) -> str:
    """The largest scraped_at of the records as 'yyyy-MM-dd HH:mm:ss' UTC text.

    Used as the default load time so a rerun over the same input is repeatable.
    Returns '1970-01-01 00:00:00' for empty input.
    """
    row = records.agg(utc_text(spark, F.max("scraped_at")).alias("t")).first()
    return row["t"] or "1970-01-01 00:00:00"


def latest_scrape_date(spark: SparkSession, records: DataFrame):
    """Date of the largest scraped_at (UTC), the default as-of date of a collection window."""
    row = records.agg(F.to_date(utc_text(spark, F.max("scraped_at"))).alias("d")).first()
    return row["d"]
