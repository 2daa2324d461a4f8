"""Rendering absolute timestamps as UTC wall-clock text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_wall_clock(spark: SparkSession, ts: Column) -> Column:
    """A TIMESTAMP shifted so that formatting it in the session time zone shows UTC."""
    return F.to_utc_timestamp(ts, spark.conf.get("spark.sql.session.timeZone"))


def utc_text(spark: SparkSession, ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(utc_wall_clock(spark, ts), fmt)
