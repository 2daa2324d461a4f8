"""Approximate per-campus statistics for very large archives.

Both use Spark's built-in sketches: HyperLogLog++ for distinct counts (adding
a repeated value never changes a sketch) and the Greenwald-Khanna summary
behind ``percentile_approx`` for quantiles. Each campus's sketch is built with
partial aggregation, so a hot campus is summarized per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary (rank error about 1/accuracy).
QUANTILE_ACCURACY = 100_000


def approx_distinct_numbers(resolved: DataFrame) -> DataFrame:
    """Per campus with a number: exact listings and an estimate of distinct numbers.

    Expects one row per record with campus_id and incident_number ('' for none).
    """
    numbered = F.when(F.col("incident_number") != "", F.col("incident_number"))
    return (
        resolved.groupBy("campus_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.approx_count_distinct(numbered, DISTINCT_RSD).cast("double").alias("numbers_estimate"),
            F.count(numbered).alias("_numbered"),
        )
        .where(F.col("_numbered") > 0)
        .drop("_numbered")
    )


def approx_lag_quantiles(lags: DataFrame) -> DataFrame:
    """Per campus: exact count and approximate 0.5 / 0.9 quantiles of lag_hours."""
    q = F.percentile_approx("lag_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        lags.groupBy("campus_name")
        .agg(F.count(F.lit(1)).alias("incidents"), q.alias("_q"))
        .select("campus_name", "incidents", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )
