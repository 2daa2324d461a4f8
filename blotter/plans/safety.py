"""Analyses for safety reviews: repeats at a place, weekly spikes, incidents at once, yearly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import patterns as P
from blotter.plans.sql_fragments import report_ts, strip
from blotter.sources.tables import read_warehouse


def near_repeat_incidents(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """How often an offense recurs at the same place within ``days``, per campus and offense, to direct patrols."""
    wh = read_warehouse(spark, root)
    return P.near_repeats(wh.incidents, wh.campuses, wh.incident_offenses, wh.offense_types, days)


def weekly_incident_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of every campus in every week, and the weeks with far more than usual."""
    wh = read_warehouse(spark, root)
    return P.weekly_spikes(wh.incidents, wh.campuses)


def simultaneous_incidents(spark: SparkSession, root: str) -> DataFrame:
    """How long each campus has one, two or more incidents under way at once, to plan staffing."""
    wh = read_warehouse(spark, root)
    return P.under_way(wh.incidents, wh.campuses)


def yearly_safety_report(spark: SparkSession, root: str) -> DataFrame:
    """Incidents by campus, offense and year with every subtotal and the grand total."""
    wh = read_warehouse(spark, root)
    return P.yearly_totals(wh.incidents, wh.campuses, wh.incident_offenses, wh.offense_types)


# ---- DuckDB reference SQL --------------------------------------------------

_TIMED = f"""timed AS (
  SELECT i.*, c.campus_name, {report_ts("i.reported_datetime")} AS t FROM incidents i JOIN campuses c USING (campus_id)
)"""

NEAR_REPEATS_SQL = f"""WITH {_TIMED},
placed AS (
  SELECT DISTINCT t.id, t.campus_name, o.offense_code, {strip("t.location")} AS place, t.t
  FROM timed t JOIN incident_offenses l ON l.incident_id = t.id JOIN offense_types o USING (offense_id)
  WHERE t.t IS NOT NULL AND {strip("t.location")} <> ''
)
SELECT campus_name, offense_code, count(*) AS incidents, count(*) FILTER (WHERE followed) AS followed,
       count(*) FILTER (WHERE followed) / count(*) AS share
FROM (
  SELECT *, EXISTS (
    SELECT 1 FROM placed b WHERE b.campus_name = a.campus_name AND b.offense_code = a.offense_code AND b.place = a.place
    AND b.t > a.t AND b.t <= a.t + INTERVAL 14 DAYS) AS followed
  FROM placed a
) GROUP BY campus_name, offense_code"""

WEEKLY_SPIKES_SQL = f"""WITH {_TIMED},
weeks AS (SELECT campus_name, CAST(date_trunc('week', t) AS DATE) AS week FROM timed WHERE t IS NOT NULL),
calendar AS (
  SELECT campus_name, CAST(week AS DATE) AS week
  FROM (SELECT DISTINCT campus_name FROM weeks),
       (SELECT unnest(generate_series((SELECT min(week) FROM weeks), (SELECT max(week) FROM weeks), INTERVAL 7 DAYS)) AS week)
),
counted AS (
  SELECT campus_name, week, (SELECT count(*) FROM weeks w WHERE w.campus_name = c.campus_name AND w.week = c.week) AS incidents FROM calendar c
),
expecting AS (
  SELECT *, CASE WHEN count(*) OVER w = 8 THEN avg(incidents) OVER w END AS expected FROM counted
  WINDOW w AS (PARTITION BY campus_name ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(incidents > greatest(expected, 1) + 3 * sqrt(greatest(expected, 1)) AND expected IS NOT NULL, false) AS spike FROM expecting"""

# Counts the incidents that cover each stretch between two times at which one starts or ends.
UNDER_WAY_SQL = f"""WITH named AS (
  SELECT c.campus_name, coalesce(incident_number, '') AS number, coalesce(reported_datetime, '') AS r, coalesce(occurred_start, '') AS s,
         coalesce(occurred_end, '') AS e, coalesce(nature_of_incident, '') AS n, coalesce(location, '') AS l
  FROM incidents JOIN campuses c USING (campus_id)
),
once AS (SELECT * FROM named WHERE number <> '' UNION ALL SELECT DISTINCT * FROM named WHERE number = ''),
spans AS (
  SELECT campus_name, {report_ts("s")} AT TIME ZONE 'UTC' AS a, {report_ts("e")} AT TIME ZONE 'UTC' AS b FROM once
  WHERE {report_ts("e")} > {report_ts("s")}
),
points AS (SELECT campus_name, a AS t FROM spans UNION SELECT campus_name, b FROM spans),
stretches AS (SELECT campus_name, t, lead(t) OVER (PARTITION BY campus_name ORDER BY t) AS next FROM points),
levels AS (
  SELECT *, (SELECT count(*) FROM spans WHERE spans.campus_name = stretches.campus_name AND a <= t AND b > t) AS under_way FROM stretches
)
SELECT campus_name, under_way, CAST(sum(date_diff('minute', t, next)) AS BIGINT) AS minutes, min(t) AS first_at
FROM levels WHERE under_way > 0 GROUP BY campus_name, under_way"""

YEARLY_TOTALS_SQL = f"""WITH coded AS (
  SELECT l.incident_id AS id, o.offense_code FROM incident_offenses l JOIN offense_types o USING (offense_id)
),
rows AS (
  SELECT i.id, c.campus_name, d.offense_code, CAST(year({report_ts("i.reported_datetime")}) AS INTEGER) AS year
  FROM incidents i LEFT JOIN campuses c USING (campus_id) LEFT JOIN coded d ON d.id = i.id
)
SELECT campus_name, offense_code, year, grouping(campus_name) = 1 AS all_campuses, grouping(offense_code) = 1 AS all_offenses,
       grouping(year) = 1 AS all_years, count(DISTINCT id) AS incidents
FROM rows GROUP BY CUBE (campus_name, offense_code, year)"""
