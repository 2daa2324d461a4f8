"""Reporting jobs over a warehouse: the three views, the summary and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import reports as O
from blotter.plans.sql_fragments import report_ts
from blotter.sources.storage import new_run_dir
from blotter.sources.tables import read_table, read_warehouse


def incidents_full(spark: SparkSession, root: str) -> DataFrame:
    wh = read_warehouse(spark, root)
    return O.incidents_full(wh.incidents, wh.campuses, wh.offense_types, wh.incident_offenses)


def offense_list(spark: SparkSession, root: str) -> DataFrame:
    return O.offense_list(read_table(spark, root, "incident_offenses"), read_table(spark, root, "offense_types"))


def incidents_by_campus(spark: SparkSession, root: str) -> DataFrame:
    return O.incidents_by_campus(read_table(spark, root, "incidents"), read_table(spark, root, "campuses"))


def incidents_by_campus_chronological(spark: SparkSession, root: str) -> DataFrame:
    return O.incidents_by_campus_chronological(read_table(spark, root, "incidents"), read_table(spark, root, "campuses"))


def offense_frequency(spark: SparkSession, root: str) -> DataFrame:
    return O.offense_frequency(read_table(spark, root, "incident_offenses"), read_table(spark, root, "offense_types"))


def top_campuses(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return O.top_campuses(incidents_by_campus(spark, root), k)


def top_offenses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return O.top_offenses(offense_frequency(spark, root), k)


def recent_incidents(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return O.recent_incidents(incidents_full(spark, root), k)


def recent_incidents_chronological(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return O.recent_incidents_chronological(incidents_full(spark, root), k)


def summary_counts(spark: SparkSession, root: str) -> DataFrame:
    return O.summary_counts(read_table(spark, root, "incidents"), read_table(spark, root, "offense_types"))


def build_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return O.summary_report(
        summary_counts(spark, root),
        top_campuses(spark, root),
        top_offenses(spark, root),
        recent_incidents(spark, root),
    )


def warehouse_summary_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The summary written as one data set and read back."""
    target = out or f"{new_run_dir(spark, 'summary_report')}/report.parquet"
    build_summary_report(spark, root).coalesce(1).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---- DuckDB reference SQL --------------------------------------------------

_LISTS = """lists AS (
  SELECT l.incident_id, string_agg(t.offense_code, ' | ' ORDER BY t.offense_id) AS offenses, count(*) AS count
  FROM incident_offenses l JOIN offense_types t ON t.offense_id = l.offense_id GROUP BY l.incident_id
)"""

_FULL = f"""{_LISTS},
full_view AS (
  SELECT i.id, i.incident_number, c.campus_name AS campus, i.reported_datetime, i.occurred_start, i.occurred_end,
         i.nature_of_incident, i.location, l.offenses
  FROM incidents i JOIN campuses c ON c.campus_id = i.campus_id LEFT JOIN lists l ON l.incident_id = i.id
)"""

_BY_CAMPUS = """by_campus AS (
  SELECT c.campus_name, count(*) AS total_incidents, min(i.reported_datetime) AS earliest_report,
         max(i.reported_datetime) AS latest_report
  FROM incidents i JOIN campuses c ON c.campus_id = i.campus_id GROUP BY c.campus_name
)"""

_FREQ = """freq AS (
  SELECT t.offense_code, count(*) AS frequency
  FROM incident_offenses l JOIN offense_types t ON t.offense_id = l.offense_id GROUP BY t.offense_code
)"""

OFFENSE_LIST_SQL = f"WITH {_LISTS} SELECT incident_id, offenses, count FROM lists"

INCIDENTS_FULL_SQL = f"WITH {_FULL} SELECT * FROM full_view"

INCIDENTS_BY_CAMPUS_SQL = f"WITH {_BY_CAMPUS} SELECT * FROM by_campus"

INCIDENTS_BY_CAMPUS_CHRONOLOGICAL_SQL = f"""WITH t AS (
  SELECT c.campus_name, i.reported_datetime, {report_ts("i.reported_datetime")} AS ts
  FROM incidents i JOIN campuses c ON c.campus_id = i.campus_id
)
SELECT campus_name, count(*) AS total_incidents,
       arg_min(reported_datetime, ts) FILTER (WHERE ts IS NOT NULL) AS earliest_report,
       arg_max(reported_datetime, ts) FILTER (WHERE ts IS NOT NULL) AS latest_report
FROM t GROUP BY campus_name"""

OFFENSE_FREQUENCY_SQL = f"WITH {_FREQ} SELECT * FROM freq"

TOP_CAMPUSES_SQL = f"""WITH {_BY_CAMPUS}
SELECT CAST(row_number() OVER (ORDER BY total_incidents DESC, campus_name) AS INTEGER) AS rank, campus_name, total_incidents,
       CASE WHEN latest_report IS NULL OR latest_report = '' THEN 'N/A' ELSE substr(latest_report, 1, 10) END AS latest
FROM by_campus ORDER BY total_incidents DESC, campus_name LIMIT 15"""

TOP_OFFENSES_SQL = f"""WITH {_FREQ}
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, offense_code) AS INTEGER) AS rank, offense_code, frequency
FROM freq ORDER BY frequency DESC, offense_code LIMIT 10"""

_RECENT_COLUMNS = """CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, id,
       CASE WHEN incident_number IS NULL OR incident_number = '' THEN 'N/A' ELSE incident_number END AS incident_number,
       campus, substr(coalesce(nature_of_incident, ''), 1, 65) AS nature, reported_datetime"""

RECENT_INCIDENTS_SQL = f"""WITH {_FULL}
SELECT {_RECENT_COLUMNS.format(order="reported_datetime DESC NULLS LAST, id")}
FROM full_view ORDER BY reported_datetime DESC NULLS LAST, id LIMIT 5"""

RECENT_INCIDENTS_CHRONOLOGICAL_SQL = f"""WITH {_FULL}, t AS (SELECT *, {report_ts("reported_datetime")} AS ts FROM full_view)
SELECT {_RECENT_COLUMNS.format(order="ts DESC NULLS LAST, id")}
FROM t ORDER BY ts DESC NULLS LAST, id LIMIT 5"""

SUMMARY_COUNTS_SQL = """SELECT (SELECT count(*) FROM incidents) AS total_incidents,
       (SELECT count(*) FROM offense_types) AS offense_types,
       (SELECT count(DISTINCT campus_id) FROM incidents) AS campuses_with_data"""

SUMMARY_REPORT_SQL = f"""WITH {_FULL}, {_BY_CAMPUS}, {_FREQ},
counts AS ({SUMMARY_COUNTS_SQL}),
top_c AS ({TOP_CAMPUSES_SQL.replace("WITH " + _BY_CAMPUS, "")}),
top_o AS ({TOP_OFFENSES_SQL.replace("WITH " + _FREQ, "")}),
recent AS ({RECENT_INCIDENTS_SQL.replace("WITH " + _FULL, "")})
SELECT 'count' AS section, CAST(NULL AS INTEGER) AS rank, 'total_incidents' AS item, total_incidents AS value, CAST(NULL AS VARCHAR) AS detail FROM counts
UNION ALL SELECT 'count', NULL, 'offense_types', offense_types, NULL FROM counts
UNION ALL SELECT 'count', NULL, 'campuses_with_data', campuses_with_data, NULL FROM counts
UNION ALL SELECT 'campus', rank, campus_name, total_incidents, latest FROM top_c WHERE (SELECT total_incidents FROM counts) > 0
UNION ALL SELECT 'offense', rank, offense_code, frequency, NULL FROM top_o WHERE (SELECT total_incidents FROM counts) > 0
UNION ALL SELECT 'recent', rank, incident_number, NULL, concat_ws(' - ', campus, nature, reported_datetime) FROM recent
  WHERE (SELECT total_incidents FROM counts) > 0"""
