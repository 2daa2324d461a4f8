"""Repairing a warehouse, and exporting it for outside tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import repair as R
from blotter.operators.dataset import analysis_rows
from blotter.plans.sql_fragments import RECORDS_CTE, RESOLVE_CTE, report_ts, strip
from blotter.sources.storage import new_run_dir
from blotter.sources.schemas import SCHEMAS
from blotter.sources.tables import read_table, read_warehouse


def repair_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give orphan incidents their campus back, merge alias campuses and drop stored copies of unnumbered incidents.

    Returns the incidents that remain, with the stored rows each stands for and
    its number of offenses. A fresh folder, or ``out``, receives the repaired
    ``incidents`` and ``incident_offenses``, the incidents left ``without_campus``
    and a one-row ``repair_report``.
    """
    folder = out or new_run_dir(spark, "repair_warehouse")
    wh = read_warehouse(spark, root)
    restored = R.restored_campuses(wh.incidents, wh.campuses, read_table(spark, root, "campus_codes"), read_table(spark, root, "log_records"))

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")

    restored = keep(restored, "restored_campuses")
    mended = R.with_mended_campus(wh.incidents, restored, wh.campuses, read_table(spark, root, "code_aliases"))
    survivors = keep(R.surviving_ids(mended), "unnumbered_survivors")
    links = keep(R.moved_links(wh.incident_offenses, survivors), "incident_offenses")
    counts = links.groupBy(F.col("incident_id").alias("id")).agg(F.count(F.lit(1)).alias("offense_count"))
    remaining = R.without_copies(mended, survivors).join(counts, "id", "left")
    incidents = keep(remaining.select(*SCHEMAS["incidents"].names, "copies", F.coalesce("offense_count", F.lit(0)).alias("offense_count")), "incidents")

    keep(incidents.join(wh.campuses.select("campus_id"), "campus_id", "left_anti").select(*SCHEMAS["incidents"].names), "without_campus")
    removed = incidents.agg(F.sum(F.col("copies") - 1).alias("copies_removed"))
    keep(restored.agg(F.count(F.lit(1)).alias("campuses_restored")).crossJoin(removed), "repair_report")  # one row each
    return incidents


def export_analysis_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one typed, cleaned row per stored incident as Parquet for outside tools, with a report of the rows written."""
    folder = out or new_run_dir(spark, "analysis_dataset")
    rows = analysis_rows(read_warehouse(spark, root), read_table(spark, root, "code_aliases"))
    rows.write.mode("errorifexists").parquet(f"{folder}/incidents.parquet")
    written = spark.read.schema(rows.schema).parquet(f"{folder}/incidents.parquet")
    written.agg(F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").json(f"{folder}/report.json")
    return written


# ---- DuckDB reference SQL --------------------------------------------------

REPAIRED_INCIDENTS_SQL = f"""WITH {RECORDS_CTE}, {RESOLVE_CTE.format(campuses="campuses")},
listed AS (
  SELECT incident_number, campus_id FROM res WHERE campus_id IS NOT NULL AND incident_number <> ''
  QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY batch_id, seq) = 1
),
restored AS (
  SELECT i.* REPLACE (CASE WHEN own.campus_id IS NULL THEN coalesce(code.campus_id, l.campus_id, i.campus_id) ELSE i.campus_id END AS campus_id)
  FROM incidents i LEFT JOIN campuses own ON own.campus_id = i.campus_id
  LEFT JOIN campuses code ON code.campus_code = regexp_extract(i.incident_number, '^[0-9]{{2}}([A-Z]{{2,3}})', 1)
  LEFT JOIN listed l ON l.incident_number = i.incident_number
),
merged AS (
  SELECT r.* REPLACE (coalesce(c.campus_id, r.campus_id) AS campus_id)
  FROM restored r LEFT JOIN campuses a ON a.campus_id = r.campus_id LEFT JOIN code_aliases m ON m.alias_code = a.campus_code
  LEFT JOIN campuses c ON c.campus_code = m.canonical_code
),
grouped AS (
  SELECT *, CASE WHEN coalesce(incident_number, '') <> '' THEN id ELSE min(id) OVER (
    PARTITION BY coalesce(incident_number, '') = '', campus_id, reported_datetime, occurred_start, occurred_end, nature_of_incident, location
  ) END AS kept FROM merged
),
survivors AS (
  SELECT kept, count(DISTINCT g.id) AS copies, count(DISTINCT l.offense_id) AS offense_count
  FROM (SELECT id, CASE WHEN coalesce(incident_number, '') <> '' THEN id ELSE kept END AS kept FROM grouped) g
  LEFT JOIN incident_offenses l ON l.incident_id = g.id GROUP BY kept
)
SELECT m.id, m.incident_number, m.campus_id, m.reported_datetime, m.occurred_start, m.occurred_end, m.nature_of_incident, m.location,
       m.created_at, s.copies, s.offense_count
FROM merged m JOIN survivors s ON s.kept = m.id"""

ANALYSIS_ROWS_SQL = f"""WITH codes AS (
  SELECT l.incident_id AS id, list_sort(list_distinct(list(o.offense_code))) AS offenses
  FROM incident_offenses l JOIN offense_types o USING (offense_id) GROUP BY 1
)
SELECT i.id, nullif({strip("i.incident_number")}, '') AS incident_number, coalesce(a.canonical_code, c.campus_code) AS campus_code, c.campus_name,
       {report_ts("i.reported_datetime")} AT TIME ZONE 'UTC' AS reported_at, {report_ts("i.occurred_start")} AT TIME ZONE 'UTC' AS occurred_from,
       {report_ts("i.occurred_end")} AT TIME ZONE 'UTC' AS occurred_to, nullif({strip("i.nature_of_incident")}, '') AS nature_of_incident,
       nullif({strip("i.location")}, '') AS location, coalesce(d.offenses, []) AS offenses
FROM incidents i LEFT JOIN campuses c USING (campus_id) LEFT JOIN code_aliases a ON a.alias_code = c.campus_code LEFT JOIN codes d ON d.id = i.id"""
