"""Cleanup and export jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import blank
from blotter.operators import cleanup as C
from blotter.operators import records as R
from blotter.plans.sql_fragments import RECORDS_CTE
from blotter.sources import sinks
from blotter.sources.schemas import SCHEMAS, WAREHOUSE_TABLES
from blotter.sources.storage import new_run_dir, read_tables_if_present
from blotter.sources.tables import read_table, read_warehouse


def repoint_incidents(spark: SparkSession, root: str) -> DataFrame:
    return C.repoint_incidents(
        read_table(spark, root, "incidents"), read_table(spark, root, "campuses"), read_table(spark, root, "code_aliases")
    )


def drop_alias_campuses(spark: SparkSession, root: str) -> DataFrame:
    return C.drop_alias_campuses(read_table(spark, root, "campuses"), read_table(spark, root, "code_aliases"))


def orphan_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Orphan counts before and after cleanup."""
    incidents = read_table(spark, root, "incidents")
    campuses = read_table(spark, root, "campuses")
    aliases = read_table(spark, root, "code_aliases")
    before = C.orphan_counts(incidents, campuses, "before")
    after = C.orphan_counts(
        C.cleaned_incidents(incidents, campuses, aliases), C.drop_alias_campuses(campuses, aliases), "after"
    )
    return before.unionByName(after)


def cleanup_audit(spark: SparkSession, root: str) -> DataFrame:
    return C.cleanup_audit(
        read_table(spark, root, "incidents"), read_table(spark, root, "campuses"), read_table(spark, root, "code_aliases")
    )


def campus_list(spark: SparkSession, root: str) -> DataFrame:
    return C.campus_list(drop_alias_campuses(spark, root))


def cleaned_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records (all fields, '' for null) with alias codes fixed."""
    recs = R.distinct_records(read_table(spark, root, "log_records"))
    return C.clean_record_codes(recs, read_table(spark, root, "code_aliases"), read_table(spark, root, "campus_codes"))


def clean_record_codes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fix alias codes in the records and write every record back out as JSON, all other fields untouched."""
    target = out or f"{new_run_dir(spark, 'clean_record_codes')}/records.json"
    records = read_table(spark, root, "log_records").dropDuplicates(R.KEY)
    fixed = C.clean_record_codes(records, read_table(spark, root, "code_aliases"), read_table(spark, root, "campus_codes"))
    sinks.write_records_json(fixed.select(*SCHEMAS["log_records"].names, "fixed"), target)
    written = spark.read.schema(fixed.select(*R.KEY, "campus", "campus_code", "fixed").schema).json(target)
    return written.withColumn("campus_code", blank("campus_code"))


def code_fix_audit(spark: SparkSession, root: str) -> DataFrame:
    return C.code_fix_audit(cleaned_records(spark, root))


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = WAREHOUSE_TABLES + ["log_records"]
    return read_tables_if_present(spark, root.rstrip("/"), names)


def export_tables_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each warehouse table written as CSV with a header; rows written per table."""
    folder = out or new_run_dir(spark, "export_csv")
    tables = read_warehouse(spark, root).as_dict()
    return sinks.export_csv(spark, tables, folder)


def export_raw_snapshot_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Snapshot tables and records (never overwritten), then export raw CSVs of tables present.

    Each run writes its CSVs to a folder of its own below ``<out>/csv``.
    """
    folder = out or new_run_dir(spark, "raw_snapshot")
    sinks.snapshot(spark, _raw_tables(spark, root), f"{folder}/snapshot")
    snap = sinks.read_snapshot(spark, f"{folder}/snapshot", WAREHOUSE_TABLES)
    if not snap:
        return spark.createDataFrame([], "table_name string, rows bigint")
    return sinks.export_csv(spark, snap, f"{folder}/csv/{uuid.uuid4().hex}", suffix="_raw")


def cleaned_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    wh = read_warehouse(spark, root)
    aliases = read_table(spark, root, "code_aliases")
    return {
        "campuses": C.drop_alias_campuses(wh.campuses, aliases),
        "incidents": C.cleaned_incidents(wh.incidents, wh.campuses, aliases),
        "offense_types": wh.offense_types,
        "incident_offenses": wh.incident_offenses,
    }


def publish_clean_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the cleaned tables as one new version; report rows read back from it."""
    folder = out or new_run_dir(spark, "publish")
    sinks.publish(spark, cleaned_tables(spark, root), folder)
    return sinks.row_counts({n: sinks.read_published(spark, folder, n) for n in WAREHOUSE_TABLES})


def run_cleanup(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """The whole cleanup: snapshot, raw CSVs, clean, audit, export, publish.

    Returns the audit frames by name. ``out`` receives snapshot/, which later
    runs leave alone, cleaned/ and published/ (versioned), and a folder for each
    run below runs/ with raw_csv/, csv/ and reports/.
    """
    run = f"{out}/runs/{uuid.uuid4().hex}"
    aliases = read_table(spark, root, "code_aliases")
    before = read_warehouse(spark, root)
    sinks.snapshot(spark, _raw_tables(spark, root), f"{out}/snapshot")
    snap = sinks.read_snapshot(spark, f"{out}/snapshot", WAREHOUSE_TABLES)
    raw_counts = sinks.export_csv(spark, snap, f"{run}/raw_csv", suffix="_raw") if snap else None
    cleaned_path = sinks.publish(spark, cleaned_tables(spark, root), f"{out}/cleaned", note="cleanup")
    cleaned = {n: spark.read.parquet(f"{cleaned_path}/{n}.parquet") for n in WAREHOUSE_TABLES}
    audit = C.cleanup_audit(before.incidents, before.campuses, aliases)
    orphans = C.orphan_counts(before.incidents, before.campuses, "before").unionByName(
        C.orphan_counts(cleaned["incidents"], cleaned["campuses"], "after")
    )
    listing = C.campus_list(cleaned["campuses"])
    csv_counts = sinks.export_csv(spark, cleaned, f"{run}/csv")
    sinks.publish(spark, cleaned, f"{out}/published")
    reports = {"cleanup_audit": audit, "orphan_incidents": orphans, "campus_list": listing, "export_counts": csv_counts}
    if raw_counts is not None:
        reports["raw_export_counts"] = raw_counts
    for name, df in reports.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{run}/reports/{name}.parquet")
    return {**reports, "incidents": cleaned["incidents"], "campuses": cleaned["campuses"]}


def clean_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole cleanup and return the cleaned incidents table."""
    folder = out or new_run_dir(spark, "clean_warehouse")
    return run_cleanup(spark, root, folder)["incidents"]


# ---- DuckDB reference SQL --------------------------------------------------

_ALIAS_IDS = """alias_ids AS (
  SELECT a.campus_id AS alias_id, c.campus_id AS canonical_id
  FROM campuses a JOIN code_aliases m ON m.alias_code = a.campus_code JOIN campuses c ON c.campus_code = m.canonical_code
)"""

_CANONICAL = "canonical AS (SELECT * FROM campuses WHERE campus_code NOT IN (SELECT alias_code FROM code_aliases))"

REPOINTED_INCIDENTS_SQL = f"""WITH {_ALIAS_IDS}
SELECT i.id, i.campus_id AS old_campus_id, coalesce(a.canonical_id, i.campus_id) AS campus_id
FROM incidents i LEFT JOIN alias_ids a ON a.alias_id = i.campus_id"""

CANONICAL_CAMPUSES_SQL = f"WITH {_CANONICAL} SELECT campus_id, campus_code, campus_name FROM canonical"

CLEANED_INCIDENTS_SQL = f"""WITH {_ALIAS_IDS}
SELECT i.id, i.incident_number, coalesce(a.canonical_id, i.campus_id) AS campus_id, i.reported_datetime,
       i.occurred_start, i.occurred_end, i.nature_of_incident, i.location, i.created_at
FROM incidents i LEFT JOIN alias_ids a ON a.alias_id = i.campus_id"""

ORPHAN_COUNTS_SQL = f"""WITH {_ALIAS_IDS}, {_CANONICAL},
after AS (SELECT coalesce(a.canonical_id, i.campus_id) AS campus_id FROM incidents i LEFT JOIN alias_ids a ON a.alias_id = i.campus_id)
SELECT 'before' AS stage, count(*) AS orphans, count(*) FILTER (WHERE campus_id IS NULL) AS null_campus
FROM incidents WHERE campus_id IS NULL OR campus_id NOT IN (SELECT campus_id FROM campuses)
UNION ALL
SELECT 'after', count(*), count(*) FILTER (WHERE campus_id IS NULL)
FROM after WHERE campus_id IS NULL OR campus_id NOT IN (SELECT campus_id FROM canonical)"""

CLEANUP_AUDIT_SQL = f"""WITH {_ALIAS_IDS}, {_CANONICAL}
SELECT (SELECT count(*) FROM campuses) AS campuses_before, (SELECT count(*) FROM canonical) AS campuses_after,
       (SELECT count(*) FROM incidents) AS incidents_before, (SELECT count(*) FROM incidents) AS incidents_after,
       (SELECT count(*) FROM incidents i JOIN alias_ids a ON a.alias_id = i.campus_id
        WHERE a.canonical_id IS DISTINCT FROM i.campus_id) AS repointed"""

CAMPUS_LIST_SQL = f"""WITH {_CANONICAL}
SELECT CAST(row_number() OVER (ORDER BY campus_code) AS INTEGER) AS position, campus_code, campus_name FROM canonical"""

CODE_FIX_AUDIT_SQL = f"""WITH {RECORDS_CTE},
fixed AS (
  SELECT r.batch_id, r.seq, CASE WHEN m.alias_code IS NOT NULL THEN m.canonical_code ELSE r.campus_code END AS campus_code,
         m.alias_code IS NOT NULL AS fixed
  FROM recs r LEFT JOIN code_aliases m ON m.alias_code = r.campus_code
)
SELECT count(*) AS records, count(*) FILTER (WHERE fixed) AS fixes,
       (SELECT string_agg(campus_code, ',' ORDER BY campus_code) FROM (SELECT DISTINCT campus_code FROM fixed)) AS codes_after
FROM fixed"""
