"""Load jobs: resolving, de-duplicating and inserting record batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import load as L
from blotter.operators import records as R
from blotter.operators.resolve import CampusLookup, resolve_campus
from blotter.plans.common import latest_scrape_text
from blotter.plans.sql_fragments import INSERTED_CTE, LOADED_AT_SQL, RECORDS_CTE, RESOLVE_CTE, SEEDED_CTE, strip
from blotter.sources.storage import CommitLog, new_run_dir
from blotter.sources.versions import append_delta, committed_warehouse
from blotter.sources.tables import read_table, read_warehouse


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_records")


def resolve_campus_records(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record's campus id, found by code, else by page label."""
    recs = R.distinct_records(_records(spark, root), ["campus", "campus_code"])
    out = resolve_campus(recs, read_table(spark, root, "campuses"), read_table(spark, root, "campus_codes"))
    return out.select("batch_id", "seq", "campus", "campus_code", F.col("campus_id").cast("long"), "method")


def unresolved_records(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Records whose campus cannot be resolved, grouped by (label, code).

    The rejected records themselves are written to a quarantine table first.
    """
    recs = R.distinct_records(_records(spark, root))
    resolved = resolve_campus(recs, read_table(spark, root, "campuses"), read_table(spark, root, "campus_codes"))
    rejected = resolved.where(F.col("campus_id").isNull()).drop("campus_id", "method")
    target = quarantine or f"{new_run_dir(spark, 'unresolved_records')}/quarantine.parquet"
    rejected.write.mode("errorifexists").parquet(target)
    stored = spark.read.parquet(target)
    return stored.groupBy("campus", "campus_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )


def read_validate_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct records with nulls as '' and a ``valid`` flag.

    Writes the validated records, a quarantine of invalid ones and the number of
    records read per batch under ``out`` (a fresh folder by default).
    """
    folder = out or new_run_dir(spark, "read_validate_records")
    checked = R.validate_records(_records(spark, root))
    checked.write.mode("errorifexists").parquet(f"{folder}/records.parquet")
    stored = spark.read.parquet(f"{folder}/records.parquet")
    stored.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{folder}/quarantine.parquet")
    stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid")).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/batch_counts.parquet")
    return stored


def split_occurred(spark: SparkSession, root: str) -> DataFrame:
    """Occurred start and end of every distinct record."""
    recs = R.distinct_records(_records(spark, root), ["occurred_datetime"])
    return R.split_occurred(recs).select("batch_id", "seq", "occurred_start", "occurred_end")


def explode_offenses(spark: SparkSession, root: str) -> DataFrame:
    """Every kept offense code of every distinct record, with its position."""
    recs = R.distinct_records(_records(spark, root), ["offenses"])
    return R.explode_offenses(recs).select("batch_id", "seq", F.col("pos").cast("int"), "offense_code")


def seed_campuses(spark: SparkSession, root: str) -> DataFrame:
    """The campus table after adding missing codes from the code list."""
    return L.seed_campuses(read_table(spark, root, "campuses"), read_table(spark, root, "campus_codes"))


def first_per_number(spark: SparkSession, root: str) -> DataFrame:
    """First listing per incident number over all batches, plus every unnumbered record."""
    lookup = CampusLookup(read_table(spark, root, "campuses"), read_table(spark, root, "campus_codes"))
    recs = _records(spark, root)
    numbered = L.resolved_records(recs, lookup, None, numbered=True).where(F.col("campus_id").isNotNull())
    unnumbered = L.resolved_records(recs, lookup, None, numbered=False).where(F.col("campus_id").isNotNull())
    return (
        L.first_listing(numbered)
        .unionByName(unnumbered)
        .select("batch_id", "seq", "incident_number", F.col("campus_id").cast("long"))
    )


def new_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Resolved first listings whose number is not stored yet, plus unnumbered records."""
    wh = read_warehouse(spark, root)
    rows = L.records_to_insert(_records(spark, root), wh, read_table(spark, root, "campus_codes"), seed=False)
    return rows.select("batch_id", "seq", "incident_number", F.col("campus_id").cast("long"))


def run_load(
    spark: SparkSession, root: str, loaded_at: str | None = None, out: str | None = None, base: str | None = None
) -> L.LoadResult:
    """Load every record batch under ``root`` on top of a warehouse and commit the rows it adds.

    The warehouse is the one whose base tables lie under ``base``, or under
    ``root``; it starts empty where there are none. The new version is the base
    plus this load's delta under ``<out>/warehouse`` (see
    ``blotter.sources.versions``); nothing already stored is rewritten.
    """
    records = _records(spark, root)
    folder = out or new_run_dir(spark, "load")
    stamp = loaded_at or latest_scrape_text(spark, records)
    log = CommitLog(spark, f"{folder}/warehouse")
    before = committed_warehouse(spark, base or root, log)
    result = L.load_batch(records, before, read_table(spark, root, "campus_codes"), stamp, f"{folder}/work/{uuid.uuid4().hex}")
    append_delta(spark, log, before, result)
    return result


def load_records_batch(spark: SparkSession, root: str, loaded_at: str | None = None) -> DataFrame:
    """Insert-only load of all record batches; returns the inserted incidents."""
    return run_load(spark, root, loaded_at).inserted_incidents


def first_warehouse_load(spark: SparkSession, root: str, loaded_at: str | None = None, out: str | None = None) -> DataFrame:
    """Create a warehouse from the code list and all record batches alone; returns its incidents.

    All four tables and the outcomes per batch land under ``out`` (a fresh
    folder by default). Calling it again with the same ``out`` continues that
    warehouse, as any later load does.
    """
    folder = out or new_run_dir(spark, "first_warehouse_load")
    return run_load(spark, root, loaded_at, folder, base=f"{folder}/base").inserted_incidents


def load_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: records inserted, rejected as unresolved, or skipped as duplicates."""
    wh = read_warehouse(spark, root)
    codes = read_table(spark, root, "campus_codes")
    records = _records(spark, root)
    lookup = CampusLookup(L.seed_campuses(wh.campuses, codes), codes)
    inserting = L.records_to_insert(records, wh, codes, lookup)
    return L.load_outcomes(records, lookup, None, inserting.select("batch_id"))


def upsert_offense_types(spark: SparkSession, root: str) -> DataFrame:
    """The offense type table after appending codes first seen on inserted incidents."""
    return run_load(spark, root).tables.offense_types


def link_offenses(spark: SparkSession, root: str) -> DataFrame:
    """Link rows of newly inserted incidents, one per (incident, offense) pair."""
    return run_load(spark, root).new_links


# ---- DuckDB reference SQL --------------------------------------------------

RESOLVED_CAMPUS_SQL = f"""WITH {RECORDS_CTE}, {RESOLVE_CTE.format(campuses="campuses")}
SELECT batch_id, seq, campus, campus_code, campus_id,
       CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_label IS NOT NULL THEN 'label' ELSE 'none' END AS method
FROM res"""

UNRESOLVED_GROUPS_SQL = f"""WITH {RECORDS_CTE}, {RESOLVE_CTE.format(campuses="campuses")}
SELECT campus, campus_code, count(*) AS records, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM res WHERE campus_id IS NULL GROUP BY campus, campus_code"""

VALIDATED_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT batch_id, seq, campus, incident_number, campus_code, reported_datetime, occurred_datetime,
       nature_of_incident, offenses, location,
       (incident_number <> '' OR reported_datetime <> '' OR nature_of_incident <> '') AS valid
FROM recs"""

SPLIT_OCCURRED_SQL = f"""WITH {RECORDS_CTE}
SELECT batch_id, seq, {strip("split_part(occurred_datetime, ' to ', 1)")} AS occurred_start,
       {strip("split_part(occurred_datetime, ' to ', 2)")} AS occurred_end
FROM recs"""

EXPLODED_OFFENSES_SQL = f"""WITH {RECORDS_CTE},
parts AS (
  SELECT batch_id, seq, CAST(u.pos - 1 AS INTEGER) AS pos, {strip("u.part")} AS offense_code
  FROM recs, unnest(string_split(offenses, chr(10))) WITH ORDINALITY AS u(part, pos)
)
SELECT * FROM parts WHERE length(offense_code) BETWEEN 1 AND 200"""

SEEDED_CAMPUSES_SQL = f"""WITH {SEEDED_CTE} SELECT * FROM seeded"""

FIRST_LISTINGS_SQL = f"""WITH {RECORDS_CTE}, {RESOLVE_CTE.format(campuses="campuses")},
kept AS (SELECT * FROM res WHERE campus_id IS NOT NULL)
SELECT batch_id, seq, incident_number, campus_id FROM kept WHERE incident_number <> ''
QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY batch_id, seq) = 1
UNION ALL
SELECT batch_id, seq, incident_number, campus_id FROM kept WHERE incident_number = ''"""

NEW_INCIDENT_RECORDS_SQL = f"""WITH first AS ({FIRST_LISTINGS_SQL.replace("WITH ", "WITH ", 1)})
SELECT * FROM first
WHERE incident_number = '' OR incident_number NOT IN (SELECT incident_number FROM incidents WHERE incident_number IS NOT NULL)"""

LOADED_INCIDENTS_SQL = f"""WITH {INSERTED_CTE}
SELECT id, nullif(incident_number, '') AS incident_number, campus_id, reported_datetime,
       {strip("split_part(occurred_datetime, ' to ', 1)")} AS occurred_start,
       {strip("split_part(occurred_datetime, ' to ', 2)")} AS occurred_end,
       nature_of_incident, location, {LOADED_AT_SQL} AS created_at
FROM staged"""

# The same load where no warehouse exists yet: its tables are there, but empty.
_NEW_WAREHOUSE_CTE = """campuses AS (SELECT CAST(0 AS BIGINT) AS campus_id, '' AS campus_code, '' AS campus_name WHERE false),
incidents AS (SELECT CAST(0 AS BIGINT) AS id, '' AS incident_number WHERE false),
offense_types AS (SELECT CAST(0 AS BIGINT) AS offense_id, '' AS offense_code, '' AS description WHERE false)"""

FIRST_LOAD_SQL = LOADED_INCIDENTS_SQL.replace("WITH ", f"WITH {_NEW_WAREHOUSE_CTE}, ", 1)

UPSERTED_OFFENSE_TYPES_SQL = f"""WITH {INSERTED_CTE} SELECT * FROM all_types"""

NEW_LINKS_SQL = f"""WITH {INSERTED_CTE}
SELECT DISTINCT t.id AS incident_id, a.offense_id FROM tokens t JOIN all_types a ON a.offense_code = t.code"""

LOAD_OUTCOMES_SQL = f"""WITH {INSERTED_CTE},
totals AS (SELECT batch_id, count(*) AS records, count(*) FILTER (WHERE campus_id IS NULL) AS unresolved FROM res GROUP BY batch_id),
inserted AS (SELECT batch_id, count(*) AS inserted FROM staged GROUP BY batch_id)
SELECT t.batch_id, t.records, coalesce(i.inserted, 0) AS inserted, t.unresolved,
       t.records - t.unresolved - coalesce(i.inserted, 0) AS duplicate,
       t.records - coalesce(i.inserted, 0) AS skipped
FROM totals t LEFT JOIN inserted i USING (batch_id)"""
