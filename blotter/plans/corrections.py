"""Jobs that correct what inserting alone leaves behind, and the release of counts to outsiders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import corrections as C
from blotter.operators.joins import small
from blotter.operators.load import STEP, new_offense_types
from blotter.operators.release import countable_incidents, private_counts
from blotter.plans.sql_fragments import RECORDS_CTE, RESOLVE_CTE, report_ts, strip
from blotter.sources.schemas import SCHEMAS
from blotter.sources.storage import Scratch, materialize, new_run_dir
from blotter.sources.tables import read_table, read_warehouse


def apply_latest_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring stored incidents and their offenses up to date with their latest listing.

    Returns every incident with its offense codes and whether anything changed.
    ``out``, or a fresh folder, receives the new version: ``incidents``,
    ``offense_types`` with the codes it lacked, and ``incident_offenses``.
    Applied again to that version, the job changes nothing.
    """
    folder = out or new_run_dir(spark, "apply_latest_listings")
    scratch = Scratch(spark, "latest_listings")
    wh = read_warehouse(spark, root)
    listed = scratch.keep(C.with_latest_listing(wh.incidents, read_table(spark, root, "log_records")), "listed")
    tokens = C.listed_offenses(listed)
    added = new_offense_types(tokens, wh.offense_types, f"{scratch.folder}/types_ids").drop(STEP)
    types = materialize(wh.offense_types.select(*SCHEMAS["offense_types"].names).unionByName(added), f"{folder}/offense_types.parquet")
    materialize(C.corrected_links(tokens, wh.incident_offenses, types), f"{folder}/incident_offenses.parquet")
    corrected = materialize(C.corrected_incidents(listed, wh.incident_offenses, wh.offense_types), f"{folder}/incidents.parquet")
    scratch.drop("listed")
    return corrected


def recover_incident_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The number of each record exported without one, where other descriptions of its incident agree on it."""
    tables = [read_table(spark, root, name) for name in ("log_records", "campuses", "campus_codes", "incidents")]
    return C.recovered_numbers(*tables)


def standardize_offenses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge offense types that are spellings of one offense, and move their links.

    Returns the surviving types with the types each stands for and its incidents.
    ``out``, or a fresh folder, receives the new ``offense_types`` and
    ``incident_offenses``, and ``merged_codes``: which code went into which.
    """
    folder = out or new_run_dir(spark, "standardize_offenses")
    scratch = Scratch(spark, "standardize_offenses")
    types, stored = read_table(spark, root, "offense_types"), read_table(spark, root, "incident_offenses")
    known = small(types.select("offense_id"))
    links = scratch.keep(stored.join(known, "offense_id", "left_semi").distinct(), "links")
    survivors = scratch.keep(C.offense_survivors(types, links), "survivors")
    gone = survivors.where("offense_id != survivor_id").select("offense_id", "offense_code", "survivor_id", "survivor_code")
    materialize(gone, f"{folder}/merged_codes.parquet")
    kept = survivors.where("offense_id = survivor_id")
    materialize(kept.select(*SCHEMAS["offense_types"].names), f"{folder}/offense_types.parquet")
    unknown = stored.join(known, "offense_id", "left_anti").select("incident_id", "offense_id")
    moved = materialize(C.standardized_links(links, survivors).unionByName(unknown), f"{folder}/incident_offenses.parquet")
    incidents = moved.groupBy("offense_id").agg(F.count(F.lit(1)).alias("incidents"))
    return kept.join(incidents, "offense_id", "left").select("offense_id", "offense_code", "merged", F.coalesce("incidents", F.lit(0)).alias("incidents"))


def publish_private_counts(spark: SparkSession, root: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Publish incident counts in which every group holds at least ``k`` incidents.

    ``out``, or a fresh folder, receives the data set ``counts`` for outsiders and,
    for the office itself, ``withheld``: the number of incidents left out.
    """
    folder = out or new_run_dir(spark, "publish_private_counts")
    rows = countable_incidents(read_table(spark, root, "incidents"), read_table(spark, root, "campuses"))
    published, withheld = private_counts(rows, k, Scratch(spark, "private_counts"))
    materialize(withheld, f"{folder}/withheld.parquet")
    return materialize(published, f"{folder}/counts.parquet")


# ---- DuckDB reference SQL --------------------------------------------------

CORRECTED_INCIDENTS_SQL = f"""WITH {RECORDS_CTE},
latest AS (
  SELECT *, list_sort(list_distinct(list_filter(list_transform(string_split(offenses, chr(10)), lambda p: {strip("p")}), lambda p: length(p) BETWEEN 1 AND 200))) AS codes
  FROM recs WHERE incident_number <> ''
  QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY scraped_at DESC, batch_id DESC, seq DESC) = 1
),
stored AS (
  SELECT l.incident_id AS id, list_sort(list_distinct(list(o.offense_code))) AS codes
  FROM incident_offenses l JOIN offense_types o USING (offense_id) GROUP BY 1
),
corrected AS (
  SELECT i.id, i.incident_number, i.campus_id, coalesce(nullif(n.reported_datetime, ''), i.reported_datetime) AS reported_datetime,
         CASE WHEN n.occurred_datetime <> '' THEN {strip("split_part(n.occurred_datetime, ' to ', 1)")} ELSE i.occurred_start END AS occurred_start,
         CASE WHEN n.occurred_datetime <> '' THEN {strip("split_part(n.occurred_datetime, ' to ', 2)")} ELSE i.occurred_end END AS occurred_end,
         coalesce(nullif(n.nature_of_incident, ''), i.nature_of_incident) AS nature_of_incident,
         coalesce(nullif(n.location, ''), i.location) AS location, i.created_at,
         CASE WHEN len(n.codes) > 0 THEN n.codes ELSE coalesce(s.codes, []) END AS offenses, coalesce(s.codes, []) AS before
  FROM incidents i LEFT JOIN latest n USING (incident_number) LEFT JOIN stored s ON s.id = i.id
)
SELECT c.* EXCLUDE (before), c.offenses <> c.before
       OR (c.reported_datetime, c.occurred_start, c.occurred_end, c.nature_of_incident, c.location)
          IS DISTINCT FROM (i.reported_datetime, i.occurred_start, i.occurred_end, i.nature_of_incident, i.location) AS changed
FROM corrected c JOIN incidents i USING (id)"""

RECOVERED_NUMBERS_SQL = f"""WITH {RECORDS_CTE}, {RESOLVE_CTE.format(campuses="campuses")},
described AS (
  SELECT batch_id, seq, incident_number, campus_id, reported_datetime, location FROM res
  UNION ALL
  SELECT NULL, NULL, coalesce(incident_number, ''), campus_id, reported_datetime, location FROM incidents
),
events AS (
  SELECT d.*, c.campus_name, {report_ts("d.reported_datetime")} AS t, nullif({strip("d.location")}, '') AS place FROM described d JOIN campuses c USING (campus_id)
)
SELECT a.batch_id, a.seq, CASE WHEN count(DISTINCT b.incident_number) = 1 THEN min(b.incident_number) END AS incident_number,
       count(DISTINCT b.incident_number) AS candidates
FROM events a LEFT JOIN events b ON b.campus_name = a.campus_name AND b.t = a.t AND b.place = a.place AND b.incident_number <> ''
WHERE a.batch_id IS NOT NULL AND a.incident_number = '' GROUP BY a.batch_id, a.seq"""

STANDARD_OFFENSES_SQL = """WITH keyed AS (
  SELECT o.*, regexp_replace(lower(strip_accents(offense_code)), '[^\\p{L}\\p{N}]', '', 'g') AS letters,
         (SELECT count(DISTINCT incident_id) FROM incident_offenses l WHERE l.offense_id = o.offense_id) AS linked
  FROM offense_types o
),
grouped AS (
  SELECT *, row_number() OVER w AS place, first_value(offense_id) OVER w AS survivor FROM keyed
  WINDOW w AS (PARTITION BY letters, CASE WHEN letters = '' THEN offense_id END ORDER BY linked DESC, offense_id)
)
SELECT s.offense_id, s.offense_code, count(DISTINCT g.offense_id) AS merged, count(DISTINCT l.incident_id) AS incidents
FROM grouped s JOIN grouped g ON g.survivor = s.offense_id LEFT JOIN incident_offenses l ON l.offense_id = g.offense_id
WHERE s.place = 1 GROUP BY s.offense_id, s.offense_code"""

PRIVATE_COUNTS_SQL = f"""WITH named AS (
  SELECT i.id, coalesce(i.incident_number, '') AS number, c.campus_name, coalesce(reported_datetime, '') AS r, coalesce(occurred_start, '') AS s,
         coalesce(occurred_end, '') AS e, coalesce(nature_of_incident, '') AS n, coalesce(location, '') AS l
  FROM incidents i JOIN campuses c USING (campus_id) WHERE {report_ts("i.reported_datetime")} IS NOT NULL
),
once AS (
  SELECT min(id) AS id, campus_name, r, n, l FROM named GROUP BY number, CASE WHEN number <> '' THEN id END, campus_name, r, s, e, n, l
),
rows AS (
  SELECT id, campus_name, {strip("n")} AS nature, {strip("l")} AS place, CAST(date_trunc('month', {report_ts("r")}) AS DATE) AS month,
         CAST(date_trunc('year', {report_ts("r")}) AS DATE) AS year FROM once
),
one AS (SELECT *, count(*) OVER (PARTITION BY campus_name, nature, place, year) AS n FROM rows),
two AS (SELECT * REPLACE (count(*) OVER (PARTITION BY campus_name, nature, month) AS n) FROM one WHERE n < 5),
three AS (SELECT * REPLACE (count(*) OVER (PARTITION BY campus_name, nature, year) AS n) FROM two WHERE n < 5),
four AS (SELECT * REPLACE (count(*) OVER (PARTITION BY campus_name, year) AS n) FROM three WHERE n < 5)
SELECT DISTINCT 1 AS level, campus_name, nature AS nature_of_incident, place AS location, year AS period, n AS incidents FROM one WHERE n >= 5
UNION ALL SELECT DISTINCT 2, campus_name, nature, NULL, month, n FROM two WHERE n >= 5
UNION ALL SELECT DISTINCT 3, campus_name, nature, NULL, year, n FROM three WHERE n >= 5
UNION ALL SELECT DISTINCT 4, campus_name, NULL, NULL, year, n FROM four WHERE n >= 5"""
