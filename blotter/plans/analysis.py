"""Analysis, filter and audit jobs over records and the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import offense_variant_key
from blotter.operators import audits as A
from blotter.operators import filters as FL
from blotter.operators import records as R
from blotter.operators import trends as T
from blotter.operators.resolve import resolve_campus
from blotter.plans.sql_fragments import RECORDS_CTE, RESOLVE_CTE, report_ts, strip
from blotter.plans.common import latest_scrape_date
from blotter.sources.storage import new_run_dir
from blotter.sources.tables import read_table, read_warehouse


def _inc(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incidents")


def _camp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campuses")


# ---- filters -------------------------------------------------------------



def records_in_window(spark: SparkSession, root: str, as_of: dt.date | None = None, days: int = FL.DEFAULT_DAYS) -> DataFrame:
    """Records reported within ``days`` of ``as_of`` (default: date of the latest scrape)."""
    records = read_table(spark, root, "log_records")
    when = as_of or latest_scrape_date(spark, records) or dt.date.today()
    recs = R.distinct_records(records, ["reported_datetime"])
    return FL.last_n_days(recs, when, days).select("batch_id", "seq", "reported_date")


def reported_between(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Stored incidents reported in the inclusive date range (no bound: every incident)."""
    return FL.reported_between(_inc(spark, root).select("id", "reported_datetime"), start, end).select("id", "reported_date")


def select_campus(spark: SparkSession, root: str, text: str | None = None) -> DataFrame:
    """Incidents of the campus a free-text choice names, aliases included (no text: every campus)."""
    return FL.select_campus_incidents(
        _inc(spark, root),
        _camp(spark, root),
        read_table(spark, root, "campus_codes"),
        read_table(spark, root, "campus_catalogue"),
        text,
    )


# ---- trends --------------------------------------------------------------


def locations_dimension(spark: SparkSession, root: str) -> DataFrame:
    return T.locations(_inc(spark, root), f"{new_run_dir(spark, 'locations')}/ids")


def incident_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.incident_trend(_inc(spark, root), _camp(spark, root))


def offense_trend(spark: SparkSession, root: str) -> DataFrame:
    wh = read_warehouse(spark, root)
    return T.offense_trend(wh.incidents, wh.campuses, wh.incident_offenses, wh.offense_types)


def location_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.location_trend(_inc(spark, root), _camp(spark, root))


def campus_comparison(spark: SparkSession, root: str) -> DataFrame:
    wh = read_warehouse(spark, root)
    return T.campus_comparison(wh.incidents, wh.campuses, wh.incident_offenses, wh.offense_types)


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return T.hour_of_day_profile(_inc(spark, root), _camp(spark, root))


def report_lag_by_campus(spark: SparkSession, root: str) -> DataFrame:
    return T.report_lag_by_campus(_inc(spark, root), _camp(spark, root))


def yearly_change_by_campus(spark: SparkSession, root: str) -> DataFrame:
    return T.yearly_change_by_campus(_inc(spark, root), _camp(spark, root))


def offense_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return T.offense_cooccurrence(read_table(spark, root, "incident_offenses"), read_table(spark, root, "offense_types"))


# ---- audits --------------------------------------------------------------


def conflicting_listings(spark: SparkSession, root: str) -> DataFrame:
    return A.conflicting_listings(R.distinct_records(read_table(spark, root, "log_records")))


def incident_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per incident number, what its later listings changed against the stored first listing."""
    fields = ["incident_number", *A._REVISED_FIELDS, "offenses"]
    return A.incident_revisions(R.distinct_records(read_table(spark, root, "log_records"), fields))


def listing_delay_by_campus(spark: SparkSession, root: str) -> DataFrame:
    """Hours from report time to first export per campus name, to size how often to crawl."""
    recs = R.distinct_records(
        read_table(spark, root, "log_records").where(F.col("incident_number") != ""),
        ["campus", "campus_code", "incident_number", "reported_datetime", "scraped_at"],
    )
    resolved = resolve_campus(recs, _camp(spark, root), read_table(spark, root, "campus_codes"))
    return A.listing_delay_by_campus(resolved.where(F.col("campus_id").isNotNull()), _camp(spark, root))


def offense_code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Offense codes equal up to case, accents and punctuation, to propose one canonical list."""
    return A.offense_code_variants(
        read_table(spark, root, "offense_types"), read_table(spark, root, "incident_offenses"), offense_variant_key
    )


def repeated_unnumbered_incidents(spark: SparkSession, root: str) -> DataFrame:
    return A.repeated_unnumbered_incidents(_inc(spark, root))


def warehouse_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    wh = read_warehouse(spark, root)
    return A.warehouse_integrity(wh.campuses, wh.incidents, wh.offense_types, wh.incident_offenses)


def late_listings_by_batch(spark: SparkSession, root: str) -> DataFrame:
    recs = R.distinct_records(read_table(spark, root, "log_records"), ["reported_datetime", "scraped_at"])
    return A.late_listings_by_batch(recs)


def alias_code_usage(spark: SparkSession, root: str) -> DataFrame:
    recs = R.distinct_records(read_table(spark, root, "log_records"), ["campus_code"])
    return A.alias_code_usage(read_table(spark, root, "code_aliases"), recs, _camp(spark, root), _inc(spark, root))


def incident_number_anomalies(spark: SparkSession, root: str) -> DataFrame:
    recs = R.distinct_records(read_table(spark, root, "log_records"), ["incident_number"])
    return A.incident_number_anomalies(recs, read_table(spark, root, "campus_codes"), read_table(spark, root, "code_aliases"))


def resolved_distinct_records(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    """Distinct records with a campus id (unresolved ones dropped)."""
    wanted = sorted(set(fields) | {"campus", "campus_code"})
    recs = R.distinct_records(read_table(spark, root, "log_records"), wanted)
    out = resolve_campus(recs, _camp(spark, root), read_table(spark, root, "campus_codes"))
    return out.where(F.col("campus_id").isNotNull())


# ---- approximate ---------------------------------------------------------


def approx_distinct_numbers_by_campus(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators.approx import approx_distinct_numbers

    recs = resolved_distinct_records(spark, root, ["incident_number"])
    return approx_distinct_numbers(recs).select("campus_id", "listings", "numbers_estimate")


def approx_report_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from blotter.operators.approx import approx_lag_quantiles

    return approx_lag_quantiles(T.report_lags(_inc(spark, root), _camp(spark, root)))


# ---- DuckDB reference SQL --------------------------------------------------

_TIMED = f"""timed AS (
  SELECT i.*, c.campus_name, {report_ts("i.reported_datetime")} AS ts
  FROM incidents i JOIN campuses c ON c.campus_id = i.campus_id
),
t AS (SELECT * FROM timed WHERE ts IS NOT NULL)"""

def reported_between_sql(start: dt.date | None = None, end: dt.date | None = None) -> str:
    """Reference SQL of ``reported_between`` for the given bounds."""
    bounds = ["true"]
    if start is not None:
        bounds.append(f"reported_date >= DATE '{start}'")
    if end is not None:
        bounds.append(f"reported_date <= DATE '{end}'")
    return (
        f"WITH d AS (SELECT id, CAST({report_ts('reported_datetime')} AS DATE) AS reported_date FROM incidents) "
        f"SELECT id, reported_date FROM d WHERE {' AND '.join(bounds)}"
    )


def selected_campus_sql(text: str | None = None) -> str:
    """Reference SQL of ``select_campus`` for the given text."""
    if text:
        chosen = (
            "SELECT campus_name FROM campus_catalogue "
            f"WHERE contains(lower(campus_name), lower('{text.replace(chr(39), chr(39) * 2)}')) ORDER BY ordinal LIMIT 1"
        )
    else:
        chosen = "SELECT campus_name FROM campus_catalogue"
    return f"""WITH chosen AS ({chosen}),
ids AS (
  SELECT DISTINCT c.campus_id, k.campus_name FROM campus_codes k JOIN chosen USING (campus_name)
  JOIN campuses c ON c.campus_code = k.campus_code
)
SELECT i.id, ids.campus_name FROM incidents i JOIN ids ON ids.campus_id = i.campus_id"""


REPORTED_BETWEEN_SQL = reported_between_sql()

SELECTED_CAMPUS_INCIDENTS_SQL = selected_campus_sql()

LOCATIONS_SQL = f"""WITH p AS (
  SELECT campus_id, {strip("location")} AS location, min(id) AS first_incident_id, count(*) AS incidents
  FROM incidents WHERE campus_id IS NOT NULL AND location IS NOT NULL AND {strip("location")} <> ''
  GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY first_incident_id) AS location_id, campus_id, location, first_incident_id, incidents FROM p"""

INCIDENT_TREND_SQL = f"""WITH {_TIMED}
SELECT campus_name, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS incidents FROM t GROUP BY 1, 2"""

OFFENSE_TREND_SQL = f"""WITH {_TIMED}
SELECT t.campus_name, o.offense_code, CAST(date_trunc('month', t.ts) AS DATE) AS month, count(DISTINCT t.id) AS incidents
FROM t JOIN incident_offenses l ON l.incident_id = t.id JOIN offense_types o ON o.offense_id = l.offense_id
GROUP BY 1, 2, 3"""

LOCATION_TREND_SQL = f"""WITH {_TIMED},
c AS (
  SELECT campus_name, {strip("location")} AS location, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS incidents
  FROM t WHERE location IS NOT NULL AND {strip("location")} <> '' GROUP BY 1, 2, 3
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY campus_name, month ORDER BY incidents DESC) AS INTEGER) AS location_rank FROM c"""

CAMPUS_COMPARISON_SQL = """WITH links AS (
  SELECT c.campus_name, o.offense_code
  FROM incident_offenses l JOIN offense_types o ON o.offense_id = l.offense_id
  JOIN incidents i ON i.id = l.incident_id JOIN campuses c ON c.campus_id = i.campus_id
),
p AS (SELECT campus_name, offense_code, count(*) AS links FROM links GROUP BY 1, 2),
s AS (
  SELECT *, links / sum(links) OVER (PARTITION BY campus_name) AS campus_share,
         sum(links) OVER (PARTITION BY offense_code) / sum(links) OVER () AS overall_share
  FROM p
)
SELECT campus_name, offense_code, links, campus_share, overall_share, campus_share / overall_share AS ratio FROM s"""

HOUR_OF_DAY_SQL = f"""WITH {_TIMED},
h AS (SELECT campus_name, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS incidents FROM t GROUP BY 1, 2)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY campus_name) AS share FROM h"""

_LAGS = f"""{_TIMED},
lags AS (
  SELECT campus_name, date_diff('minute', {report_ts("occurred_start")}, ts) / 60.0 AS lag_hours
  FROM t WHERE {report_ts("occurred_start")} IS NOT NULL
)"""

REPORT_LAG_SQL = f"""WITH {_LAGS}
SELECT campus_name, count(*) AS incidents, avg(lag_hours) AS mean_lag_hours, max(lag_hours) AS max_lag_hours,
       count(*) FILTER (WHERE lag_hours > 720) AS over_30_days
FROM lags GROUP BY campus_name"""

YEARLY_CHANGE_SQL = f"""WITH {_TIMED},
y AS (SELECT campus_name, CAST(year(ts) AS INTEGER) AS year, count(*) AS incidents FROM t GROUP BY 1, 2)
SELECT a.campus_name, a.year, a.incidents, coalesce(b.incidents, 0) AS previous,
       CASE WHEN coalesce(b.incidents, 0) = 0 THEN NULL ELSE (a.incidents - b.incidents) / b.incidents END AS change
FROM y a LEFT JOIN y b ON b.campus_name = a.campus_name AND b.year = a.year - 1"""

OFFENSE_PAIRS_SQL = """WITH c AS (
  SELECT DISTINCT l.incident_id, o.offense_code FROM incident_offenses l JOIN offense_types o ON o.offense_id = l.offense_id
)
SELECT a.offense_code AS code_a, b.offense_code AS code_b, count(*) AS incidents
FROM c a JOIN c b ON a.incident_id = b.incident_id AND a.offense_code < b.offense_code GROUP BY 1, 2"""

CONFLICTING_LISTINGS_SQL = f"""WITH {RECORDS_CTE}
SELECT incident_number, count(*) AS listings,
       count(DISTINCT (campus, campus_code, reported_datetime, occurred_datetime, nature_of_incident, offenses, location)) AS versions,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM recs WHERE incident_number <> '' GROUP BY incident_number
HAVING count(DISTINCT (campus, campus_code, reported_datetime, occurred_datetime, nature_of_incident, offenses, location)) > 1"""

REPEATED_UNNUMBERED_SQL = """SELECT min(id) AS first_id, count(*) AS copies, max(id) AS last_id
FROM incidents WHERE incident_number IS NULL
GROUP BY campus_id, reported_datetime, occurred_start, occurred_end, nature_of_incident, location
HAVING count(*) > 1"""

INTEGRITY_VIOLATIONS_SQL = """SELECT 'dup_incident_id' AS rule, coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM incidents GROUP BY id HAVING count(*) > 1)), 0) AS violations
UNION ALL SELECT 'dup_incident_number', coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM incidents WHERE incident_number IS NOT NULL GROUP BY incident_number HAVING count(*) > 1)), 0)
UNION ALL SELECT 'null_campus_id', (SELECT count(*) FROM incidents WHERE campus_id IS NULL)
UNION ALL SELECT 'dangling_campus_id', (SELECT count(*) FROM incidents WHERE campus_id IS NOT NULL AND campus_id NOT IN (SELECT campus_id FROM campuses WHERE campus_id IS NOT NULL))
UNION ALL SELECT 'dup_campus_code', coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM campuses GROUP BY campus_code HAVING count(*) > 1)), 0)
UNION ALL SELECT 'dup_offense_code', coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM offense_types GROUP BY offense_code HAVING count(*) > 1)), 0)
UNION ALL SELECT 'dup_link', coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM incident_offenses GROUP BY incident_id, offense_id HAVING count(*) > 1)), 0)
UNION ALL SELECT 'link_missing_incident', (SELECT count(*) FROM incident_offenses WHERE incident_id NOT IN (SELECT id FROM incidents WHERE id IS NOT NULL))
UNION ALL SELECT 'link_missing_offense', (SELECT count(*) FROM incident_offenses WHERE offense_id NOT IN (SELECT offense_id FROM offense_types WHERE offense_id IS NOT NULL))"""

LATE_LISTINGS_SQL = f"""WITH {RECORDS_CTE},
r AS (SELECT batch_id, scraped_at, timezone('UTC', {report_ts("reported_datetime")}) AS ts FROM recs),
b AS (SELECT batch_id, min(scraped_at) AS batch_start FROM r GROUP BY batch_id)
SELECT r.batch_id, b.batch_start, count(*) AS records, count(*) FILTER (WHERE ts IS NULL) AS no_report_time,
       count(*) FILTER (WHERE ts < b.batch_start - INTERVAL 720 HOURS) AS late, min(ts) AS oldest_report
FROM r JOIN b USING (batch_id) GROUP BY r.batch_id, b.batch_start"""

ALIAS_CODE_USAGE_SQL = f"""WITH {RECORDS_CTE}
SELECT a.alias_code, a.canonical_code,
       (SELECT count(*) FROM recs r WHERE r.campus_code = a.alias_code) AS records,
       coalesce((SELECT count(*) FROM incidents i JOIN campuses c ON c.campus_id = i.campus_id WHERE c.campus_code = a.alias_code), 0) AS incidents
FROM code_aliases a"""

NUMBER_ANOMALIES_SQL = f"""WITH {RECORDS_CTE},
c AS (SELECT incident_number, coalesce(regexp_extract(incident_number, '^\\p{{Nd}}{{2}}([A-Z]{{2,3}})', 1), '') AS code FROM recs),
k AS (
  SELECT incident_number,
         CASE WHEN incident_number = '' THEN 'empty'
              WHEN code = '' THEN 'no_code'
              WHEN code NOT IN (SELECT campus_code FROM campus_codes) THEN 'unknown_code'
              WHEN code IN (SELECT alias_code FROM code_aliases) THEN 'alias_code'
              ELSE 'ok' END AS class
  FROM c
)
SELECT class, count(*) AS records, count(DISTINCT incident_number) AS distinct_numbers, min(incident_number) AS example
FROM k GROUP BY class"""

RECORDS_IN_WINDOW_SQL = f"""WITH {RECORDS_CTE},
as_of_day AS (SELECT CAST(max(scraped_at) AT TIME ZONE 'UTC' AS DATE) AS d FROM log_records),
r AS (SELECT batch_id, seq, CAST({report_ts("reported_datetime")} AS DATE) AS reported_date FROM recs)
SELECT batch_id, seq, reported_date FROM r, as_of_day
WHERE reported_date BETWEEN as_of_day.d - INTERVAL {FL.DEFAULT_DAYS} DAYS AND as_of_day.d"""

INCIDENT_REVISIONS_SQL = f"""WITH {RECORDS_CTE},
lst AS (
  SELECT batch_id, seq, incident_number, reported_datetime, occurred_datetime, nature_of_incident, location,
         list_sort(list_distinct(list_filter(list_transform(string_split(offenses, chr(10)), lambda x: {strip("x")}),
                                             lambda x: length(x) BETWEEN 1 AND 200))) AS codes
  FROM recs WHERE incident_number <> ''
),
firsts AS (SELECT * FROM lst QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY batch_id, seq) = 1),
cmp AS (
  SELECT l.incident_number, l.batch_id, f.batch_id AS first_batch,
         (l.reported_datetime <> f.reported_datetime OR l.occurred_datetime <> f.occurred_datetime
          OR l.nature_of_incident <> f.nature_of_incident OR l.location <> f.location OR l.codes <> f.codes) AS differs,
         l.nature_of_incident <> f.nature_of_incident AS nat,
         l.location <> f.location AS loc,
         (l.reported_datetime <> f.reported_datetime OR l.occurred_datetime <> f.occurred_datetime) AS tim,
         list_filter(l.codes, lambda x: NOT list_contains(f.codes, x)) AS added,
         list_filter(f.codes, lambda x: NOT list_contains(l.codes, x)) AS dropped
  FROM lst l JOIN firsts f USING (incident_number)
)
SELECT incident_number, count(*) AS listings, count(*) FILTER (WHERE differs) AS revised,
       bool_or(nat) AS nature_changed, bool_or(loc) AS location_changed, bool_or(tim) AS times_changed,
       list_sort(list_distinct(flatten(list(added)))) AS offenses_added,
       list_sort(list_distinct(flatten(list(dropped)))) AS offenses_dropped,
       min(first_batch) AS first_batch, max(batch_id) AS last_batch
FROM cmp GROUP BY incident_number HAVING count(*) FILTER (WHERE differs) > 0"""

LISTING_DELAY_SQL = f"""WITH {RECORDS_CTE}, {RESOLVE_CTE.format(campuses="campuses")},
kept AS (SELECT * FROM res WHERE campus_id IS NOT NULL AND incident_number <> ''),
per AS (
  SELECT incident_number, arg_min(campus_id, (batch_id, seq)) AS campus_id,
         arg_min(reported_datetime, (batch_id, seq)) AS reported, min(scraped_at) AS first_seen
  FROM kept GROUP BY incident_number
),
d AS (
  SELECT c.campus_name, (epoch_us(p.first_seen) - epoch_us({report_ts("p.reported")})) / 3600000000.0 AS h
  FROM per p JOIN campuses c ON c.campus_id = p.campus_id
  WHERE {report_ts("p.reported")} IS NOT NULL
)
SELECT campus_name, count(*) AS incidents, avg(h) AS mean_delay_hours, max(h) AS max_delay_hours,
       count(*) FILTER (WHERE h > 168) AS over_7_days
FROM d GROUP BY campus_name"""

OFFENSE_CODE_VARIANTS_SQL = """WITH k AS (
  SELECT offense_id, offense_code,
         trim(regexp_replace(lower(strip_accents(offense_code)), '[^\\p{L}\\p{N}]+', ' ', 'g')) AS variant_key
  FROM offense_types
),
g AS (SELECT variant_key, list_sort(list(offense_code)) AS codes FROM k GROUP BY variant_key HAVING count(*) >= 2),
n AS (
  SELECT k.variant_key, k.offense_code, count(l.incident_id) AS n
  FROM k JOIN g USING (variant_key) LEFT JOIN incident_offenses l ON l.offense_id = k.offense_id
  GROUP BY 1, 2
),
i AS (
  SELECT k.variant_key, count(DISTINCT l.incident_id) AS incidents
  FROM k JOIN incident_offenses l ON l.offense_id = k.offense_id GROUP BY 1
)
SELECT g.variant_key, g.codes, CAST(len(g.codes) AS BIGINT) AS variants, coalesce(i.incidents, 0) AS incidents,
       (SELECT offense_code FROM n WHERE n.variant_key = g.variant_key ORDER BY n DESC, offense_code LIMIT 1) AS most_used
FROM g LEFT JOIN i USING (variant_key)"""
