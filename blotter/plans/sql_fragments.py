"""Shared pieces of the DuckDB reference SQL that accompanies the jobs.

The reference SQL states each job's result independently of Spark, over the
same tables registered as views under their names; tests compare the two.
"""

from __future__ import annotations

from blotter.functions.text import UNICODE_WHITESPACE
from blotter.sources.schemas import RECORD_FIELDS

# The Unicode whitespace set as a DuckDB string expression.
WS = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def report_ts(expr: str) -> str:
    """Report time of a text column, NULL unless it reads MM/DD/YYYY hh:mm AM|PM."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]') "
        f"THEN try_strptime(upper({expr}), '%m/%d/%Y %I:%M %p') END)"
    )


# One row per (batch_id, seq), null text as ''.
RECORDS_CTE = (
    "recs AS (SELECT DISTINCT ON (batch_id, seq) batch_id, seq, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in RECORD_FIELDS)
    + ", scraped_at FROM log_records)"
)

# Campus resolution of ``recs`` against ``{campuses}``: by code, else by label.
RESOLVE_CTE = """label AS (SELECT campus_name, arg_max(campus_code, ordinal) AS code FROM campus_codes GROUP BY campus_name),
res AS (
  SELECT r.*, c1.campus_id AS by_code, c2.campus_id AS by_label, coalesce(c1.campus_id, c2.campus_id) AS campus_id
  FROM recs r
  LEFT JOIN {campuses} c1 ON c1.campus_code = r.campus_code
  LEFT JOIN label l ON l.campus_name = r.campus
  LEFT JOIN {campuses} c2 ON c2.campus_code = l.code
)"""

SEEDED_CTE = """seeded AS (
  SELECT campus_id, campus_code, campus_name FROM campuses
  UNION ALL
  SELECT (SELECT coalesce(max(campus_id), 0) FROM campuses) + row_number() OVER (ORDER BY ordinal), campus_code, campus_name
  FROM campus_codes WHERE campus_code NOT IN (SELECT campus_code FROM campuses)
)"""

# Inserted records of a load over all batches: new first listings plus unnumbered ones.
INSERTED_CTE = f"""{RECORDS_CTE},
{SEEDED_CTE},
{RESOLVE_CTE.format(campuses="seeded")},
kept AS (SELECT * FROM res WHERE campus_id IS NOT NULL),
firsts AS (
  SELECT * FROM kept WHERE incident_number <> ''
  QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY batch_id, seq) = 1
),
ins AS (
  SELECT * FROM firsts
  WHERE incident_number NOT IN (SELECT incident_number FROM incidents WHERE incident_number IS NOT NULL)
  UNION ALL
  SELECT * FROM kept WHERE incident_number = ''
),
staged AS (
  SELECT (SELECT coalesce(max(id), 0) FROM incidents) + row_number() OVER (ORDER BY batch_id, seq) AS id, *
  FROM ins
),
parts AS (
  SELECT s.id, s.batch_id, s.seq, u.pos - 1 AS pos, {strip("u.part")} AS code
  FROM staged s, unnest(string_split(s.offenses, chr(10))) WITH ORDINALITY AS u(part, pos)
),
tokens AS (SELECT * FROM parts WHERE length(code) BETWEEN 1 AND 200),
new_types AS (
  SELECT (SELECT coalesce(max(offense_id), 0) FROM offense_types)
         + row_number() OVER (ORDER BY b, s, p) AS offense_id, code AS offense_code, CAST(NULL AS VARCHAR) AS description
  FROM (
    SELECT code, arg_min(batch_id, (batch_id, seq, pos)) AS b, arg_min(seq, (batch_id, seq, pos)) AS s,
           arg_min(pos, (batch_id, seq, pos)) AS p
    FROM tokens GROUP BY code
  ) f
  WHERE code NOT IN (SELECT offense_code FROM offense_types)
),
all_types AS (SELECT offense_id, offense_code, description FROM offense_types UNION ALL SELECT * FROM new_types)"""

LOADED_AT_SQL = "(SELECT strftime(max(scraped_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM log_records)"
