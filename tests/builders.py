"""Small invented tables for rule tests, written as ``<root>/<name>.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from blotter.sources.schemas import SCHEMAS

# An invented campus profile: three campuses, two of them also listed under an alias code.
CATALOGUE = [(1, "Marlow Ctr", "Marlow Central"), (2, "Ashford", "Ashford"), (3, "Dunhallow", "Dunhallow")]
CODES = [
    (1, "MC", "Marlow Central"),
    (2, "AS", "Ashford"),
    (3, "DH", "Dunhallow"),
    (4, "MCTR", "Marlow Central"),
    (5, "ASH", "Ashford"),
]
ALIASES = [("MCTR", "MC"), ("ASH", "AS")]
CAMPUSES = [(ordinal, code, name) for ordinal, code, name in CODES]

SCRAPED = dt.datetime(2025, 1, 6, 12, 0, 0)


def record(seq, campus, code, number, reported, occurred, offenses, batch_id=1):
    return (batch_id, seq, campus, number, code, reported, occurred, "Report", offenses, "Lot 1", SCRAPED)


# Eight listings exercising the load rules (all invented).
RECORDS = [
    record(1, "Marlow Central", "MC", "24MC001", "12/31/2024 11:00 PM", "a to b", "THEFT\nTRESPASS\n THEFT"),
    record(2, "Marlow Central", "MC", "24MC001", "01/01/2025 01:00 AM", "", "ARSON"),
    record(3, "Marlow Central", "MCT", "25MCTR002", "01/02/2025 08:00 AM", "a", "TRESPASS"),
    record(4, "Unlisted", "ZZ", "25ZZ003", "01/03/2025 09:00 AM", "", "FRAUD"),
    record(5, "Dunhallow", "ZZ", "25ZZ003", "01/03/2025 09:00 AM", "a to b to c", ""),
    record(6, "Ashford", "ASH", "", "01/04/2025 10:00 AM", "", "x" * 201 + "\n" + "y" * 200),
    record(7, "Ashford", "ASH", "", "01/04/2025 10:00 AM", "", "x" * 201 + "\n" + "y" * 200),
    record(8, "Ashford", "MC", "25MC004", "01/05/2025 11:00 AM", "a TO b", "theft"),
]


def write_root(spark: SparkSession, root: str, **tables) -> str:
    """Write the profile plus the given tables (rows) under ``root``; absent ones are empty."""
    defaults = {
        "campus_catalogue": CATALOGUE,
        "campus_codes": CODES,
        "code_aliases": ALIASES,
        "campuses": CAMPUSES,
        "offense_types": [],
        "incidents": [],
        "incident_offenses": [],
        "log_records": RECORDS,
        "log_pages": [],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def flatten(spark: SparkSession, tables, profile_root: str, out: str) -> str:
    """Write a warehouse view plus the profile tables of ``profile_root`` as a plain root."""
    for name, df in tables.as_dict().items():
        df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    for name in ["campus_catalogue", "campus_codes", "code_aliases", "log_records", "log_pages"]:
        spark.read.parquet(f"{profile_root}/{name}.parquet").write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out
