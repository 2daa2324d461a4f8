"""Record batches as exported by the scraper: one row per listed block.

Rows equal in (batch_id, seq) are copies of one record; they are collapsed
first. Null text fields read as '' (a missing key and an explicit null mean
the same).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import blank, strip_ws
from blotter.sources.schemas import RECORD_FIELDS

KEY = ["batch_id", "seq"]

# Longest offense code kept, in characters after stripping.
MAX_OFFENSE_CHARS = 200


def distinct_records(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per (batch_id, seq) with the requested text fields ('' for null).

    Only the requested columns travel through the de-duplication shuffle.
    """
    wanted = RECORD_FIELDS if fields is None else fields
    extra = [c for c in wanted if c not in RECORD_FIELDS]
    cols = KEY + [c for c in RECORD_FIELDS if c in wanted] + extra
    return records.select(*cols).dropDuplicates(KEY).select(
        *KEY, *[blank(c).alias(c) if c in RECORD_FIELDS else F.col(c) for c in cols[2:]]
    )


def is_valid():
    """A record carries a number, a reported time or a nature."""
    return (F.col("incident_number") != "") | (F.col("reported_datetime") != "") | (F.col("nature_of_incident") != "")


def validate_records(records: DataFrame) -> DataFrame:
    """Every distinct record with its fields after null handling and a ``valid`` flag."""
    return distinct_records(records).withColumn("valid", is_valid())


def split_occurred(df: DataFrame, col: str = "occurred_datetime") -> DataFrame:
    """Add occurred_start / occurred_end from the text around the first two ' to '.

    The separator is exact and case-sensitive; a missing end is ''; a third
    part is dropped. Both parts are stripped of Unicode whitespace.
    """
    text = blank(col)
    return df.withColumn("occurred_start", strip_ws(F.split_part(text, F.lit(" to "), F.lit(1)))).withColumn(
        "occurred_end", strip_ws(F.split_part(text, F.lit(" to "), F.lit(2)))
    )


def offense_parts(col: str = "offenses"):
    """Offense text split at newlines, each part stripped (array, positions kept)."""
    return F.transform(F.split(blank(col), "\n"), lambda p: strip_ws(p))


def explode_offenses(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per kept offense part: (keys..., pos, offense_code), repeats included."""
    keys = keys or KEY
    return (
        df.select(*keys, F.posexplode(offense_parts()).alias("pos", "offense_code"))
        .where(F.length("offense_code").between(1, MAX_OFFENSE_CHARS))
    )


def distinct_offense_codes(col: str = "offenses"):
    """Kept offense codes of one record, each once, in order of first appearance."""
    return F.array_distinct(
        F.filter(offense_parts(col), lambda p: F.length(p).between(1, MAX_OFFENSE_CHARS))
    )
