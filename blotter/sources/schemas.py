"""Fixed schemas of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I = StringType(), LongType(), IntegerType()

# Text fields of an exported record, in export order.
RECORD_FIELDS = [
    "campus",
    "incident_number",
    "campus_code",
    "reported_datetime",
    "occurred_datetime",
    "nature_of_incident",
    "offenses",
    "location",
]

SCHEMAS: dict[str, StructType] = {
    "campus_catalogue": _schema(("ordinal", I), ("campus_filter", S), ("campus_name", S)),
    "campus_codes": _schema(("ordinal", I), ("campus_code", S), ("campus_name", S)),
    "code_aliases": _schema(("alias_code", S), ("canonical_code", S)),
    "campuses": _schema(("campus_id", L), ("campus_code", S), ("campus_name", S)),
    "offense_types": _schema(("offense_id", L), ("offense_code", S), ("description", S)),
    "incidents": _schema(
        ("id", L),
        ("incident_number", S),
        ("campus_id", L),
        ("reported_datetime", S),
        ("occurred_start", S),
        ("occurred_end", S),
        ("nature_of_incident", S),
        ("location", S),
        ("created_at", S),
    ),
    "incident_offenses": _schema(("incident_id", L), ("offense_id", L)),
    "log_records": _schema(
        ("batch_id", L), ("seq", L), *[(f, S) for f in RECORD_FIELDS], ("scraped_at", TimestampType())
    ),
    "log_pages": _schema(
        ("crawl_id", L),
        ("campus", S),
        ("campus_ord", I),
        ("page", I),
        ("fetched_at", TimestampType()),
        ("ok", BooleanType()),
        ("html", S),
    ),
}

WAREHOUSE_TABLES = ["campuses", "incidents", "offense_types", "incident_offenses"]
