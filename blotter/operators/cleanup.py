"""Cleanup: folding alias campus codes into their canonical campus.

Eight campuses were also loaded under an alias code. Cleanup moves their
incidents to the canonical campus id, deletes the alias rows, and fixes the
same codes in exported records. Every step is a pure function of its inputs,
so cleaning a clean warehouse changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import blank
from blotter.operators.joins import small
from blotter.sources.schemas import SCHEMAS


def alias_id_map(campuses: DataFrame, aliases: DataFrame) -> DataFrame:
    """(alias_id, canonical_id): alias campus ids and the id of their canonical code (one hop)."""
    ids = campuses.select("campus_id", "campus_code")
    alias_ids = ids.join(aliases, ids["campus_code"] == aliases["alias_code"]).select(
        F.col("campus_id").alias("alias_id"), "canonical_code"
    )
    return alias_ids.join(
        ids.select(F.col("campus_id").alias("canonical_id"), F.col("campus_code").alias("canonical_code")),
        "canonical_code",
    ).select("alias_id", "canonical_id")


def repoint_incidents(incidents: DataFrame, campuses: DataFrame, aliases: DataFrame) -> DataFrame:
    """(id, old_campus_id, campus_id): alias ids moved to the canonical id, others unchanged."""
    mapping = small(alias_id_map(campuses, aliases))
    return (
        incidents.select("id", F.col("campus_id").alias("old_campus_id"))
        .join(mapping, F.col("old_campus_id") == F.col("alias_id"), "left")
        .select("id", "old_campus_id", F.coalesce("canonical_id", "old_campus_id").alias("campus_id"))
    )


def cleaned_incidents(incidents: DataFrame, campuses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Incidents with repointed campus ids; every other column unchanged."""
    mapping = small(alias_id_map(campuses, aliases))
    cols = SCHEMAS["incidents"].names
    return incidents.join(mapping, incidents["campus_id"] == mapping["alias_id"], "left").select(
        *[F.coalesce("canonical_id", "campus_id").alias("campus_id") if c == "campus_id" else F.col(c) for c in cols]
    )


def drop_alias_campuses(campuses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Campus rows whose code is not an alias code."""
    return campuses.join(small(aliases.select(F.col("alias_code").alias("campus_code"))), "campus_code", "left_anti").select(
        "campus_id", "campus_code", "campus_name"
    )


def orphan_counts(incidents: DataFrame, campuses: DataFrame, stage: str) -> DataFrame:
    """One row: incidents with a null or dangling campus id, and how many are null."""
    known = small(campuses.select(F.col("campus_id").alias("_cid")))
    orphans = incidents.select("campus_id").join(known, F.col("campus_id") == F.col("_cid"), "left_anti")
    return orphans.agg(
        F.count(F.lit(1)).alias("orphans"), F.count_if(F.col("campus_id").isNull()).alias("null_campus")
    ).select(F.lit(stage).alias("stage"), "orphans", "null_campus")


def cleanup_audit(incidents: DataFrame, campuses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Campus and incident counts before and after, and how many incidents moved."""
    moved = repoint_incidents(incidents, campuses, aliases).agg(
        F.count(F.lit(1)).alias("incidents_before"),
        F.count_if(~F.col("old_campus_id").eqNullSafe(F.col("campus_id"))).alias("repointed"),
    )
    before = campuses.agg(F.count(F.lit(1)).alias("campuses_before"))
    after = drop_alias_campuses(campuses, aliases).agg(F.count(F.lit(1)).alias("campuses_after"))
    return before.crossJoin(after).crossJoin(moved).select(
        "campuses_before", "campuses_after", "incidents_before", F.col("incidents_before").alias("incidents_after"), "repointed"
    )


def campus_list(campuses: DataFrame) -> DataFrame:
    """(position, campus_code, campus_name) in code order; the campus table is a bounded dimension."""
    return campuses.select(
        F.row_number().over(Window.orderBy("campus_code")).cast("int").alias("position"), "campus_code", "campus_name"
    )


def clean_record_codes(records: DataFrame, aliases: DataFrame, codes: DataFrame) -> DataFrame:
    """Records with alias codes replaced by the canonical code and campus name; adds ``fixed``.

    Expects one row per record with '' for null text. Other columns pass through.
    """
    names = codes.select(F.col("campus_code").alias("canonical_code"), F.col("campus_name").alias("_canon_name"))
    fix = small(aliases.join(names, "canonical_code", "left").select(F.col("alias_code").alias("_alias"), "canonical_code", "_canon_name"))
    joined = records.join(fix, blank("campus_code") == F.col("_alias"), "left")
    fixed = F.col("_alias").isNotNull()
    out = joined.withColumn("fixed", fixed)
    out = out.withColumn("campus", F.when(fixed, F.coalesce("_canon_name", "campus")).otherwise(F.col("campus")))
    out = out.withColumn("campus_code", F.when(fixed, F.col("canonical_code")).otherwise(F.col("campus_code")))
    return out.drop("_alias", "canonical_code", "_canon_name")


def code_fix_audit(cleaned: DataFrame) -> DataFrame:
    """One row: records, fixes, and the sorted distinct codes left (joined with ',').

    The distinct codes are reduced per partition before one small final step;
    their number is bounded by the code vocabulary, not by the record count.
    """
    counts = cleaned.agg(F.count(F.lit(1)).alias("records"), F.count_if("fixed").alias("fixes"))
    codes = cleaned.select(blank("campus_code").alias("c")).distinct().agg(
        F.array_join(F.sort_array(F.collect_list("c")), ",").alias("codes_after")
    )
    return counts.crossJoin(codes)
