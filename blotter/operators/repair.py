"""Mends a warehouse that many loads have filled: lost campuses, alias campuses and stored copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import code_from_number
from blotter.operators.cleanup import alias_id_map
from blotter.operators.joins import small
from blotter.operators.load import first_listing, resolved_records
from blotter.operators.resolve import CampusLookup
from blotter.sources.schemas import SCHEMAS

# What unnumbered incidents must share to be copies of one.
SAME = ["campus_id", "reported_datetime", "occurred_start", "occurred_end", "nature_of_incident", "location"]


def restored_campuses(incidents: DataFrame, campuses: DataFrame, codes: DataFrame, records: DataFrame) -> DataFrame:
    """(id, restored_id) of incidents whose campus is unknown but can be told.

    The code in the incident number counts first, then the first listing of the
    number whose campus can be resolved.
    """
    known = small(campuses.select("campus_id"))
    orphans = incidents.select("id", "incident_number", "campus_id").join(known, "campus_id", "left_anti")
    orphans = orphans.where(F.col("incident_number") != "").select("id", "incident_number", code_from_number("incident_number").alias("campus_code"))
    by_code = small(campuses.select("campus_code", F.col("campus_id").alias("by_code")))
    wanted = records.join(orphans.select("incident_number").distinct(), "incident_number", "left_semi")
    listed = resolved_records(wanted, CampusLookup(campuses, codes), None, numbered=True).where("campus_id is not null")
    by_listing = first_listing(listed).select("incident_number", F.col("campus_id").alias("by_listing"))
    found = orphans.join(by_code, "campus_code", "left").join(by_listing, "incident_number", "left")
    return found.select("id", F.coalesce("by_code", "by_listing").alias("restored_id")).where("restored_id is not null")


def with_mended_campus(incidents: DataFrame, restored: DataFrame, campuses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Incidents with restored campus ids, and the canonical id in place of an alias's."""
    moved = small(alias_id_map(campuses, aliases))
    out = incidents.join(restored, "id", "left").withColumn("campus_id", F.coalesce("restored_id", "campus_id"))
    out = out.join(moved, F.col("campus_id") == F.col("alias_id"), "left").withColumn("campus_id", F.coalesce("canonical_id", "campus_id"))
    return out.select(*SCHEMAS["incidents"].names)


def surviving_ids(incidents: DataFrame) -> DataFrame:
    """(id, kept_id) of unnumbered incidents: the smallest id among those of equal content, nulls equal."""
    unnumbered = incidents.where(F.coalesce("incident_number", F.lit("")) == "").select("id", *SAME)
    kept = unnumbered.groupBy(*SAME).agg(F.min("id").alias("kept_id"))
    same = [unnumbered[c].eqNullSafe(kept[c]) for c in SAME]
    return unnumbered.join(kept, same).select("id", "kept_id")


def without_copies(incidents: DataFrame, survivors: DataFrame) -> DataFrame:
    """Incidents that stay, with ``copies``: the stored rows each stands for."""
    copies = survivors.groupBy(F.col("kept_id").alias("id")).agg(F.count(F.lit(1)).alias("copies"))
    gone = survivors.where("id != kept_id").select("id")
    return incidents.join(gone, "id", "left_anti").join(copies, "id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))


def moved_links(links: DataFrame, survivors: DataFrame) -> DataFrame:
    """Offense links with those of removed copies on the incident that stays, each pair once."""
    moved = survivors.where("id != kept_id").select(F.col("id").alias("incident_id"), "kept_id")
    return links.join(moved, "incident_id", "left").select(F.coalesce("kept_id", "incident_id").alias("incident_id"), "offense_id").distinct()
