"""Corrections of a warehouse that only ever inserts: later listings, lost numbers, offense spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import offense_variant_key
from blotter.functions.text import blank, strip_ws
from blotter.functions.times import report_time
from blotter.operators.joins import small
from blotter.operators.load import offense_tokens, resolved_records
from blotter.operators.records import KEY, distinct_offense_codes, split_occurred
from blotter.operators.resolve import CampusLookup
from blotter.sources.schemas import RECORD_FIELDS, SCHEMAS

# ---- later listings --------------------------------------------------------

# Incident columns that a later listing may correct.
CORRECTED = ["reported_datetime", "occurred_start", "occurred_end", "nature_of_incident", "location"]


def latest_listings(records: DataFrame) -> DataFrame:
    """The last listing of each incident number by (scraped_at, batch_id, seq), '' for null.

    Spark cuts each number to one row per task before the shuffle.
    """
    numbered = records.where(F.col("incident_number") != "").select(*KEY, "scraped_at", *[blank(c).alias(c) for c in RECORD_FIELDS])
    latest_first = Window.partitionBy("incident_number").orderBy(F.desc("scraped_at"), F.desc("batch_id"), F.desc("seq"))
    return numbered.withColumn("_rank", F.row_number().over(latest_first)).where("_rank = 1").drop("_rank")


def with_latest_listing(incidents: DataFrame, records: DataFrame) -> DataFrame:
    """Incidents with ``listing``, the corrections of their latest listing, null for those never listed.

    A correction is null where the listing says nothing. ``listing.offenses`` is
    the listing's offense text. Unnumbered incidents are not shuffled.
    """

    def told(field: str, value: str | None = None) -> Column:
        return F.when(F.col(field) != "", F.col(value or field))

    latest = split_occurred(latest_listings(records)).select(
        "incident_number",
        F.struct(
            *KEY,
            told("reported_datetime").alias("reported_datetime"),
            told("occurred_datetime", "occurred_start").alias("occurred_start"),
            told("occurred_datetime", "occurred_end").alias("occurred_end"),
            told("nature_of_incident").alias("nature_of_incident"),
            told("location").alias("location"),
            "offenses",
        ).alias("listing"),
    )
    columns = SCHEMAS["incidents"].names
    numbered = incidents.where(F.col("incident_number") != "").join(latest, "incident_number", "left").select(*columns, "listing")
    unnumbered = incidents.where(blank("incident_number") == "").select(*columns)
    return numbered.unionByName(unnumbered, allowMissingColumns=True)


def listed_offenses(listed: DataFrame) -> DataFrame:
    """(id, batch_id, seq, pos, offense_code) of the codes that replace an incident's offenses."""
    return offense_tokens(listed.where("listing is not null").select("id", "listing.batch_id", "listing.seq", "listing.offenses"))


def corrected_incidents(listed: DataFrame, links: DataFrame, offense_types: DataFrame) -> DataFrame:
    """Incidents after their corrections, with ``offenses`` and whether anything ``changed``.

    ``links`` and ``offense_types`` are those from before the corrections. Links
    to unknown offense ids are ignored.
    """
    types = small(offense_types.select("offense_id", "offense_code"))
    stored = links.join(types, "offense_id").groupBy(F.col("incident_id").alias("id")).agg(F.array_sort(F.collect_set("offense_code")).alias("stored"))
    codes = F.array_sort(distinct_offense_codes(F.col("listing.offenses")))
    rows = listed.join(stored, "id", "left").withColumns({"stored": F.coalesce("stored", F.array().cast("array<string>")), "codes": codes})
    rows = rows.withColumn("offenses", F.when(F.size("codes") > 0, F.col("codes")).otherwise(F.col("stored")))
    after = {c: F.coalesce(F.col(f"listing.{c}"), F.col(c)) for c in CORRECTED}
    changed = F.col("offenses") != F.col("stored")
    for column, value in after.items():
        changed = changed | ~value.eqNullSafe(F.col(column))
    kept = [after[c].alias(c) if c in after else F.col(c) for c in SCHEMAS["incidents"].names]
    return rows.select(*kept, "offenses", changed.alias("changed"))


def corrected_links(tokens: DataFrame, links: DataFrame, all_types: DataFrame) -> DataFrame:
    """Offense links in which those of ``tokens`` replace all others of their incidents."""
    types = small(all_types.select("offense_id", "offense_code"))
    replaced = tokens.select(F.col("id").alias("incident_id")).distinct()
    fresh = tokens.join(types, "offense_code").select(F.col("id").alias("incident_id"), "offense_id")
    return links.select("incident_id", "offense_id").join(replaced, "incident_id", "left_anti").unionByName(fresh)


# ---- lost incident numbers -------------------------------------------------

# What two descriptions of one incident share.
EVENT = ["campus_name", "reported_at", "place"]


def _events(rows: DataFrame, campuses: DataFrame, *columns: str) -> DataFrame:
    names = small(campuses.select("campus_id", "campus_name"))
    return rows.join(names, "campus_id").select(
        *columns, "campus_name", report_time("reported_datetime").alias("reported_at"), strip_ws("location").alias("place")
    )


def recovered_numbers(records: DataFrame, campuses: DataFrame, codes: DataFrame, incidents: DataFrame) -> DataFrame:
    """For each resolved record without a number, how many numbers its incident goes by, and the number if it is one.

    Listings and stored incidents describe one incident when campus name, report
    time and location are equal. Numbers are counted per incident before the
    join, so many listings of one incident multiply nothing.
    """
    lookup = CampusLookup(campuses, codes)
    listed = resolved_records(records, lookup, None, numbered=True)
    numbers = _events(listed, campuses, "incident_number").unionByName(
        _events(incidents.where(F.col("incident_number") != ""), campuses, "incident_number")
    )
    known = (
        numbers.where("reported_at is not null and place != ''")
        .groupBy(*EVENT, "incident_number")
        .agg(F.lit(1).alias("one"))
        .groupBy(*EVENT)
        .agg(F.count("one").alias("candidates"), F.min("incident_number").alias("incident_number"))
    )
    lost = _events(resolved_records(records, lookup, None, numbered=False), campuses, *KEY)
    return lost.join(known, EVENT, "left").select(
        *KEY, F.when(F.col("candidates") == 1, F.col("incident_number")).alias("incident_number"), F.coalesce("candidates", F.lit(0)).alias("candidates")
    )


# ---- offense spellings -----------------------------------------------------


def offense_survivors(offense_types: DataFrame, links: DataFrame) -> DataFrame:
    """Each offense type with ``survivor_id``, ``survivor_code`` and how many types (``merged``) that one stands for.

    ``links`` are distinct pairs. Codes are one offense when their letters and
    digits are equal without case and accents; the most linked type survives, the smallest id among equals. A
    code without letters and digits stays alone.
    """
    linked = links.groupBy("offense_id").agg(F.count(F.lit(1)).alias("linked"))
    letters = F.replace(offense_variant_key("offense_code"), F.lit(" "), F.lit(""))
    keyed = offense_types.join(linked, "offense_id", "left").select(
        *SCHEMAS["offense_types"].names, F.coalesce("linked", F.lit(0)).alias("linked"), letters.alias("letters")
    )
    keyed = keyed.withColumn("alone", F.when(F.col("letters") == "", F.col("offense_id")).otherwise(0))
    survivors = keyed.groupBy("letters", "alone").agg(
        F.min_by(F.struct("offense_id", "offense_code"), F.struct(-F.col("linked"), "offense_id")).alias("survivor"), F.count(F.lit(1)).alias("merged")
    )
    return keyed.join(survivors, ["letters", "alone"]).select(
        *SCHEMAS["offense_types"].names,
        F.col("survivor.offense_id").alias("survivor_id"),
        F.col("survivor.offense_code").alias("survivor_code"),
        "merged",
    )


def standardized_links(links: DataFrame, survivors: DataFrame) -> DataFrame:
    """Links (distinct pairs) moved to the surviving types, each pair once; only links of merged offenses are shuffled."""
    moving = small(survivors.where("merged > 1").select("offense_id", "survivor_id"))
    moved = links.join(moving, "offense_id").select("incident_id", F.col("survivor_id").alias("offense_id")).distinct()
    others = links.join(moving.select("offense_id"), "offense_id", "left_anti")
    return others.select("incident_id", "offense_id").unionByName(moved)
