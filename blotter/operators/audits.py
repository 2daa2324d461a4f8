"""Data-quality audits over records and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import code_from_number
from blotter.functions.times import report_instant_utc
from blotter.operators.joins import small
from blotter.operators.records import distinct_offense_codes

# A listing is late when its report time is this many hours before its batch started.
LATE_AFTER_HOURS = 720


def conflicting_listings(records: DataFrame) -> DataFrame:
    """Numbers listed more than once with differing content (expects distinct records, '' for null).

    Versions are hashed per number on the map side; only numbers with two or
    more versions survive.
    """
    content = ["campus", "campus_code", "reported_datetime", "occurred_datetime", "nature_of_incident", "offenses", "location"]
    numbered = records.where(F.col("incident_number") != "")
    return (
        numbered.groupBy("incident_number")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(F.struct(*content)).alias("versions"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .where(F.col("versions") > 1)
    )


def repeated_unnumbered_incidents(incidents: DataFrame) -> DataFrame:
    """Content groups of unnumbered incidents stored more than once (nulls equal nulls)."""
    content = ["campus_id", "reported_datetime", "occurred_start", "occurred_end", "nature_of_incident", "location"]
    return (
        incidents.where(F.col("incident_number").isNull())
        .groupBy(*content)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.max("id").alias("last_id"))
        .where(F.col("copies") > 1)
        .select("first_id", "copies", "last_id")
    )


def _dup_rows(df: DataFrame, cols: list[str], not_null: bool = False) -> DataFrame:
    """Rows whose ``cols`` value is shared with another row (all such rows counted)."""
    base = df.select(*cols)
    if not_null:
        for c in cols:
            base = base.where(F.col(c).isNotNull())
    return base.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")
    )


def warehouse_integrity(campuses: DataFrame, incidents: DataFrame, offense_types: DataFrame, links: DataFrame) -> DataFrame:
    """One row per rule with its count of offending rows; all nine rules always present."""
    campus_ids = campuses.select(F.col("campus_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    incident_ids = incidents.select(F.col("id").alias("_iid")).where(F.col("_iid").isNotNull()).distinct()
    offense_ids = offense_types.select(F.col("offense_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()

    def count_rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("violations"))

    rules = [
        ("dup_incident_id", _dup_rows(incidents, ["id"])),
        ("dup_incident_number", _dup_rows(incidents, ["incident_number"], not_null=True)),
        ("null_campus_id", count_rows(incidents.where(F.col("campus_id").isNull()))),
        (
            "dangling_campus_id",
            count_rows(
                incidents.select("campus_id")
                .where(F.col("campus_id").isNotNull())
                .join(campus_ids, F.col("campus_id") == F.col("_cid"), "left_anti")
            ),
        ),
        ("dup_campus_code", _dup_rows(campuses, ["campus_code"])),
        ("dup_offense_code", _dup_rows(offense_types, ["offense_code"])),
        ("dup_link", _dup_rows(links, ["incident_id", "offense_id"])),
        (
            "link_missing_incident",
            count_rows(links.select("incident_id").join(incident_ids, F.col("incident_id") == F.col("_iid"), "left_anti")),
        ),
        (
            "link_missing_offense",
            count_rows(links.select("offense_id").join(offense_ids, F.col("offense_id") == F.col("_oid"), "left_anti")),
        ),
    ]
    out = None
    for name, df in rules:
        row = df.select(F.lit(name).alias("rule"), "violations")
        out = row if out is None else out.unionByName(row)
    return out


def late_listings_by_batch(records: DataFrame) -> DataFrame:
    """Per batch: start, records, records without a report time, late ones, oldest report.

    Expects one row per record with ``scraped_at``. Two passes over narrow
    columns: batch starts (one row per batch) and then the counts. The starts
    are not counted up front; adaptive execution broadcasts them once their
    size is measured, or keeps a shuffle join (skewed batches split) if not.
    """
    with_t = records.select("batch_id", "scraped_at", report_instant_utc("reported_datetime").alias("t"))
    starts = with_t.groupBy("batch_id").agg(F.min("scraped_at").alias("batch_start"))
    late = F.col("t") < (F.col("batch_start") - F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"))
    return (
        with_t.join(starts, "batch_id")
        .groupBy("batch_id", "batch_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("t").isNull()).alias("no_report_time"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.min("t").alias("oldest_report"),
        )
    )


def alias_code_usage(aliases: DataFrame, records: DataFrame, campuses: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per alias code: records carrying it and incidents stored under its campus id."""
    alias_list = small(aliases.select("alias_code", "canonical_code"))
    rec_counts = (
        records.select("campus_code")
        .join(alias_list.select(F.col("alias_code").alias("campus_code")), "campus_code")
        .groupBy("campus_code")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumnRenamed("campus_code", "alias_code")
    )
    alias_ids = small(
        campuses.select("campus_id", "campus_code").join(alias_list.select(F.col("alias_code").alias("campus_code")), "campus_code")
    )
    inc_counts = (
        incidents.select("campus_id")
        .join(alias_ids, "campus_id")
        .groupBy("campus_code")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .withColumnRenamed("campus_code", "alias_code")
    )
    return (
        alias_list.join(rec_counts, "alias_code", "left")
        .join(inc_counts, "alias_code", "left")
        .select(
            "alias_code",
            "canonical_code",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
        )
    )


def incident_number_anomalies(records: DataFrame, codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Records classed by how their number's campus code reads.

    Classes, first match wins: empty, no_code, unknown_code, alias_code, ok.
    """
    known = small(codes.select(F.col("campus_code").alias("_known")).distinct())
    alias = small(aliases.select(F.col("alias_code").alias("_alias")).distinct())
    code = code_from_number("incident_number")
    rows = (
        records.select("incident_number", code.alias("_code"))
        .join(known, F.col("_code") == F.col("_known"), "left")
        .join(alias, F.col("_code") == F.col("_alias"), "left")
    )
    cls = (
        F.when(F.col("incident_number") == "", "empty")
        .when(F.col("_code") == "", "no_code")
        .when(F.col("_known").isNull(), "unknown_code")
        .when(F.col("_alias").isNotNull(), "alias_code")
        .otherwise("ok")
    )
    return rows.groupBy(cls.alias("class")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("incident_number").alias("distinct_numbers"),
        F.min("incident_number").alias("example"),
    )


# A listing counts as slow to appear when it was first exported this many hours after its report time.
SLOW_LISTING_HOURS = 168

_REVISED_FIELDS = ["reported_datetime", "occurred_datetime", "nature_of_incident", "location"]


def incident_revisions(records: DataFrame) -> DataFrame:
    """What later listings of an incident number changed against its first listing.

    Expects distinct records with '' for null. The first listing in
    (batch_id, seq) order is the one the load stores; a later listing is a
    revision when its report or occurred time, nature, location or set of
    offense codes differs. One row per number with at least one revision.

    Identical listings are collapsed map-side first, so a number listed in
    every batch costs one row per distinct content, and the first listing is
    taken with ``min_by`` (partial aggregation), never by gathering a number's
    listings into one task.
    """
    numbered = records.where(F.col("incident_number") != "").select(
        "incident_number",
        *_REVISED_FIELDS,
        F.array_sort(distinct_offense_codes("offenses")).alias("codes"),
        F.struct("batch_id", "seq").alias("_key"),
        "batch_id",
    )
    content = [*_REVISED_FIELDS, "codes"]
    versions = numbered.groupBy("incident_number", *content).agg(
        F.count(F.lit(1)).alias("n"), F.min("_key").alias("_first_key"), F.max("batch_id").alias("_last_batch")
    )
    firsts = versions.groupBy("incident_number").agg(
        F.min_by(F.struct(*[F.col(c).alias(f"f_{c}") for c in content]), "_first_key").alias("f"),
        F.min("_first_key").alias("_first_key"),
    )
    cmp = versions.alias("v").join(firsts.alias("w"), "incident_number").select(
        "incident_number",
        "n",
        F.col("v._last_batch").alias("_last_batch"),
        F.col("w._first_key.batch_id").alias("_first_batch"),
        *[(F.col(f"v.{c}") != F.col(f"w.f.f_{c}")).alias(f"d_{c}") for c in content],
        F.array_except("v.codes", "w.f.f_codes").alias("added"),
        F.array_except("w.f.f_codes", "v.codes").alias("dropped"),
    )
    differs = F.col("d_reported_datetime") | F.col("d_occurred_datetime") | F.col("d_nature_of_incident")
    differs = differs | F.col("d_location") | F.col("d_codes")
    no_code = F.lit(None).cast("string")
    rows = cmp.select(
        "incident_number",
        "n",
        F.when(differs, F.col("n")).otherwise(0).alias("rev"),
        "d_nature_of_incident",
        "d_location",
        (F.col("d_reported_datetime") | F.col("d_occurred_datetime")).alias("d_times"),
        "_first_batch",
        "_last_batch",
        no_code.alias("added_code"),
        no_code.alias("dropped_code"),
    )
    codes = cmp.select("incident_number", F.explode("added").alias("added_code"), no_code.alias("dropped_code")).unionByName(
        cmp.select("incident_number", no_code.alias("added_code"), F.explode("dropped").alias("dropped_code"))
    )
    return (
        rows.unionByName(codes, allowMissingColumns=True)
        .groupBy("incident_number")
        .agg(
            F.sum("n").cast("long").alias("listings"),
            F.sum("rev").cast("long").alias("revised"),
            F.coalesce(F.bool_or("d_nature_of_incident"), F.lit(False)).alias("nature_changed"),
            F.coalesce(F.bool_or("d_location"), F.lit(False)).alias("location_changed"),
            F.coalesce(F.bool_or("d_times"), F.lit(False)).alias("times_changed"),
            F.array_sort(F.collect_set("added_code")).alias("offenses_added"),
            F.array_sort(F.collect_set("dropped_code")).alias("offenses_dropped"),
            F.min("_first_batch").alias("first_batch"),
            F.max("_last_batch").alias("last_batch"),
        )
        .where(F.col("revised") > 0)
    )


def listing_delay_by_campus(resolved: DataFrame, campuses: DataFrame) -> DataFrame:
    """Hours between an incident's report time and its first export, per campus name.

    ``resolved`` holds distinct numbered records with ``campus_id`` (unresolved
    ones dropped) and ``scraped_at``. Per number, the first listing in
    (batch_id, seq) order gives the campus and report time, and the earliest
    ``scraped_at`` of its listings is when it first appeared; one partial
    aggregate per number, then one per campus. Numbers whose first listing has
    no readable report time are left out; negative delays (dirty times) are kept.
    """
    per_number = resolved.groupBy("incident_number").agg(
        F.min_by(F.struct("campus_id", "reported_datetime"), F.struct("batch_id", "seq")).alias("first"),
        F.min("scraped_at").alias("first_seen"),
    )
    reported = report_instant_utc(F.col("first.reported_datetime"))
    delays = per_number.select(
        F.col("first.campus_id").alias("campus_id"),
        ((F.unix_micros("first_seen") - F.unix_micros(reported)) / F.lit(3.6e9)).alias("delay_hours"),
    ).where(F.col("delay_hours").isNotNull())
    names = small(campuses.select("campus_id", "campus_name"))
    return (
        delays.join(names, "campus_id")
        .groupBy("campus_name")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.avg("delay_hours").alias("mean_delay_hours"),
            F.max("delay_hours").alias("max_delay_hours"),
            F.count_if(F.col("delay_hours") > SLOW_LISTING_HOURS).alias("over_7_days"),
        )
    )


def offense_code_variants(offense_types: DataFrame, links: DataFrame, variant_key) -> DataFrame:
    """Offense codes that differ only by case, accents, dashes or punctuation, grouped.

    ``variant_key`` maps a code column to its comparison key. One row per key
    shared by two or more codes: the codes (sorted by code point), how many,
    distinct incidents linked to any of them, and the most linked code
    (ties: smallest code), the natural canonical spelling.
    """
    keyed = offense_types.select("offense_id", "offense_code", variant_key(F.col("offense_code")).alias("variant_key"))
    groups = keyed.groupBy("variant_key").agg(
        F.array_sort(F.collect_set("offense_code")).alias("codes")
    ).where(F.size("codes") >= 2)
    ids = small(keyed.join(groups.select("variant_key"), "variant_key").select("offense_id", "offense_code", "variant_key"))
    linked = links.select("incident_id", "offense_id").join(ids, "offense_id")
    # Link pairs are unique, so links per offense id are that code's incidents.
    per_id = links.groupBy("offense_id").agg(F.count(F.lit(1)).alias("n"))
    per_code = ids.join(per_id, "offense_id", "left").select("variant_key", "offense_code", F.coalesce("n", F.lit(0)).alias("n"))
    top = per_code.groupBy("variant_key").agg(
        F.min_by("offense_code", F.struct(-F.col("n"), F.col("offense_code"))).alias("most_used")
    )
    incidents = linked.select("variant_key", "incident_id").distinct().groupBy("variant_key").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    return (
        groups.join(incidents, "variant_key", "left")
        .join(top, "variant_key", "left")
        .select(
            "variant_key",
            "codes",
            F.size("codes").cast("long").alias("variants"),
            F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
            "most_used",
        )
    )
