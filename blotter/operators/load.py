"""The insert-only load of record batches into the four warehouse tables.

Rules, in order:
  * records are resolved to a campus (code first, then label); unresolved
    records are rejected before any de-duplication;
  * per incident number the first listing in (batch_id, seq) order wins, and
    a number already stored is a duplicate; later listings update nothing;
  * unnumbered records are always inserted (a reload stores them again);
  * new incidents get ids after the largest stored id, in (batch_id, seq) order;
  * offense codes of inserted incidents that the type table lacks are
    appended in first-seen order, and each (incident, offense) pair is linked once.

Shuffles: numbered records are shuffled once by number (first listing, with a
map-side partial limit, then the anti-join against stored numbers reuses that
partitioning); unnumbered records once by (batch_id, seq) to drop exact
copies; inserted rows once by range for ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import blank, null_if_blank
from blotter.operators.ids import assign_ordered_ids, max_key
from blotter.operators.joins import small
from blotter.operators.records import KEY, distinct_offense_codes, split_occurred
from blotter.operators.resolve import CampusLookup, resolve_campus
from blotter.sources.schemas import RECORD_FIELDS, SCHEMAS
from blotter.sources.tables import Warehouse

CREATED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Column naming the batch (load step) an output row belongs to in a multi-step load.
STEP = "step_batch"


def seed_campuses(campuses: DataFrame, codes: DataFrame) -> DataFrame:
    """The campus table plus every listed code it lacks, with ids after the largest.

    New rows are numbered in ascending ordinal; a repeated code counts once, at
    its lowest ordinal. Seeding twice equals seeding once.
    """
    listed = codes.groupBy("campus_code").agg(F.min("ordinal").alias("ordinal"), F.min_by("campus_name", "ordinal").alias("campus_name"))
    missing = listed.join(campuses.select("campus_code"), "campus_code", "left_anti")
    start = max_key(campuses, "campus_id")
    added = missing.crossJoin(start).select(
        (F.col("_max") + F.row_number().over(Window.orderBy("ordinal"))).cast("long").alias("campus_id"),
        "campus_code",
        "campus_name",
    )
    return campuses.select("campus_id", "campus_code", "campus_name").unionByName(added)


def resolved_records(
    records: DataFrame, campuses: DataFrame | CampusLookup, codes: DataFrame | None, numbered: bool | None
) -> DataFrame:
    """Records with campus_id, restricted to numbered (True), unnumbered (False) or all.

    Unnumbered and "all" rows are collapsed to one per (batch_id, seq); numbered
    rows are left for ``first_listing`` which collapses copies on its own.
    """
    if numbered is True:
        base = records.where(F.col("incident_number").isNotNull() & (F.col("incident_number") != ""))
        base = base.select(*KEY, *[blank(c).alias(c) for c in RECORD_FIELDS])
    elif numbered is False:
        base = records.where(F.col("incident_number").isNull() | (F.col("incident_number") == ""))
        base = base.select(*KEY, *RECORD_FIELDS).dropDuplicates(KEY)
        base = base.select(*KEY, *[blank(c).alias(c) for c in RECORD_FIELDS])
    else:
        base = records.select(*KEY, *RECORD_FIELDS).dropDuplicates(KEY)
        base = base.select(*KEY, *[blank(c).alias(c) for c in RECORD_FIELDS])
    return resolve_campus(base, campuses, codes)


def first_listing(numbered: DataFrame) -> DataFrame:
    """The first record per incident number in (batch_id, seq) order.

    Written as ``row_number() == 1`` so Catalyst plans a partial
    WindowGroupLimit before the shuffle: a hot number is cut to one row per
    task before it moves.
    """
    w = Window.partitionBy("incident_number").orderBy("batch_id", "seq")
    return numbered.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def not_stored(first: DataFrame, incidents: DataFrame) -> DataFrame:
    """Drop records whose number the warehouse already holds (exact text)."""
    stored = incidents.select(F.col("incident_number").alias("_stored")).where(F.col("_stored").isNotNull())
    return first.join(stored, first["incident_number"] == stored["_stored"], "left_anti")


def records_to_insert(
    records: DataFrame, wh: Warehouse, codes: DataFrame, lookup: CampusLookup | None = None, seed: bool = True
) -> DataFrame:
    """Resolved records the load inserts: new first listings plus every unnumbered record.

    Campuses are seeded from the code list first unless ``seed`` is False.
    """
    if lookup is None:
        lookup = CampusLookup(seed_campuses(wh.campuses, codes) if seed else wh.campuses, codes)
    numbered = resolved_records(records, lookup, None, numbered=True).where(F.col("campus_id").isNotNull())
    unnumbered = resolved_records(records, lookup, None, numbered=False).where(F.col("campus_id").isNotNull())
    return not_stored(first_listing(numbered), wh.incidents).unionByName(unnumbered)


def incident_rows(staged: DataFrame, created_at: Column) -> DataFrame:
    """Warehouse incident rows from id-stamped records."""
    return split_occurred(staged).select(
        F.col("id").cast("long"),
        null_if_blank("incident_number").alias("incident_number"),
        F.col("campus_id").cast("long"),
        "reported_datetime",
        "occurred_start",
        "occurred_end",
        "nature_of_incident",
        "location",
        created_at.alias("created_at"),
        F.col("batch_id").alias(STEP),
    )


def offense_tokens(staged: DataFrame) -> DataFrame:
    """(id, batch_id, seq, pos, offense_code): each kept code of an inserted incident once."""
    return staged.select(
        "id", *KEY, F.posexplode(distinct_offense_codes("offenses")).alias("pos", "offense_code")
    )


def new_offense_types(tokens: DataFrame, offense_types: DataFrame, scratch: str) -> DataFrame:
    """Codes the type table lacks, numbered after its largest id in first-seen order.

    Each new code keeps the batch that first carried it as ``STEP``.
    """
    first_seen = tokens.groupBy("offense_code").agg(F.min(F.struct(*KEY, "pos")).alias("_first"))
    unseen = first_seen.join(offense_types.select("offense_code"), "offense_code", "left_anti").select(
        "offense_code",
        F.col("_first.batch_id").alias("_b"),
        F.col("_first.seq").alias("_s"),
        F.col("_first.pos").alias("_p"),
    )
    numbered = assign_ordered_ids(unseen, ["_b", "_s", "_p"], "offense_id", max_key(offense_types, "offense_id"), scratch)
    return numbered.select(
        "offense_id", "offense_code", F.lit(None).cast("string").alias("description"), F.col("_b").alias(STEP)
    )


def link_rows(tokens: DataFrame, all_types: DataFrame) -> DataFrame:
    """(incident_id, offense_id, STEP) rows; codes are distinct per incident already."""
    types = small(all_types.select("offense_id", "offense_code"))
    return (
        tokens.join(types, "offense_code")
        .select(F.col("id").alias("incident_id"), "offense_id", F.col("batch_id").alias(STEP))
    )


def batch_load_times(records: DataFrame, tz: str) -> DataFrame:
    """(batch_id, created_at): the largest scraped_at of each batch as UTC text.

    One partial aggregate; the result has one row per batch.
    """
    return records.groupBy("batch_id").agg(
        F.date_format(F.to_utc_timestamp(F.max("scraped_at"), tz), CREATED_AT_FORMAT).alias("created_at")
    )


def format_loaded_at(loaded_at: str | datetime | Column) -> Column:
    if isinstance(loaded_at, Column):
        return F.date_format(loaded_at, CREATED_AT_FORMAT)
    if isinstance(loaded_at, datetime):
        return F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S"))
    return F.lit(str(loaded_at))


@dataclass
class LoadResult:
    """Outputs of one load: the whole new table set, what was inserted, and outcomes."""

    tables: Warehouse
    inserted_incidents: DataFrame
    new_offense_types: DataFrame
    new_links: DataFrame
    outcomes: DataFrame


def load_outcomes(
    records: DataFrame, campuses: DataFrame | CampusLookup, codes: DataFrame | None, inserted: DataFrame
) -> DataFrame:
    """Per batch: records, inserted, unresolved, duplicate and skipped (= unresolved + duplicate)."""
    narrow = records.select(*KEY, "campus", "campus_code").dropDuplicates(KEY)
    narrow = narrow.select(*KEY, blank("campus").alias("campus"), blank("campus_code").alias("campus_code"))
    resolved = resolve_campus(narrow, campuses, codes)
    totals = resolved.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("campus_id").isNull()).alias("unresolved")
    )
    ins = inserted.groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        totals.join(ins, "batch_id", "left")
        .select(
            "batch_id",
            "records",
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
            "unresolved",
        )
        .withColumn("duplicate", F.col("records") - F.col("unresolved") - F.col("inserted"))
        .withColumn("skipped", F.col("unresolved") + F.col("duplicate"))
        .select("batch_id", "records", "inserted", "unresolved", "duplicate", "skipped")
    )


def load_batch(
    records: DataFrame,
    wh: Warehouse,
    codes: DataFrame,
    loaded_at: str | datetime | Column,
    scratch: str,
) -> LoadResult:
    """Plan one insert-only load of ``records`` on top of ``wh``.

    Inserted rows are written once under ``scratch`` (ids must not change when
    recomputed); the returned tables are lazy and can be written as a version.
    """
    steps = plan_load(records, wh, codes, format_loaded_at(loaded_at), scratch)
    return LoadResult(
        Warehouse(
            campuses=steps.tables.campuses,
            incidents=steps.tables.incidents.drop(STEP),
            offense_types=steps.tables.offense_types.drop(STEP),
            incident_offenses=steps.tables.incident_offenses.drop(STEP),
        ),
        steps.inserted_incidents.drop(STEP),
        steps.new_offense_types.drop(STEP),
        steps.new_links.drop(STEP),
        steps.outcomes,
    )


def load_steps(
    records: DataFrame, wh: Warehouse, codes: DataFrame, stamps: DataFrame, scratch: str, batches: int | None = None
) -> LoadResult:
    """Plan batch-by-batch loads of ``records`` as one job.

    Applying batches one at a time in ascending ``batch_id`` order, each on the
    tables the previous one left, adds exactly the rows one load over all of
    them adds: the first listing wins in (batch_id, seq) order either way, ids
    and new offense ids continue in that order, and unnumbered records are
    inserted per batch. Only ``created_at`` differs, and it comes from
    ``stamps`` (batch_id, created_at). Every added row carries the batch that
    added it in column ``STEP`` (campuses seeded by the first batch carry null),
    so the caller can commit one version per batch from a single pass instead
    of re-planning a load, and re-reading every earlier delta, per batch.
    ``batches``, when given, is the number of batches (rows of ``stamps``).
    """
    renamed = stamps.withColumnRenamed("created_at", "_stamp")
    return plan_load(records, wh, codes, F.col("_stamp"), scratch, renamed, batches)


def plan_load(
    records: DataFrame,
    wh: Warehouse,
    codes: DataFrame,
    created_at: Column,
    scratch: str,
    stamps: DataFrame | None = None,
    stamp_rows: int | None = None,
) -> LoadResult:
    """The load plan with every added incident, type and link tagged by its batch in ``STEP``.

    ``stamps`` (batch_id plus the columns ``created_at`` reads) is joined to
    the inserted rows only; it is broadcast when ``stamp_rows`` (its known
    row count) or a count says it is small.
    """
    campuses = seed_campuses(wh.campuses, codes)
    lookup = CampusLookup(campuses, codes)
    inserting = records_to_insert(records, wh, codes, lookup)
    if stamps is not None:
        inserting = inserting.join(small(stamps, known_rows=stamp_rows), "batch_id", "left")
    staged = assign_ordered_ids(inserting, KEY, "id", max_key(wh.incidents, "id"), f"{scratch}/staged")
    new_incidents = incident_rows(staged, created_at)
    tokens = offense_tokens(staged)
    # New types come from rows written once by the id step, so they are stable across reuse.
    added_types = new_offense_types(tokens, wh.offense_types, f"{scratch}/types_ids")
    all_types = wh.offense_types.select(*SCHEMAS["offense_types"].names).unionByName(added_types.drop(STEP))
    links = link_rows(tokens, all_types)
    outcomes = load_outcomes(records, lookup, None, staged.select("batch_id"))
    untagged = F.lit(None).cast("long").alias(STEP)
    tables = Warehouse(
        campuses=campuses,
        incidents=wh.incidents.select(*SCHEMAS["incidents"].names, untagged).unionByName(new_incidents),
        offense_types=wh.offense_types.select(*SCHEMAS["offense_types"].names, untagged).unionByName(added_types),
        incident_offenses=wh.incident_offenses.select("incident_id", "offense_id", untagged).unionByName(links),
    )
    return LoadResult(tables, new_incidents, added_types, links, outcomes)
