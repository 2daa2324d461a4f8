"""Streaming jobs: collection and load that keep up as crawls and exports land.

Each job reads its input with Structured Streaming and runs to the end of what
has landed (``availableNow``); run it again, or on a schedule, to pick up new
files. Checkpoints live in the job's output folder, so a restart resumes
where the last committed micro-batch ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from blotter.functions.text import blank
from blotter.functions.times import report_instant_utc, report_time
from blotter.operators import extract as X
from blotter.operators import load as L
from blotter.operators import pages as P
from blotter.operators.joins import small
from blotter.operators.records import KEY, explode_offenses
from blotter.operators.resolve import CampusLookup, resolve_campus
from blotter.plans.common import latest_scrape_text
from blotter.plans.sql_fragments import RECORDS_CTE, RESOLVE_CTE, report_ts, strip
from blotter.sources.schemas import RECORD_FIELDS, SCHEMAS
from blotter.sources.storage import CommitLog, materialize, new_run_dir
from blotter.sources.tables import read_table
from blotter.sources.versions import append_delta, committed_deltas, committed_warehouse
from blotter.streaming.sources import EpochCommits, read_stream
from blotter.streaming.whole_batches import MAX_BYTES, WholeBatches

# How late a listing may arrive to count or to be announced, in days.
LATENESS_DAYS = 30

_LATEST_TIME_DDL = "batch_id bigint, latest timestamp_ntz"
_NUMBERS_DDL = "campus_id bigint, week date, incident_number string"
_ANNOUNCED_DDL = "incident_number string, reported_at timestamp"
_LISTED_DDL = "batch_id bigint, seq bigint, campus_id bigint, incident_number string"
_TOKENS_DDL = "offense_code string, batch_id bigint, seq bigint"
_FEED_FIELDS = ["campus", "nature_of_incident", "location"]


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---- load ------------------------------------------------------------------


def stream_load_records(spark: SparkSession, root: str, out: str | None = None, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Load record batches as they land; returns every incident inserted so far.

    Only complete batches are loaded, in order, so neither files that cut a batch
    up nor restarts change a row. Each step is one load on top of the committed
    warehouse and becomes visible with its commit.
    """
    folder = out or new_run_dir(spark, "stream_load")
    log = CommitLog(spark, f"{folder}/warehouse")
    codes = read_table(spark, root, "campus_codes")

    def load(records: DataFrame, version: int) -> None:
        before = committed_warehouse(spark, root, log)
        result = L.load_batch(records, before, codes, latest_scrape_text(spark, records), f"{folder}/work/{uuid.uuid4().hex}")
        append_delta(spark, log, before, result, note="stream", version=version)

    WholeBatches(spark, folder, log, load).run(root, max_bytes)
    loaded = committed_deltas(spark, log, "incidents")
    return _union(loaded) if loaded else spark.createDataFrame([], SCHEMAS["incidents"])


# ---- pages -----------------------------------------------------------------


def stream_extract_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extract records from pages as they land; a page copy that arrives again yields nothing."""
    folder = out or new_run_dir(spark, "stream_extract")
    pages = read_stream(spark, root, "log_pages", max_bytes=MAX_BYTES).where(F.col("ok") & F.col("html").isNotNull())
    # Parsed first, so that no raw page is shuffled to find its copies.
    records = X.page_records(X.parse_pages(pages).dropDuplicates(X.PAGE_KEY), read_table(spark, root, "campus_codes"))
    cols = [
        "crawl_id", "campus", "page", "block", "incident_number", "campus_code", "reported_datetime",
        "occurred_datetime", "nature_of_incident", "offenses", "location",
    ]
    _run(records.select(*cols).writeStream.format("parquet").option("path", f"{folder}/records"), f"{folder}/checkpoint")
    return spark.read.schema(records.select(*cols).schema).parquet(f"{folder}/records")


def _page_meta(counted: DataFrame) -> DataFrame:
    return counted.select("crawl_id", "campus", "page", "ok", "has_html", "chars", "block_count", "records", "fetched_at")


# Page metadata as stored per micro-batch (partitioned by crawl), and the small state tables.
_PAGE_META_SCHEMA = StructType(
    [
        StructField("campus", StringType(), True),
        StructField("page", IntegerType(), True),
        StructField("ok", BooleanType(), True),
        StructField("has_html", BooleanType(), True),
        StructField("chars", IntegerType(), True),
        StructField("block_count", LongType(), True),
        StructField("records", LongType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("crawl_id", LongType(), True),
    ]
)
_RUNS_DDL = "crawl_id bigint, campus string"
_LATEST_DDL = "campus string, latest bigint"
_EMITTED_DDL = "crawl_id bigint, campus string, page int, records bigint"


def stream_page_cutoffs(spark: SparkSession, root: str, out: str | None = None, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Track crawl progress and emit each kept page once its place in the run is settled.

    A kept page is emitted when its run has ended by a rule (failed, short or
    capped page, or three empty pages), when a later crawl of the same campus
    has started, or when a page with records follows it; trailing empty
    pages wait. When the stream is drained, every run is settled.

    Only runs that can change are re-evaluated in a micro-batch: runs with
    new pages, and runs still holding unemitted pages whose campus has just
    started a later crawl. Every other run either emitted all its kept pages
    already or is waiting on exactly what it waited on before. Per
    micro-batch the job stores the batch's page metadata (never HTML,
    partitioned by crawl so a re-evaluation reads only its crawls), the pages
    it emitted, the runs left open and the latest crawl per campus; the work
    per micro-batch follows the runs it touches, not the archive's size.
    """
    folder = out or new_run_dir(spark, "stream_cutoffs")
    commits = EpochCommits(spark, f"{folder}/epochs")

    def last(paths: list[str], name: str, ddl: str) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], ddl)
        return spark.read.schema(ddl).parquet(f"{paths[-1]}/{name}.parquet")

    def runs_state(meta_paths: list[str], emitted_paths: list[str], runs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Page metadata and already emitted pages of ``runs`` (a small, stored frame).

        The runs' crawl ids (one per open or touched run) prune the crawl partitions.
        """
        runs = small(runs)
        crawls = [r[0] for r in runs.select("crawl_id").distinct().collect()]
        wanted = F.col("crawl_id").isin(crawls)
        frames = [spark.read.schema(_PAGE_META_SCHEMA).parquet(f"{p}/progress.parquet").where(wanted) for p in meta_paths]
        meta = _union(frames).join(runs, P.RUN_KEY, "left_semi").dropDuplicates(X.PAGE_KEY)
        previous = [spark.read.schema(_EMITTED_DDL).parquet(f"{p}/emitted.parquet").where(wanted) for p in emitted_paths]
        emitted = _union(previous).join(runs, P.RUN_KEY, "left_semi") if previous else None
        return meta, emitted

    def settle(meta: DataFrame, latest: DataFrame, previous: DataFrame | None, final: bool) -> tuple[DataFrame, DataFrame]:
        """(pages to emit now, runs still holding pages that wait)."""
        status = P.page_run_status(meta).join(small(latest), "campus")
        ready = (
            F.lit(final)
            | F.col("settled")
            | (F.col("crawl_id") < F.col("latest"))
            | (F.col("page") <= F.col("last_nonempty_page"))
        )
        out_rows = status.where(ready).select("crawl_id", "campus", "page", "records")
        if previous is not None:
            out_rows = out_rows.join(previous.select(*X.PAGE_KEY), X.PAGE_KEY, "left_anti")
        waiting = status.where(~ready).select(*P.RUN_KEY).distinct()
        return out_rows, waiting

    def epoch(batch: DataFrame, epoch_id: int) -> None:
        if commits.done(epoch_id):
            return
        path = commits.new_dir(epoch_id)
        done = commits.paths()
        parsed = _page_meta(X.with_counts(X.parse_pages(batch)))
        parsed.write.partitionBy("crawl_id").mode("errorifexists").parquet(f"{path}/progress.parquet")
        meta = spark.read.schema(_PAGE_META_SCHEMA).parquet(f"{path}/progress.parquet")
        before = last(done, "latest", _LATEST_DDL)
        seen = meta.groupBy("campus").agg(F.max("crawl_id").alias("latest"))
        latest = materialize(
            before.unionByName(seen).groupBy("campus").agg(F.max("latest").alias("latest")), f"{path}/latest.parquet"
        )
        grown = latest.join(before.withColumnRenamed("latest", "_before"), "campus", "left").where(
            F.col("_before").isNull() | (F.col("latest") > F.col("_before"))
        )
        was_open = last(done, "open", _RUNS_DDL)
        todo = materialize(
            meta.select(*P.RUN_KEY)
            .unionByName(was_open.join(grown.select("campus"), "campus", "left_semi"))
            .distinct(),
            f"{path}/todo.parquet",
        )
        run_meta, previous = runs_state(done + [path], done, todo)
        out_rows, waiting = settle(run_meta, latest, previous, final=False)
        out_rows.write.mode("errorifexists").parquet(f"{path}/emitted.parquet")
        was_open.join(todo, P.RUN_KEY, "left_anti").unionByName(waiting).write.mode("errorifexists").parquet(
            f"{path}/open.parquet"
        )
        commits.commit(epoch_id, path)

    stream = read_stream(spark, root, "log_pages", max_bytes=max_bytes)
    _run(stream.writeStream.foreachBatch(epoch), f"{folder}/checkpoint")
    done = commits.paths()
    if not done:
        return spark.createDataFrame([], _EMITTED_DDL)
    final_path = f"{folder}/final/{uuid.uuid4().hex}"
    run_meta, previous = runs_state(done, done, last(done, "open", _RUNS_DDL))
    rows, _ = settle(run_meta, last(done, "latest", _LATEST_DDL), previous, final=True)
    rows.write.mode("errorifexists").parquet(final_path)
    emitted = [spark.read.schema(_EMITTED_DDL).parquet(f"{p}/emitted.parquet") for p in done]
    return _union(emitted + [spark.read.schema(_EMITTED_DDL).parquet(final_path)]).select(
        "crawl_id", "campus", "page", "records"
    )


# ---- record counts ---------------------------------------------------------


def _without(rows: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` whose ``key`` is not among ``known``; nulls equal each other."""
    return rows.join(small(known.select(*key)), reduce(and_, [rows[c].eqNullSafe(known[c]) for c in key]), "left_anti")


def _in_steps(
    spark: SparkSession, root: str, folder: str, max_bytes: int, apply: Callable[[DataFrame, str, Callable[[str, str], DataFrame]], None]
) -> Callable[[str, str], DataFrame]:
    """Apply a job to the records that have landed, a micro-batch at a time.

    ``apply(records, path, stored)`` writes its tables below ``path``;
    ``stored(name, ddl)`` reads a table as all finished steps have written it.
    What a job has to remember is kept in such tables, not in the executors' memory.
    """
    commits = EpochCommits(spark, f"{folder}/epochs")

    def stored(name: str, ddl: str) -> DataFrame:
        paths = [f"{p}/{name}.parquet" for p in commits.paths()]
        return spark.read.schema(ddl).parquet(*paths) if paths else spark.createDataFrame([], ddl)

    def step(batch: DataFrame, epoch_id: int) -> None:
        if commits.done(epoch_id):
            return
        path = commits.new_dir(epoch_id)
        apply(batch, path, stored)
        commits.commit(epoch_id, path)

    _run(read_stream(spark, root, "log_records", max_bytes=max_bytes).writeStream.foreachBatch(step), f"{folder}/checkpoint")
    return stored


def stream_campus_counts(spark: SparkSession, root: str, out: str | None = None, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Running per-campus listings, distinct numbers and unnumbered listings.

    Each step counts the records and the numbers of a campus that no earlier step
    has seen, so copies that land again, in whatever file, add nothing.
    """
    folder = out or new_run_dir(spark, "stream_campus_counts")
    lookup = CampusLookup(read_table(spark, root, "campuses"), read_table(spark, root, "campus_codes"))

    def count(batch: DataFrame, path: str, stored: Callable[[str, str], DataFrame]) -> None:
        named = batch.select(*KEY, *[blank(c).alias(c) for c in ["campus", "campus_code", "incident_number"]])
        rows = resolve_campus(named, lookup).where("campus_id is not null").select(*KEY, F.col("campus_id").cast("long"), "incident_number")
        fresh = materialize(_without(rows.dropDuplicates(KEY), stored("records", _LISTED_DDL), KEY), f"{path}/records.parquet")
        number = ["campus_id", "incident_number"]
        numbers = _without(rows.where("incident_number != ''").select(*number).distinct(), stored("numbers", _LISTED_DDL), number)
        numbers = materialize(numbers, f"{path}/numbers.parquet")
        listed = fresh.groupBy("campus_id").agg(F.count(F.lit(1)).alias("listings"), F.count_if(F.col("incident_number") == "").alias("unnumbered"))
        counts = listed.join(numbers.groupBy("campus_id").agg(F.count(F.lit(1)).alias("numbers")), "campus_id", "full")
        filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ["listings", "numbers", "unnumbered"]]
        counts.select("campus_id", *filled).write.parquet(f"{path}/counts.parquet")

    counts = _in_steps(spark, root, folder, max_bytes, count)("counts", "campus_id bigint, listings bigint, numbers bigint, unnumbered bigint")
    return counts.groupBy("campus_id").agg(*[F.sum(c).alias(c) for c in ["listings", "numbers", "unnumbered"]])


def stream_new_offense_alerts(spark: SparkSession, root: str, out: str | None = None, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Offense codes seen in streamed records that the type table lacks, with first listing and reach.

    Each step counts the records that no earlier step has seen with a code.
    """
    folder = out or new_run_dir(spark, "stream_offense_alerts")
    known = small(read_table(spark, root, "offense_types").select("offense_code"))
    key = ["offense_code", *KEY]

    def alert(batch: DataFrame, path: str, stored: Callable[[str, str], DataFrame]) -> None:
        tokens = explode_offenses(batch).join(known, "offense_code", "left_anti").select(*key).distinct()
        fresh = materialize(_without(tokens, stored("listings", _TOKENS_DDL), key), f"{path}/listings.parquet")
        counts = fresh.groupBy("offense_code").agg(F.min(F.struct(*KEY)).alias("first"), F.count(F.lit(1)).alias("listings"))
        counts.select("offense_code", "first.*", "listings").write.parquet(f"{path}/alerts.parquet")

    alerts = _in_steps(spark, root, folder, max_bytes, alert)("alerts", f"{_TOKENS_DDL}, listings bigint")
    alerts = alerts.groupBy("offense_code").agg(F.min(F.struct(*KEY)).alias("first"), F.sum("listings").alias("listings"))
    return alerts.select("offense_code", F.col("first.batch_id").alias("first_batch_id"), F.col("first.seq").alias("first_seq"), "listings")


def stream_weekly_counts_late_rows(spark: SparkSession, root: str, out: str | None = None, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Weekly incidents per campus from the record stream, dropping listings that arrive too late.

    A batch's watermark is the latest report time of all earlier batches minus
    ``LATENESS_DAYS``; records reported before it are dropped and counted. Each
    step takes complete batches, keeps their latest report time, and remembers
    the numbers counted for a (campus, week), so a later listing adds nothing.
    """
    folder = out or new_run_dir(spark, "stream_weekly_counts")
    log = CommitLog(spark, f"{folder}/steps")
    lookup = CampusLookup(read_table(spark, root, "campuses"), read_table(spark, root, "campus_codes"))

    def stored(name: str, ddl: str) -> DataFrame:
        paths = [f"{r['path']}/{name}.parquet" for r in log.records()]
        return spark.read.schema(ddl).parquet(*paths) if paths else spark.createDataFrame([], ddl)

    def count(records: DataFrame, version: int) -> None:
        path = log.version_dir(version)
        rows = L.resolved_records(records, lookup, None, numbered=None).where("campus_id is not null")
        rows = rows.select("batch_id", F.col("campus_id").cast("long"), "incident_number", report_time("reported_datetime").alias("t")).where("t is not null")
        rows = materialize(rows, f"{path}/rows.parquet")
        earlier = stored("latest", _LATEST_TIME_DDL)
        latest = materialize(rows.groupBy("batch_id").agg(F.max("t").alias("latest")), f"{path}/latest.parquet")
        # One row per batch ever read, so the running maximum is small work.
        before = F.max("latest").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
        marks = earlier.unionByName(latest).groupBy("batch_id").agg(F.max("latest").alias("latest"))
        marks = marks.select("batch_id", (before - F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")).alias("mark"))
        tagged = rows.join(small(marks), "batch_id").select(
            "campus_id", F.to_date(F.date_trunc("week", "t")).alias("week"), "incident_number", F.coalesce(F.col("t") < F.col("mark"), F.lit(False)).alias("late")
        )
        kept = tagged.where("not late")
        key = ["campus_id", "week", "incident_number"]
        numbers = kept.where("incident_number != ''").select(*key).distinct().join(stored("numbers", _NUMBERS_DDL), key, "left_anti")
        numbers = materialize(numbers, f"{path}/numbers.parquet")
        counted = numbers.unionByName(kept.where("incident_number = ''").select(*key)).select("campus_id", "week", F.lit(1).alias("incidents"), F.lit(0).alias("late_dropped"))
        dropped = tagged.where("late").select("campus_id", "week", F.lit(0).alias("incidents"), F.lit(1).alias("late_dropped"))
        counts = counted.unionByName(dropped).groupBy("campus_id", "week").agg(F.sum("incidents").alias("incidents"), F.sum("late_dropped").alias("late_dropped"))
        counts.write.mode("errorifexists").parquet(f"{path}/counts.parquet")
        log.commit(version, path)

    WholeBatches(spark, folder, log, count).run(root, max_bytes)
    counts = stored("counts", "campus_id bigint, week date, incidents bigint, late_dropped bigint")
    return counts.groupBy("campus_id", "week").agg(F.sum("incidents").alias("incidents"), F.sum("late_dropped").alias("late_dropped"))


def stream_incident_feed(spark: SparkSession, root: str, out: str | None = None, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Announce each newly reported incident once, with memory that stays bounded however long the feed runs.

    A batch's limit is the latest export time up to and including it, minus
    ``LATENESS_DAYS``. Records reported before the limit are late: they are
    counted per batch and never announced. An incident is its number with its
    report time, so a corrected time is announced anew. The limit never falls,
    so each step remembers only announcements not older than it.
    """
    folder = out or new_run_dir(spark, "stream_incident_feed")
    log = CommitLog(spark, f"{folder}/steps")

    def state(name: str, ddl: str) -> DataFrame:
        latest = log.latest()
        return spark.read.schema(ddl).parquet(f"{latest['path']}/{name}.parquet") if latest else spark.createDataFrame([], ddl)

    def announce(records: DataFrame, version: int) -> None:
        path = log.version_dir(version)
        reached = state("reached", "scraped_at timestamp").agg(F.max("scraped_at")).first()[0]
        batches = records.groupBy("batch_id").agg(F.max("scraped_at").alias("scraped_at"))
        so_far = F.greatest(F.max("scraped_at").over(Window.orderBy("batch_id")), F.lit(reached).cast("timestamp"))
        # One row per batch of this step.
        limits = materialize(batches.select("batch_id", so_far.alias("reached"), (so_far - F.expr(f"INTERVAL {24 * LATENESS_DAYS} HOURS")).alias("limit")), f"{path}/limits.parquet")
        rows = records.where("incident_number != ''").select(
            *KEY, "incident_number", report_instant_utc("reported_datetime").alias("reported_at"), *[blank(c).alias(c) for c in _FEED_FIELDS]
        )
        rows = rows.where("reported_at is not null").join(small(limits), "batch_id").withColumn("late", F.col("reported_at") < F.col("limit"))
        late = rows.where("late").dropDuplicates(KEY).groupBy("batch_id").agg(F.count(F.lit(1)).alias("late_records"))
        late.write.mode("errorifexists").parquet(f"{path}/late_records.parquet")

        known = state("remembered", _ANNOUNCED_DDL)
        incident = ["incident_number", "reported_at"]
        first = rows.where("not late").groupBy(*incident).agg(F.min(F.struct(*KEY, *_FEED_FIELDS)).alias("first")).select(*incident, "first.*")
        fresh = materialize(first.join(known, incident, "left_anti"), f"{path}/announced.parquet")
        reached = limits.agg(F.max("reached").alias("scraped_at"))
        reached.write.mode("errorifexists").parquet(f"{path}/reached.parquet")
        current = limits.agg(F.max("limit")).first()[0]
        remembered = known.unionByName(fresh.select(*incident)).where(F.col("reported_at") >= F.lit(current))
        remembered.write.mode("errorifexists").parquet(f"{path}/remembered.parquet")
        log.commit(version, path)

    WholeBatches(spark, folder, log, announce).run(root, max_bytes)
    paths = [f"{r['path']}/announced.parquet" for r in log.records()]
    ddl = f"{_ANNOUNCED_DDL}, batch_id bigint, seq bigint, campus string, nature_of_incident string, location string"
    return spark.read.schema(ddl).parquet(*paths) if paths else spark.createDataFrame([], ddl)


# ---- DuckDB reference SQL (final results once the whole stream has arrived) --

_RESOLVED = f"""{RECORDS_CTE}, {RESOLVE_CTE.format(campuses="campuses")},
ok AS (SELECT * FROM res WHERE campus_id IS NOT NULL)"""

CAMPUS_COUNTS_SQL = f"""WITH {_RESOLVED}
SELECT campus_id, count(*) AS listings, count(DISTINCT nullif(incident_number, '')) AS numbers,
       count(*) FILTER (WHERE incident_number = '') AS unnumbered
FROM ok GROUP BY campus_id"""

NEW_OFFENSE_ALERTS_SQL = f"""WITH {RECORDS_CTE},
parts AS (
  SELECT batch_id, seq, u.pos AS pos, {strip("u.part")} AS code
  FROM recs, unnest(string_split(offenses, chr(10))) WITH ORDINALITY AS u(part, pos)
),
tokens AS (SELECT * FROM parts WHERE length(code) BETWEEN 1 AND 200 AND code NOT IN (SELECT offense_code FROM offense_types))
SELECT code AS offense_code, arg_min(batch_id, (batch_id, seq, pos)) AS first_batch_id,
       arg_min(seq, (batch_id, seq, pos)) AS first_seq, count(DISTINCT (batch_id, seq)) AS listings
FROM tokens GROUP BY code"""

WEEKLY_COUNTS_SQL = f"""WITH {_RESOLVED},
t AS (SELECT batch_id, campus_id, incident_number, {report_ts("reported_datetime")} AS ts FROM ok),
timed AS (SELECT * FROM t WHERE ts IS NOT NULL),
b AS (SELECT batch_id, max(ts) AS bt FROM timed GROUP BY batch_id),
w AS (
  SELECT batch_id, max(bt) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {LATENESS_DAYS} DAYS AS wm
  FROM b
),
tagged AS (
  SELECT timed.*, coalesce(ts < w.wm, false) AS late, CAST(date_trunc('week', ts) AS DATE) AS week
  FROM timed JOIN w USING (batch_id)
)
SELECT campus_id, week,
       count(DISTINCT nullif(incident_number, '')) FILTER (WHERE NOT late) + count(*) FILTER (WHERE NOT late AND incident_number = '') AS incidents,
       count(*) FILTER (WHERE late) AS late_dropped
FROM tagged GROUP BY campus_id, week"""

# The rules of stream_incident_feed over all records at once.
INCIDENT_FEED_SQL = f"""WITH {RECORDS_CTE},
b AS (SELECT batch_id, max(scraped_at) AS reached FROM recs GROUP BY batch_id),
limits AS (SELECT batch_id, max(reached) OVER (ORDER BY batch_id) - INTERVAL {24 * LATENESS_DAYS} HOURS AS lim FROM b),
timed AS (SELECT *, {report_ts("reported_datetime")} AT TIME ZONE 'UTC' AS reported_at FROM recs WHERE incident_number <> '')
SELECT incident_number, reported_at, batch_id, seq, campus, nature_of_incident, location
FROM timed JOIN limits USING (batch_id) WHERE reported_at >= lim
QUALIFY row_number() OVER (PARTITION BY incident_number, reported_at ORDER BY batch_id, seq) = 1"""
