"""The periodic refresh: pages to records, load, cleanup, reports and exports in one run."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import cleanup as C
from blotter.operators import load as L
from blotter.operators import reports as O
from blotter.plans.collect import collected_records
from blotter.plans.common import latest_scrape_text
from blotter.sources import sinks
from blotter.sources.storage import CommitLog, materialize, new_run_dir
from blotter.sources.versions import append_delta, committed_warehouse
from blotter.sources.tables import read_table, read_warehouse


def refresh(spark: SparkSession, root: str, out: str, as_of: dt.date | None = None, loaded_at: str | None = None) -> dict[str, DataFrame]:
    """Run every stage over the inputs under ``root``; everything lands under ``out``.

    A later run into the same ``out`` loads on top of the warehouse that the
    earlier ones left there. What belongs to one run has a folder below runs/.

    Stages: collect records from archived pages (written as JSON), load them
    into a new warehouse version, clean alias campuses (snapshot, raw CSVs,
    cleaned version, CSVs, publication) and build the summary report.
    """
    run = f"{out}/runs/{uuid.uuid4().hex}"
    pages = read_table(spark, root, "log_pages")
    codes = read_table(spark, root, "campus_codes")
    records = collected_records(spark, pages, read_table(spark, root, "campus_catalogue"), codes, f"{run}/collect_work", as_of)
    records = materialize(records, f"{run}/records.parquet")
    sinks.write_records_json(records, f"{run}/records.json")

    stamp = loaded_at or _pages_time(spark, pages)
    log = CommitLog(spark, f"{out}/warehouse")
    before = committed_warehouse(spark, root, log)
    loaded = L.load_batch(records, before, codes, stamp, f"{run}/load_work")
    loaded_path = append_delta(spark, log, before, loaded)

    # Cleanup works on the committed warehouse plus the alias map from the inputs.
    aliases = read_table(spark, root, "code_aliases")
    wh = committed_warehouse(spark, root, log)
    sinks.snapshot(spark, {**wh.as_dict(), "log_records": records}, f"{run}/snapshot")
    sinks.export_csv(spark, wh.as_dict(), f"{run}/raw_csv", suffix="_raw")
    cleaned = {
        "campuses": C.drop_alias_campuses(wh.campuses, aliases),
        "incidents": C.cleaned_incidents(wh.incidents, wh.campuses, aliases),
        "offense_types": wh.offense_types,
        "incident_offenses": wh.incident_offenses,
    }
    clean_path = sinks.publish(spark, cleaned, f"{out}/cleaned", note="cleanup")
    clean = read_warehouse(spark, clean_path)
    sinks.export_csv(spark, clean.as_dict(), f"{run}/csv")
    sinks.publish(spark, clean.as_dict(), f"{out}/published")

    full = O.incidents_full(clean.incidents, clean.campuses, clean.offense_types, clean.incident_offenses)
    report = O.summary_report(
        O.summary_counts(clean.incidents, clean.offense_types),
        O.top_campuses(O.incidents_by_campus(clean.incidents, clean.campuses)),
        O.top_offenses(O.offense_frequency(clean.incident_offenses, clean.offense_types)),
        O.recent_incidents(full),
    )
    report.coalesce(1).write.mode("errorifexists").parquet(f"{run}/summary_report.parquet")
    return {
        "summary_report": spark.read.parquet(f"{run}/summary_report.parquet"),
        "outcomes": spark.read.parquet(f"{loaded_path}/load_outcomes.parquet"),
        "cleanup_audit": C.cleanup_audit(wh.incidents, wh.campuses, aliases),
    }


def _pages_time(spark: SparkSession, pages: DataFrame) -> str:
    return latest_scrape_text(spark, pages.withColumnRenamed("fetched_at", "scraped_at"))


def end_to_end_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole refresh and return its summary report."""
    return refresh(spark, root, out or new_run_dir(spark, "refresh"))["summary_report"]

