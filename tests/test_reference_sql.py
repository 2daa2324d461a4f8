"""Each job against its DuckDB reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.plans import analysis, cleanup, corrections, history, load, repair, reports, safety
from tests.conftest import assert_same_rows, duck, table_root

CASES = {
    "resolve_campus_records": (load.resolve_campus_records, load.RESOLVED_CAMPUS_SQL),
    "unresolved_records": (load.unresolved_records, load.UNRESOLVED_GROUPS_SQL),
    "read_validate_records": (load.read_validate_records, load.VALIDATED_RECORDS_SQL),
    "split_occurred": (load.split_occurred, load.SPLIT_OCCURRED_SQL),
    "explode_offenses": (load.explode_offenses, load.EXPLODED_OFFENSES_SQL),
    "seed_campuses": (load.seed_campuses, load.SEEDED_CAMPUSES_SQL),
    "first_per_number": (load.first_per_number, load.FIRST_LISTINGS_SQL),
    "new_incidents": (load.new_incidents, load.NEW_INCIDENT_RECORDS_SQL),
    "load_records_batch": (load.load_records_batch, load.LOADED_INCIDENTS_SQL),
    "upsert_offense_types": (load.upsert_offense_types, load.UPSERTED_OFFENSE_TYPES_SQL),
    "link_offenses": (load.link_offenses, load.NEW_LINKS_SQL),
    "load_outcomes": (load.load_outcomes, load.LOAD_OUTCOMES_SQL),
    "first_warehouse_load": (load.first_warehouse_load, load.FIRST_LOAD_SQL),
    "incident_history": (history.incident_history, history.LISTING_VERSIONS_SQL),
    "repair_warehouse": (repair.repair_warehouse, repair.REPAIRED_INCIDENTS_SQL),
    "export_analysis_dataset": (repair.export_analysis_dataset, repair.ANALYSIS_ROWS_SQL),
    "apply_latest_listings": (corrections.apply_latest_listings, corrections.CORRECTED_INCIDENTS_SQL),
    "recover_incident_numbers": (corrections.recover_incident_numbers, corrections.RECOVERED_NUMBERS_SQL),
    "standardize_offenses": (corrections.standardize_offenses, corrections.STANDARD_OFFENSES_SQL),
    "publish_private_counts": (corrections.publish_private_counts, corrections.PRIVATE_COUNTS_SQL),
    "near_repeat_incidents": (safety.near_repeat_incidents, safety.NEAR_REPEATS_SQL),
    "weekly_incident_spikes": (safety.weekly_incident_spikes, safety.WEEKLY_SPIKES_SQL),
    "simultaneous_incidents": (safety.simultaneous_incidents, safety.UNDER_WAY_SQL),
    "yearly_safety_report": (safety.yearly_safety_report, safety.YEARLY_TOTALS_SQL),
    "incidents_full": (reports.incidents_full, reports.INCIDENTS_FULL_SQL),
    "offense_list": (reports.offense_list, reports.OFFENSE_LIST_SQL),
    "incidents_by_campus": (reports.incidents_by_campus, reports.INCIDENTS_BY_CAMPUS_SQL),
    "incidents_by_campus_chronological": (
        reports.incidents_by_campus_chronological,
        reports.INCIDENTS_BY_CAMPUS_CHRONOLOGICAL_SQL,
    ),
    "offense_frequency": (reports.offense_frequency, reports.OFFENSE_FREQUENCY_SQL),
    "top_campuses": (reports.top_campuses, reports.TOP_CAMPUSES_SQL),
    "top_offenses": (reports.top_offenses, reports.TOP_OFFENSES_SQL),
    "recent_incidents": (reports.recent_incidents, reports.RECENT_INCIDENTS_SQL),
    "recent_incidents_chronological": (reports.recent_incidents_chronological, reports.RECENT_INCIDENTS_CHRONOLOGICAL_SQL),
    "summary_counts": (reports.summary_counts, reports.SUMMARY_COUNTS_SQL),
    "repoint_incidents": (cleanup.repoint_incidents, cleanup.REPOINTED_INCIDENTS_SQL),
    "drop_alias_campuses": (cleanup.drop_alias_campuses, cleanup.CANONICAL_CAMPUSES_SQL),
    "orphan_incidents": (cleanup.orphan_incidents, cleanup.ORPHAN_COUNTS_SQL),
    "cleanup_audit": (cleanup.cleanup_audit, cleanup.CLEANUP_AUDIT_SQL),
    "campus_list": (cleanup.campus_list, cleanup.CAMPUS_LIST_SQL),
    "code_fix_audit": (cleanup.code_fix_audit, cleanup.CODE_FIX_AUDIT_SQL),
    "clean_warehouse": (cleanup.clean_warehouse, cleanup.CLEANED_INCIDENTS_SQL),
    "reported_between": (analysis.reported_between, analysis.REPORTED_BETWEEN_SQL),
    "select_campus": (analysis.select_campus, analysis.SELECTED_CAMPUS_INCIDENTS_SQL),
    "locations_dimension": (analysis.locations_dimension, analysis.LOCATIONS_SQL),
    "incident_trend": (analysis.incident_trend, analysis.INCIDENT_TREND_SQL),
    "offense_trend": (analysis.offense_trend, analysis.OFFENSE_TREND_SQL),
    "location_trend": (analysis.location_trend, analysis.LOCATION_TREND_SQL),
    "campus_comparison": (analysis.campus_comparison, analysis.CAMPUS_COMPARISON_SQL),
    "hour_of_day_profile": (analysis.hour_of_day_profile, analysis.HOUR_OF_DAY_SQL),
    "report_lag_by_campus": (analysis.report_lag_by_campus, analysis.REPORT_LAG_SQL),
    "yearly_change_by_campus": (analysis.yearly_change_by_campus, analysis.YEARLY_CHANGE_SQL),
    "offense_cooccurrence": (analysis.offense_cooccurrence, analysis.OFFENSE_PAIRS_SQL),
    "conflicting_listings": (analysis.conflicting_listings, analysis.CONFLICTING_LISTINGS_SQL),
    "incident_revisions": (analysis.incident_revisions, analysis.INCIDENT_REVISIONS_SQL),
    "listing_delay_by_campus": (analysis.listing_delay_by_campus, analysis.LISTING_DELAY_SQL),
    "offense_code_variants": (analysis.offense_code_variants, analysis.OFFENSE_CODE_VARIANTS_SQL),
    "repeated_unnumbered_incidents": (analysis.repeated_unnumbered_incidents, analysis.REPEATED_UNNUMBERED_SQL),
    "warehouse_integrity_check": (analysis.warehouse_integrity_check, analysis.INTEGRITY_VIOLATIONS_SQL),
    "late_listings_by_batch": (analysis.late_listings_by_batch, analysis.LATE_LISTINGS_SQL),
    "alias_code_usage": (analysis.alias_code_usage, analysis.ALIAS_CODE_USAGE_SQL),
    "incident_number_anomalies": (analysis.incident_number_anomalies, analysis.NUMBER_ANOMALIES_SQL),
    "records_in_window": (analysis.records_in_window, analysis.RECORDS_IN_WINDOW_SQL),
    "warehouse_summary_report": (reports.warehouse_summary_report, reports.SUMMARY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    root = table_root(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize(
    "start,end",
    [(dt.date(2022, 1, 1), dt.date(2023, 12, 31)), (dt.date(2023, 6, 1), None), (None, dt.date(2021, 3, 31))],
)
def test_reported_between_bounds(spark, start, end):
    root = table_root("sf0.01")
    assert_same_rows(analysis.reported_between(spark, root, start, end), duck(root), analysis.reported_between_sql(start, end))


@pytest.mark.parametrize("text", ["mar", "GLEN", "lake", "Marlow Ctr", "zzz"])
def test_select_campus_text(spark, text):
    root = table_root("odd")
    assert_same_rows(analysis.select_campus(spark, root, text), duck(root), analysis.selected_campus_sql(text))
