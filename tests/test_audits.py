"""Rule tests for the listing audits on small hand-built records (all invented)."""

from __future__ import annotations

import datetime as dt

from blotter.functions.codes import fold_code_text
from blotter.plans import analysis
from tests.builders import record, write_root


def test_fold_code_text():
    assert fold_code_text("Théft - Retail") == "theft retail"
    assert fold_code_text("THEFT/RETAIL") == "theft retail"
    assert fold_code_text("  theft  retail ") == "theft retail"
    assert fold_code_text("Arson") != fold_code_text("Arsons")


def test_incident_revisions_against_first_listing(spark, tmp_path):
    later = dt.datetime(2025, 1, 8, 12, 0, 0)
    rows = [
        record(1, "Marlow Central", "MC", "24MC001", "12/31/2024 11:00 PM", "a", "THEFT\nTRESPASS"),
        # Exact copy of the first listing in the same batch: not a revision.
        record(1, "Marlow Central", "MC", "24MC001", "12/31/2024 11:00 PM", "a", "THEFT\nTRESPASS"),
        # Same codes in another order and with a repeat: still the same set.
        record(2, "Marlow Central", "MC", "24MC001", "12/31/2024 11:00 PM", "a", "TRESPASS\nTHEFT\n THEFT", batch_id=2),
        # Offense added and one dropped, time changed.
        record(3, "Marlow Central", "MC", "24MC001", "12/31/2024 11:30 PM", "a", "THEFT\nARSON", batch_id=3),
        # Listed once only: no row.
        record(4, "Marlow Central", "MC", "24MC002", "01/02/2025 08:00 AM", "a", "FRAUD"),
        # Unnumbered listings are never compared.
        record(5, "Ashford", "ASH", "", "01/04/2025 10:00 AM", "", "THEFT"),
        record(6, "Ashford", "ASH", "", "01/04/2025 10:00 AM", "", "ARSON"),
    ]
    rows = [r[:-1] + (later,) if r[0] == 3 else r for r in rows]
    root = write_root(spark, str(tmp_path / "root"), log_records=rows)
    out = [r.asDict() for r in analysis.incident_revisions(spark, root).collect()]
    assert out == [
        {
            "incident_number": "24MC001",
            "listings": 3,
            "revised": 1,
            "nature_changed": False,
            "location_changed": False,
            "times_changed": True,
            "offenses_added": ["ARSON"],
            "offenses_dropped": ["TRESPASS"],
            "first_batch": 1,
            "last_batch": 3,
        }
    ]


def test_listing_delay_uses_first_listing_and_first_export(spark, tmp_path):
    first_export = dt.datetime(2025, 1, 1, 5, 0, 0)
    rows = [
        record(1, "Marlow Central", "MC", "24MC001", "12/31/2024 11:00 PM", "", "THEFT", batch_id=2),
        record(1, "Marlow Central", "MC", "24MC001", "12/31/2024 10:00 PM", "", "THEFT", batch_id=1),
        # Unreadable report time: left out.
        record(2, "Marlow Central", "MC", "24MC002", "TBD", "", "THEFT", batch_id=1),
    ]
    rows = [r[:-1] + (first_export,) if r[0] == 1 else r for r in rows]
    root = write_root(spark, str(tmp_path / "root"), log_records=rows)
    out = [r.asDict() for r in analysis.listing_delay_by_campus(spark, root).collect()]
    assert out == [
        {"campus_name": "Marlow Central", "incidents": 1, "mean_delay_hours": 7.0, "max_delay_hours": 7.0, "over_7_days": 0}
    ]
