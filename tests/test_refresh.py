from datetime import date

import pytest
from tests.support.rows import (
    to_multiset,
    make_change_row,
    create_df,
    production,
    write_input_tables,
)
from tests.support.small_hospital import LOAD_DATE, SMALL_HOSPITAL
from wardhouse.plans import jobs
from wardhouse.plans.bridges import Bridge
from wardhouse.plans.state import LoadState
from wardhouse.schema.production import (
    BILLING,
    CHANGE_FEED,
    DIAGNOSIS_CODES,
    ENCOUNTERS,
    PATIENTS,
    PROVIDERS,
    SPECIALTIES,
)
from wardhouse.schema.star import DIM_SPECIALTY
from wardhouse.workspace import get_loaded_warehouse


def create_march_change_feed(spark, *changes):
    """Build a change feed from (March 2025 load day, table, row) tuples, each timestamped the day before its load."""
    rows = [
        make_change_row(
            change_id, table, f"2025-03-{day - 1:02} 12:00", date(2025, 3, day), row
        )
        for change_id, (day, table, row) in enumerate(changes)
    ]
    return create_df(spark, CHANGE_FEED, rows)


def test_refresh_after_reload_skips_superseded_changes(spark, tmp_path):
    def make_billing_change(change_id, changed_at, load_date, allowed_amount):
        return make_change_row(
            change_id,
            BILLING,
            changed_at,
            load_date,
            (3, 4, "80", allowed_amount, "2025-01-20", "Paid"),
        )

    feed = [
        make_billing_change(1, "2025-11-30 23:59", "2025-12-01", "60"),
        *[make_billing_change(2, "2025-11-20 08:00", "2025-12-09", "55")] * 2,
        make_billing_change(3, "2025-12-01 00:00", "2025-12-02", "70"),
    ]
    facts_df = jobs.refresh_after_reload(
        spark, write_input_tables(tmp_path, {**SMALL_HOSPITAL, "source_changes": feed})
    )
    columns = (
        "encounter_id",
        "reloaded_allowed_amount",
        "total_allowed_amount",
        "overtaken_changes",
    )
    assert to_multiset(
        facts_df.filter("encounter_id IN (1, 4)"), *columns
    ) == to_multiset([(1, 200, 200, 0), (4, 60, 70, 1)])


def test_fact_refresh_does_not_rebuild_bridge_tables(spark, awkward, monkeypatch):
    get_loaded_warehouse(spark, awkward)
    monkeypatch.delattr(Bridge, "build")
    assert jobs.fact_refresh(spark, awkward).count() > 0


def test_repeating_initial_load_does_not_advance_watermarks():
    initial_state = LoadState().after_full_load(LOAD_DATE)
    assert initial_state.after_full_load(LOAD_DATE) == initial_state
    assert (initial_state.changes_through, initial_state.written_from) == (None, None)
