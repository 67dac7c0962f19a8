"""Test that quality checks report every error injected into the small hospital extract, with no false positives."""

from tests.support.rows import to_multiset, production
from tests.support.small_hospital import upsert_small_hospital
from wardhouse.quality.production import check_chronology, check_double_entries


def test_reports_chronology_violations_including_same_day_discharge_before_admission(
    spark,
):
    source = upsert_small_hospital(
        encounters=[
            (7, 1, 11, "ER", "2025-02-10 18:00", "2025-02-10 09:00", 1),
            (8, 1, 11, "ER", "2025-02-10 18:00", "2025-02-08 23:00", 1),
            (9, 1, 11, "ER", "2000-02-29 18:00", "2000-02-29 18:00", 1),
            (10, 1, 11, "ER", "2000-02-28 18:00", None, 1),
        ],
        # A procedure or claim on the admission date is valid regardless of the admission time.
        encounter_procedures=[(4, 2, 1, "2025-01-05"), (5, 2, 1, "2025-01-06")],
        billing=[
            (4, 2, "1", "1", "2025-01-05", "Paid"),
            (5, 2, "1", "1", "2025-01-02", "Paid"),
        ],
    )
    assert to_multiset(check_chronology(production(spark, source))) == to_multiset(
        [
            ("encounters", 7, "discharge_before_admission", 0),
            ("encounters", 8, "discharge_before_admission", 2),
            ("encounters", 10, "admission_before_birth", 1),
            ("encounter_procedures", 5, "discharge_before_procedure", 1),
            ("billing", 5, "claim_before_admission", 3),
        ]
    )


def test_detects_duplicates_with_null_fields(spark):
    undated_encounter = (11, "ER", None, None, 1)
    pending_claim = (2, "10", None, None, "Pending")
    null_fields = [None] * 5
    source = upsert_small_hospital(
        encounters=[
            (7, None, *undated_encounter),
            (8, None, *undated_encounter),
            (9, 1, *undated_encounter),
        ],
        billing=[
            (4, *pending_claim),
            (5, *pending_claim),
            (6, *null_fields),
            (7, *null_fields),
        ],
    )
    expected = [("encounters", 8, 7), ("billing", 5, 4), ("billing", 7, 6)]
    assert to_multiset(check_double_entries(production(spark, source))) == to_multiset(
        expected
    )
