"""A synthetic hospital dataset small enough to calculate every expected result by hand."""

from datetime import date

from tests.support.rows import RowsByTable

LOAD_DATE = date(2025, 3, 1)

SMALL_HOSPITAL: RowsByTable = {
    "specialties": [
        (1, "Cardiology", "CARD"),
        (2, "Cardiology", "CARD"),
        (3, "Oncology", "ONC"),
    ],
    "departments": [(1, "Main", 1, 10)],
    "providers": [
        (11, "Ann", "Ash", "MD", 1, 1),
        (12, "Bo", "Birch", "DO", 2, 1),
        (13, "Cy", "Cedar", "NP", 3, 1),
    ],
    "patients": [
        (1, "Di", "Dale", "2000-02-29", "F", "M1"),
        (2, "Ed", "Elm", "1955-06-01", None, "M2"),
    ],
    "diagnosis_codes": [(1, "I10", "One"), (2, "E11", "Two")],
    "procedure_codes": [(1, "93000", "One"), (2, "80053", "Two")],
    "encounters": [
        # Two diagnoses, two procedures and two claims with equal amounts.
        (1, 1, 11, "Inpatient", "2025-01-01 08:00", "2025-01-05 10:00", 1),
        # One return visit on the day of discharge, and another exactly 720 hours after discharge.
        (2, 1, 12, "ER", "2025-01-05 18:00", "2025-01-05 20:00", 1),
        (3, 1, 12, "Outpatient", "2025-02-04 10:00", "2025-02-04 11:00", 1),
        # A duplicate diagnosis link, and a return visit 30 calendar days (but 726 hours) after discharge.
        (4, 2, 13, "Inpatient", "2025-01-10 09:00", "2025-01-12 09:00", 1),
        (5, 2, 13, "ER", "2025-02-11 15:00", "2025-02-11 16:00", 1),
        # A stay that starts at midnight and has no discharge date.
        (6, 2, 11, "Inpatient", "2025-04-01 00:00", None, 1),
    ],
    "encounter_diagnoses": [(1, 1, 1, 1), (2, 1, 2, 2), (3, 4, 1, 1), (4, 4, 1, 3)],
    "encounter_procedures": [
        (1, 1, 1, "2025-01-02"),
        (2, 1, 2, "2025-01-03"),
        (3, 4, 1, "2025-01-11"),
    ],
    "billing": [
        (1, 1, "150", "100", "2025-02-01", "Paid"),
        (2, 1, "150", "100", "2025-02-02", "Paid"),
        (3, 4, "80", "50", "2025-01-20", "Denied"),
    ],
}


def upsert_small_hospital(**rows_by_table: list[tuple]) -> RowsByTable:
    """Return a copy of ``SMALL_HOSPITAL`` with the given rows upserted by id."""
    return {
        table_name: list(
            {
                row[0]: row for row in [*base_rows, *rows_by_table.get(table_name, [])]
            }.values()
        )
        for table_name, base_rows in SMALL_HOSPITAL.items()
    }
