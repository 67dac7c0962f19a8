"""Synthetic hospital data that exercises the edge cases the schema allows.

Values are drawn from small pools so that duplicates, ties and boundary values are common. Any column except the id
can be null, foreign keys may be orphaned or reference rows that exist only in the change feed, and ids include zero,
negative and extreme values.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

from tests.support.rows import RowsByTable
from wardhouse.schema.production import CHANGE_FEED, PRODUCTION_TABLES
from wardhouse.schema.table import Table

ROW_COUNTS = {
    "specialties": 7,
    "departments": 4,
    "providers": 9,
    "patients": 14,
    "diagnosis_codes": 9,
    "procedure_codes": 9,
    "encounters": 220,
    "encounter_diagnoses": 800,
    "encounter_procedures": 500,
    "billing": 300,
}

NAMES = ["Ada", "ADA ", "Émile", "émile", "Noor", "", "Ada Noor", "x" * 101]
AMOUNTS = [
    "100.00",
    "100.00",
    "0.01",
    "-33.34",
    "0.00",
    "12.50",
    "9999999999.99",
    "-0.05",
]
COLUMN_VALUES = {
    "specialty_name": ["Heart", "heart", "Heart ", "Unknown", "Ｌung", "🫁"],
    "specialty_code": ["H", "h", "", "A-VERY-LONG-CODE"],
    "department_name": ["East", "West", "Unknown"],
    "floor": [-1, 2],
    "capacity": [0, -2, 1, 7, 2_000_000_000],
    "first_name": NAMES,
    "last_name": NAMES,
    "credential": ["MD", "md", "NP"],
    "date_of_birth": [
        "2007-10-01",
        "2007-10-02",
        "1960-10-20",
        "1985-11-30",
        "2000-02-29",
        "1900-01-01",
        "2031-05-05",
    ],
    "gender": ["F", "M", "", "FF"],
    "mrn": ["", "r1", *(f"R{number}" for number in range(40))],
    "icd10_code": ["A1", "A1", "a1", "B2", "C3", "D4", "", "É5"],
    "icd10_description": ["Ache", "y" * 201],
    "cpt_code": ["001", "001", "01", "1", "2", "3", "4", "5"],
    "cpt_description": ["Scan", "🩻" * 200],
    "encounter_type": ["Inpatient"] * 6
    + ["Outpatient", "ER", "ER ", "inpatient", "Unknown", ""],
    "diagnosis_sequence": [1, 1, 2, 0],
    "claim_amount": AMOUNTS,
    "allowed_amount": AMOUNTS,
    "claim_status": ["Paid", "Denied", "denied", "Adjusted", "Pending"],
}

# Event times fall at fixed intervals spanning the change feed's load dates and the end of daylight saving time.
FIRST_EVENT = datetime(2025, 9, 2)
FIRST_CHANGE = datetime(2025, 10, 1)
OUTLIER_EVENT_TIMES = [
    "1899-12-31 23:00",
    "1969-12-31 12:00",
    "2024-03-10 02:30",
    "2040-02-29 00:00",
]
TIMESTAMP_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(hours=12),
    timedelta(microseconds=1),
    timedelta(days=1),
]


def generate_edge_case_hospital(seed: int) -> RowsByTable:
    """Generate rows for the ten production tables and the change feed."""
    rng = Random(seed)
    ids_by_column = {
        table.id: _ids(ROW_COUNTS[table.name]) for table in PRODUCTION_TABLES
    }

    def generate_timestamp() -> datetime:
        if rng.random() < 0.02:
            return datetime.fromisoformat(rng.choice(OUTLIER_EVENT_TIMES))
        return (
            FIRST_EVENT
            + timedelta(days=5 * rng.randrange(26))
            + rng.choice(TIMESTAMP_OFFSETS)
        )

    def generate_value(column: str) -> object:
        if rng.random() < 0.08:
            return None
        if column in ids_by_column:
            return rng.choice([*ids_by_column[column], 404_404])
        if column in COLUMN_VALUES:
            return rng.choice(COLUMN_VALUES[column])
        return (
            generate_timestamp()
            if CHANGE_FEED.types[column] == "timestamp_ntz"
            else generate_timestamp().date()
        )

    rows_by_table = {
        table.name: [
            (row_id, *map(generate_value, list(table.columns)[1:]))
            for row_id in ids_by_column[table.id][: ROW_COUNTS[table.name]]
        ]
        for table in PRODUCTION_TABLES
    }
    changes = []
    for table in PRODUCTION_TABLES:
        changes += _generate_changes(
            rng,
            table,
            rows_by_table[table.name],
            ids_by_column[table.id],
            generate_value,
        )
    rng.shuffle(changes)
    changes_with_ids = [
        {"change_id": change_id, **change}
        for change_id, change in enumerate(changes, start=-5)
    ]
    feed_rows = [
        tuple(change[column] for column in CHANGE_FEED.columns)
        for change in changes_with_ids
    ]
    return {
        **rows_by_table,
        CHANGE_FEED.name: feed_rows + rng.sample(feed_rows, len(feed_rows) // 10),
    }


def _ids(row_count: int) -> list[int]:
    """Return the ids in a table's initial extract, followed by ids that exist only in the change feed."""
    return [0, -(2**63), 2**63 - 1, -1, *range(1, row_count + row_count // 5 - 1)]


def _generate_changes(
    rng: Random,
    table: Table,
    rows: list[tuple],
    ids: list[int],
    generate_value: Callable[[str], object],
) -> list[dict]:
    """Generate changes that mostly update one or two columns of a row, with random values in other tables' columns."""
    rows_by_id = {row[0]: dict(zip(table.columns, row, strict=True)) for row in rows}
    changes = []
    for _ in range(max(len(rows) // 2, 3 * min(len(rows), 15))):
        row_id = rng.choice(ids)
        random_values = {
            column: generate_value(column) for column in list(CHANGE_FEED.columns)[4:]
        }
        unchanged_values = {
            column: value
            for column, value in rows_by_id.get(row_id, {}).items()
            if rng.random() < 0.75
        }
        update_date = FIRST_CHANGE + timedelta(
            days=5 * rng.randrange(15), hours=rng.choice([0, 23])
        )
        changes.append(
            random_values
            | unchanged_values
            | {
                table.id: None if rng.random() < 0.03 else row_id,
                "source_table": (
                    table.name.upper() if rng.random() < 0.03 else table.name
                ),
                "update_date": update_date,
                "load_date": update_date.date()
                + timedelta(days=rng.choice([1, 1, 1, 6, 21])),
            }
        )
    return changes
