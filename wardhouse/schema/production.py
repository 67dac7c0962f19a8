"""Schemas for the ten normalised production tables, the change feed and SQL dump lines.

``required`` lists the columns that the warehouse needs to be non-null; production enforces this only for the id.
"""

from wardhouse.schema.table import Table

# Values of encounters.encounter_type. Matching is exact, so a variant spelling is treated as a separate type.
INPATIENT = "Inpatient"
OUTPATIENT = "Outpatient"
EMERGENCY = "ER"

# Values of billing.claim_status for adjudicated claims.
PAID = "Paid"
ADJUSTED = "Adjusted"
DENIED = "Denied"

SPECIALTIES = Table(
    "specialties",
    {
        "specialty_id": "bigint",
        "specialty_name": "varchar(100)",
        "specialty_code": "varchar(10)",
    },
    unique=(("specialty_code",),),
)

DEPARTMENTS = Table(
    "departments",
    {
        "department_id": "bigint",
        "department_name": "varchar(100)",
        "floor": "int",
        "capacity": "int",
    },
)

PROVIDERS = Table(
    "providers",
    {
        "provider_id": "bigint",
        "first_name": "varchar(100)",
        "last_name": "varchar(100)",
        "credential": "varchar(20)",
        "specialty_id": "bigint",
        "department_id": "bigint",
    },
    required=("specialty_id",),
    references={"specialty_id": SPECIALTIES, "department_id": DEPARTMENTS},
)

PATIENTS = Table(
    "patients",
    {
        "patient_id": "bigint",
        "first_name": "varchar(100)",
        "last_name": "varchar(100)",
        "date_of_birth": "date",
        "gender": "varchar(1)",
        "mrn": "varchar(20)",
    },
    unique=(("mrn",),),
)

DIAGNOSIS_CODES = Table(
    "diagnosis_codes",
    {
        "diagnosis_id": "bigint",
        "icd10_code": "varchar(10)",
        "icd10_description": "varchar(200)",
    },
)

PROCEDURE_CODES = Table(
    "procedure_codes",
    {
        "procedure_id": "bigint",
        "cpt_code": "varchar(10)",
        "cpt_description": "varchar(200)",
    },
)

ENCOUNTERS = Table(
    "encounters",
    {
        "encounter_id": "bigint",
        "patient_id": "bigint",
        "provider_id": "bigint",
        "encounter_type": "varchar(50)",
        "encounter_date": "timestamp_ntz",
        "discharge_date": "timestamp_ntz",
        "department_id": "bigint",
    },
    required=(
        "encounter_date",
        "patient_id",
        "provider_id",
        "department_id",
        "encounter_type",
    ),
    references={
        "patient_id": PATIENTS,
        "provider_id": PROVIDERS,
        "department_id": DEPARTMENTS,
    },
)

ENCOUNTER_DIAGNOSES = Table(
    "encounter_diagnoses",
    {
        "encounter_diagnosis_id": "bigint",
        "encounter_id": "bigint",
        "diagnosis_id": "bigint",
        "diagnosis_sequence": "int",
    },
    unique=(("encounter_id", "diagnosis_id"),),
    required=("encounter_id", "diagnosis_id"),
    references={"encounter_id": ENCOUNTERS, "diagnosis_id": DIAGNOSIS_CODES},
)

ENCOUNTER_PROCEDURES = Table(
    "encounter_procedures",
    {
        "encounter_procedure_id": "bigint",
        "encounter_id": "bigint",
        "procedure_id": "bigint",
        "procedure_date": "date",
    },
    unique=(("encounter_id", "procedure_id"),),
    required=("encounter_id", "procedure_id"),
    references={"encounter_id": ENCOUNTERS, "procedure_id": PROCEDURE_CODES},
)

BILLING = Table(
    "billing",
    {
        "billing_id": "bigint",
        "encounter_id": "bigint",
        "claim_amount": "decimal(12,2)",
        "allowed_amount": "decimal(12,2)",
        "claim_date": "date",
        "claim_status": "varchar(50)",
    },
    references={"encounter_id": ENCOUNTERS},
)

PRODUCTION_TABLES = (
    SPECIALTIES,
    DEPARTMENTS,
    PROVIDERS,
    PATIENTS,
    DIAGNOSIS_CODES,
    PROCEDURE_CODES,
    ENCOUNTERS,
    ENCOUNTER_DIAGNOSES,
    ENCOUNTER_PROCEDURES,
    BILLING,
)

ENCOUNTER_DETAILS = (ENCOUNTER_DIAGNOSES, ENCOUNTER_PROCEDURES, BILLING)
"""Child tables of ``encounters`` that are used to compute encounter measures."""

CHANGE_FEED = Table(
    "source_changes",
    {
        "change_id": "bigint",
        "source_table": "string",
        "update_date": "timestamp_ntz",
        "load_date": "date",
        **{
            name: dtype
            for table in PRODUCTION_TABLES
            for name, dtype in table.columns.items()
        },
    },
)
"""Inserts and updates for all ten tables. In each row, only the data columns of its ``source_table`` apply."""

DUMP_LINES = Table(
    "dump_lines", {"line_id": "bigint", "file_name": "string", "line_text": "string"}
)
"""Lines of SQL dump files, ordered within each file by ascending ``line_id``."""
