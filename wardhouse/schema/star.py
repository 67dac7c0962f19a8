"""The star schema: eight dimensions, the encounter fact table and two bridge tables."""

from dataclasses import replace

from wardhouse.schema.table import Layout, Table

UNKNOWN_KEY = 0
"""Surrogate key of the unknown member, used when a fact's dimension lookup fails. Regular keys start at 1."""

UNKNOWN = "Unknown"
"""Label for the unknown member in reports."""

MONEY_TOTAL_TYPE = "decimal(22,2)"
"""Data type for summed amounts. It is wider than the billing amount type, which a few large bills would overflow."""

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "calendar_date": "date",
        "day_of_month": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
    },
    required=("date_key", "calendar_date"),
)

# SCD Type 2 versioning columns. The effective start date is inclusive and the end date is exclusive.
_SCD2_COLUMNS = {
    "effective_start_date": "date",
    "effective_end_date": "date",
    "is_current": "boolean",
    "load_date": "date",
}

DIM_PATIENT = Table(
    "dim_patient",
    {
        "patient_key": "bigint",
        "patient_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "date_of_birth": "date",
        "age": "int",
        "age_group": "string",
        "mrn": "string",
        **_SCD2_COLUMNS,
    },
    unique=(("patient_id", "effective_start_date"),),
    required=("patient_key", "patient_id", *_SCD2_COLUMNS),
    has_surrogate_key=True,
    patched_by=("patient_id",),
    layout=Layout.for_search("patient_id"),
)

DIM_PROVIDER = Table(
    "dim_provider",
    {
        "provider_key": "bigint",
        "provider_id": "bigint",
        "provider_name": "string",
        "credential": "string",
        **_SCD2_COLUMNS,
    },
    unique=(("provider_id", "effective_start_date"),),
    required=("provider_key", "provider_id", *_SCD2_COLUMNS),
    has_surrogate_key=True,
    patched_by=("provider_id",),
    layout=Layout.for_search("provider_id"),
)

DIM_SPECIALTY = Table(
    "dim_specialty",
    {
        "specialty_key": "bigint",
        "specialty_id": "bigint",
        "specialty_name": "string",
        "specialty_code": "string",
    },
    unique=(("specialty_id",),),
    required=("specialty_key", "specialty_id"),
    has_surrogate_key=True,
)

DIM_DEPARTMENT = Table(
    "dim_department",
    {
        "department_key": "bigint",
        "department_id": "bigint",
        "department_name": "string",
        "floor": "int",
        "capacity": "int",
    },
    unique=(("department_id",),),
    required=("department_key", "department_id"),
    has_surrogate_key=True,
)

DIM_ENCOUNTER_TYPE = Table(
    "dim_encounter_type",
    {
        "encounter_type_key": "bigint",
        "encounter_type_code": "string",
        "encounter_type_description": "string",
    },
    unique=(("encounter_type_code",),),
    required=("encounter_type_key", "encounter_type_code"),
    has_surrogate_key=True,
)

DIM_DIAGNOSIS = Table(
    "dim_diagnosis",
    {
        "diagnosis_key": "bigint",
        "diagnosis_id": "bigint",
        "icd10_code": "string",
        "icd10_description": "string",
    },
    unique=(("diagnosis_id",),),
    required=("diagnosis_key", "diagnosis_id"),
    has_surrogate_key=True,
)

DIM_PROCEDURE = Table(
    "dim_procedure",
    {
        "procedure_key": "bigint",
        "procedure_id": "bigint",
        "cpt_code": "string",
        "cpt_description": "string",
    },
    unique=(("procedure_id",),),
    required=("procedure_key", "procedure_id"),
    has_surrogate_key=True,
)

LOOKUP_DIMENSIONS = {
    "patient_key": DIM_PATIENT,
    "provider_key": DIM_PROVIDER,
    "specialty_key": DIM_SPECIALTY,
    "department_key": DIM_DEPARTMENT,
    "encounter_type_key": DIM_ENCOUNTER_TYPE,
}
"""Fact table foreign keys that are resolved by a dimension lookup and can therefore reference the unknown member."""

FACT_ENCOUNTERS = Table(
    "fact_encounters",
    {
        "encounter_key": "bigint",
        "encounter_id": "bigint",
        "date_key": "int",
        "discharge_date_key": "int",
        **dict.fromkeys(LOOKUP_DIMENSIONS, "bigint"),
        # Denormalised so that patient counts avoid joining the largest dimension. Null for the unknown member.
        "patient_id": "bigint",
        "diagnosis_count": "int",
        "procedure_count": "int",
        "total_allowed_amount": MONEY_TOTAL_TYPE,
        "total_claim_amount": MONEY_TOTAL_TYPE,
        "length_of_stay_days": "int",
        "is_readmission_candidate": "boolean",
        "admission_year": "int",
    },
    unique=(("encounter_id",),),
    required=("encounter_key", "encounter_id", "date_key", *LOOKUP_DIMENSIONS),
    references={
        "date_key": DIM_DATE,
        "discharge_date_key": DIM_DATE,
        **LOOKUP_DIMENSIONS,
    },
    layout=Layout(
        folders_by="admission_year",
        cluster_by=("date_key",),
        sort_by=("date_key", "specialty_key", "encounter_type_key", "patient_key"),
        bloom_filters=("patient_key",),
    ),
)

BRIDGE_DIAGNOSES = Table(
    "bridge_encounter_diagnoses",
    {
        "encounter_key": "bigint",
        "diagnosis_key": "bigint",
        "diagnosis_sequence": "int",
        "is_primary_diagnosis": "boolean",
        "admission_year": "int",
    },
    composite_key=("encounter_key", "diagnosis_key"),
    required=("encounter_key", "diagnosis_key"),
    references={"encounter_key": FACT_ENCOUNTERS, "diagnosis_key": DIM_DIAGNOSIS},
    patched_by=("encounter_key",),
    layout=Layout(
        folders_by="admission_year",
        cluster_by=("admission_year", "diagnosis_key"),
        sort_by=("diagnosis_key", "encounter_key"),
    ),
)

BRIDGE_PROCEDURES = Table(
    "bridge_encounter_procedures",
    {
        "encounter_key": "bigint",
        "procedure_key": "bigint",
        "procedure_date_key": "int",
        "admission_year": "int",
    },
    composite_key=("encounter_key", "procedure_key"),
    required=("encounter_key", "procedure_key"),
    references={
        "encounter_key": FACT_ENCOUNTERS,
        "procedure_key": DIM_PROCEDURE,
        "procedure_date_key": DIM_DATE,
    },
    patched_by=("encounter_key",),
    layout=Layout(
        folders_by="admission_year",
        cluster_by=("admission_year", "procedure_key"),
        sort_by=("procedure_key", "encounter_key"),
    ),
)

BRIDGE_TABLES = (BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES)

STAR_TABLES = (
    DIM_DATE,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    DIM_DEPARTMENT,
    DIM_ENCOUNTER_TYPE,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    FACT_ENCOUNTERS,
    *BRIDGE_TABLES,
)

BUSINESS_KEY_TABLES = {
    DIM_PATIENT: replace(
        DIM_PATIENT, unique=(("mrn", "effective_start_date"),), patched_by=("mrn",)
    ),
    DIM_SPECIALTY: replace(DIM_SPECIALTY, unique=(("specialty_code",),)),
}
"""Dimension overrides for a warehouse that keys patients by medical record number (MRN) and specialties by code."""


def get_star_tables(use_business_keys: bool) -> tuple[Table, ...]:
    """Return the star schema tables, keyed by either business keys or production ids."""
    return tuple(
        BUSINESS_KEY_TABLES.get(table, table) if use_business_keys else table
        for table in STAR_TABLES
    )


DIM_PATIENT_BY_MRN = Table(
    "dim_patient_by_mrn",
    {
        "patient_key": "bigint",
        "mrn": "string",
        "patient_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "gender": "string",
        **_SCD2_COLUMNS,
    },
    has_surrogate_key=True,
)
"""An alternative patient dimension for sites where the MRN is a more reliable identifier than the patient id."""
