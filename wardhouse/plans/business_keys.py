"""Identify patients by medical record number (MRN) and specialties by code, instead of by source id.

Neither business key is unique in the source, so rows are deduplicated by keeping the highest id as canonical.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from wardhouse.functions.clinical import has_admission_time
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.merge import deduplicate_by_max
from wardhouse.plans.dimensions import ALWAYS_VALID, PATIENT, SPECIALTY, Type2Dimension
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.schema.production import PATIENTS
from wardhouse.schema.star import BUSINESS_KEY_TABLES, DIM_PATIENT_BY_MRN, UNKNOWN
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.store import Snapshot, Store

PATIENTS_WITHOUT_MRN = Table("patients_without_mrn", PATIENTS.columns)


def _has_business_key(business_key: str) -> Column:
    return coalesce(business_key, lit("")) != ""


def representatives(rows: DataFrame, business_key: str, row_id: str) -> DataFrame:
    """Deduplicate by business key, keeping the highest ``row_id``. Rows with a null or empty key are dropped."""
    return deduplicate_by_max(
        rows.filter(_has_business_key(business_key)), [business_key], [row_id]
    )


PATIENT_BY_MRN = Type2Dimension(
    table=DIM_PATIENT_BY_MRN,
    source=PATIENTS,
    natural_key="mrn",
    tracked=("first_name", "last_name", "date_of_birth", "gender"),
    members=partial(representatives, business_key="mrn", row_id="patient_id"),
    unknown=ALWAYS_VALID,
)

BUSINESS_KEY_DIMENSIONS = {
    PATIENT: replace(
        PATIENT_BY_MRN,
        table=BUSINESS_KEY_TABLES[PATIENT.table],
        describe=PATIENT.describe,
        unknown=PATIENT.unknown,
    ),
    SPECIALTY: replace(
        SPECIALTY,
        table=BUSINESS_KEY_TABLES[SPECIALTY.table],
        natural_key="specialty_code",
        members=partial(
            representatives, business_key="specialty_code", row_id="specialty_id"
        ),
    ),
}
"""Dimension overrides for business key loads. Table names and columns are unchanged, so all reports still run."""


def with_business_keys(source: Tables) -> Tables:
    """Return the source tables with ``mrn`` added to encounters and ``specialty_code`` added to providers.

    Each encounter's ``patient_id`` is replaced with the canonical patient id for its MRN.
    """
    encounters = lookup_join(
        source["encounters"], _match_patients_by_mrn(source), "patient_id"
    )
    specialty_codes = source["specialties"].select("specialty_id", "specialty_code")
    return {
        **source,
        "encounters": encounters.withColumn("patient_id", col("matched_patient_id")),
        "providers": source["providers"].join(specialty_codes, "specialty_id", "left"),
    }


def load_patients_by_mrn(
    store: Store, patients: DataFrame, load_date: date
) -> Snapshot:
    """Load or reload the SCD Type 2 patient dimension keyed by MRN. Rows without an MRN are quarantined."""
    draft = store.begin()
    writes = [
        partial(PATIENT_BY_MRN.load, draft, patients, load_date),
        partial(
            draft.replace,
            PATIENTS_WITHOUT_MRN,
            patients.filter(~_has_business_key("mrn")),
        ),
    ]
    run_in_parallel(store.spark, writes)
    return draft.commit("load patients by record number")


def resolve_business_keys(source: Tables) -> DataFrame:
    """Return the MRN, specialty code, and canonical patient and specialty for each encounter with an admission time."""
    canonical_specialties = representatives(
        source["specialties"], "specialty_code", "specialty_id"
    )
    specialties = (
        source["specialties"]
        .select("specialty_id", "specialty_code")
        .join(
            canonical_specialties.withColumnRenamed(
                "specialty_id", "matched_specialty_id"
            ),
            "specialty_code",
        )
    )
    resolved = (
        lookup_join(
            source["encounters"].filter(has_admission_time()),
            _match_patients_by_mrn(source),
            "patient_id",
        )
        .join(
            source["providers"].select("provider_id", "specialty_id"),
            "provider_id",
            "left",
        )
        .join(specialties, "specialty_id", "left")
    )
    specialty_name = when(isnull("matched_specialty_id"), UNKNOWN).otherwise(
        col("specialty_name")
    )
    return resolved.withColumn("specialty_name", specialty_name).select(
        "encounter_id",
        "mrn",
        "matched_patient_id",
        "specialty_code",
        "matched_specialty_id",
        "specialty_name",
    )


def _match_patients_by_mrn(source: Tables) -> DataFrame:
    patients = source["patients"].select("patient_id", "mrn")
    canonical_ids = representatives(patients, "mrn", "patient_id").selectExpr(
        "mrn", "patient_id AS matched_patient_id"
    )
    return lookup_join(patients, canonical_ids, "mrn", "inner")
