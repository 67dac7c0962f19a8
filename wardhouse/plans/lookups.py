"""Lookups that resolve an encounter's source foreign keys to dimension surrogate keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_date

from wardhouse.operators.versions import (
    EFFECTIVE_END,
    IS_CURRENT,
    EFFECTIVE_START,
    point_in_time_join,
)
from wardhouse.schema import star
from wardhouse.schema.star import LOOKUP_DIMENSIONS, UNKNOWN_KEY
from wardhouse.schema.table import Table, Tables


def resolve_keys(
    encounters: DataFrame,
    dimensions: Tables,
    providers: DataFrame,
    business_keys: bool = False,
) -> DataFrame:
    """Add the five dimension surrogate keys, using the patient and provider versions in effect at admission.

    Null or unmatched references get the Unknown key; an unresolved patient's ``patient_id`` is also set to null.

    Args:
        encounters: production rows, possibly with extra columns.
        dimensions: the stored dimensions, or at least the members that the encounters reference.
        providers: the production table, which is the only source of the provider-to-specialty mapping.
        business_keys: join on the encounters' ``mrn`` and the providers' ``specialty_code`` instead of on IDs.
    """
    patient_join_key, specialty_join_key = (
        ("mrn", "specialty_code") if business_keys else ("patient_id", "specialty_id")
    )

    def select_members(table: Table, *columns: str) -> DataFrame:
        return (
            dimensions[table.name]
            .filter(f"{table.id} <> {UNKNOWN_KEY}")
            .selectExpr(table.id, *columns)
        )

    departments = select_members(star.DIM_DEPARTMENT, "department_id")
    encounter_types = select_members(
        star.DIM_ENCOUNTER_TYPE, "encounter_type_code AS encounter_type"
    )
    specialties = providers.join(
        select_members(star.DIM_SPECIALTY, specialty_join_key), specialty_join_key
    )
    provider_versions = select_members(
        star.DIM_PROVIDER, "provider_id", EFFECTIVE_START, EFFECTIVE_END, IS_CURRENT
    ).join(specialties.select("provider_id", "specialty_key"), "provider_id", "left")
    patient_versions = select_members(
        star.DIM_PATIENT, patient_join_key, EFFECTIVE_START, EFFECTIVE_END, IS_CURRENT
    )

    admission_date = to_date("encounter_date")
    joined = encounters.join(departments, "department_id", "left").join(
        encounter_types, "encounter_type", "left"
    )
    joined = point_in_time_join(
        joined, provider_versions, "provider_id", admission_date
    )
    joined = point_in_time_join(
        joined, patient_versions, patient_join_key, admission_date
    )
    resolved = joined.withColumn(
        "patient_id", expr("if(patient_key IS NULL, NULL, patient_id)")
    )
    return resolved.fillna(dict.fromkeys(LOOKUP_DIMENSIONS, UNKNOWN_KEY))


def has_unknown_key(keys: Iterable[str] = tuple(LOOKUP_DIMENSIONS)) -> Column:
    """Return a predicate that is true when any of the given key columns holds the Unknown key."""
    return expr(" OR ".join(f"{key} = {UNKNOWN_KEY}" for key in keys))
