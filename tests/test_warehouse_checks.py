"""Test that quality checks correctly identify each error injected into a valid warehouse."""

import pytest
from pyspark.sql.functions import expr

from tests.support.rows import collect_tuples
from wardhouse.errors import IntegrityError, MissingTableError
from wardhouse.quality.completeness import revenue_reconciliation
from wardhouse.quality.warehouse import verify_warehouse


def replace_values_where(df, column, value, condition):
    return df.withColumn(column, expr(f"if({condition}, {value}, {column})"))


def test_reports_every_type_of_constraint_violation(small_star):
    star = dict(small_star)
    star["fact_encounters"] = replace_values_where(
        star["fact_encounters"], "department_key", "NULL", "encounter_id = 2"
    )
    star["dim_date"] = star["dim_date"].filter("date_key <> 20250105")
    star["dim_patient"] = replace_values_where(
        star["dim_patient"], "is_current", "false", "patient_id = 1"
    )
    star["dim_provider"] = replace_values_where(
        star["dim_provider"], "provider_id", 11, "provider_id = 12"
    )
    star["dim_encounter_type"] = star["dim_encounter_type"].replace("ER", "Inpatient")
    star["bridge_encounter_diagnoses"] = star["bridge_encounter_diagnoses"].unionAll(
        star["bridge_encounter_diagnoses"]
    )

    with pytest.raises(IntegrityError) as exc_info:
        verify_warehouse(star)
    assert exc_info.value.broken == {
        "fact_encounters(department_key) required": 1,
        "fact_encounters(date_key) foreign key": 1,
        "fact_encounters(discharge_date_key) foreign key": 2,
        "dim_patient(patient_id) at least one current version": 1,
        "dim_provider(provider_id) at most one current version": 2,
        "dim_provider(provider_id, effective_start_date) unique": 2,
        "dim_encounter_type(encounter_type_code) unique": 2,
        "bridge_encounter_diagnoses(encounter_key, diagnosis_key) unique": 6,
    }


def test_empty_store_fails_verification(store):
    with pytest.raises(MissingTableError, match="no warehouse table"):
        verify_warehouse(store.latest())


def test_reconciliation_detects_overstated_fact_revenue(small_star, small_source):
    inflated_df = replace_values_where(
        small_star["fact_encounters"], "total_allowed_amount", 800, "encounter_id = 1"
    )
    report_df = revenue_reconciliation(
        {**small_star, "fact_encounters": inflated_df}, small_source
    )
    assert dict(collect_tuples(report_df, "specialty_name", "difference")) == {
        "Cardiology": -600,
        "Oncology": 0,
    }
