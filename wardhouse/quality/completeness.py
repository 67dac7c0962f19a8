"""Completeness reports on Unknown keys and zero defaults, and source-to-warehouse revenue reconciliation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    to_date,
    when,
)

from wardhouse.functions.clinical import has_admission_time, is_discharged
from wardhouse.functions.dates import month_label, month_start_from_key
from wardhouse.functions.measures import sum_amounts, zero_if_null
from wardhouse.operators.joins import union_by_name
from wardhouse.plans.fact import count_procedures
from wardhouse.reports.attributes import with_dimension_attributes, with_specialty
from wardhouse.schema.star import DIM_SPECIALTY, MONEY_TOTAL_TYPE, UNKNOWN_KEY
from wardhouse.schema.table import Tables


def missing_data_report(star: Tables, source: Tables) -> DataFrame:
    """Count the facts with an Unknown key or a default value, by admission month.

    The billing table is needed to distinguish a defaulted total of 0 from bills that actually sum to 0.
    """
    priced_encounters = (
        source["billing"]
        .filter("allowed_amount IS NOT NULL")
        .selectExpr("encounter_id", "true AS priced")
    )
    missing_checks = {
        "unknown_patient": col("patient_key") == UNKNOWN_KEY,
        "unknown_provider": col("provider_key") == UNKNOWN_KEY,
        "unknown_specialty": col("specialty_key") == UNKNOWN_KEY,
        "unknown_department": col("department_key") == UNKNOWN_KEY,
        "unknown_type": col("encounter_type_key") == UNKNOWN_KEY,
        "no_discharge": isnull("discharge_date_key"),
        "no_allowed_amount": isnull("priced"),
        "no_diagnosis": col("diagnosis_count") == 0,
        "no_procedure": col("procedure_count") == 0,
    }
    return (
        star["fact_encounters"]
        .join(priced_encounters.distinct(), "encounter_id", "left")
        .groupBy(month_start_from_key("date_key").alias("encounter_month"))
        .agg(
            count("*").alias("encounters"),
            *(count_if(check).alias(name) for name, check in missing_checks.items())
        )
        .withColumn("encounter_month", month_label("encounter_month"))
    )


def revenue_reconciliation(star: Tables, source: Tables) -> DataFrame:
    """Reconcile billed and fact revenue by specialty, net of orphan and undated amounts. ``difference`` should be 0."""
    encounters = source["encounters"].select(
        "encounter_id", "provider_id", has_admission_time().alias("is_dated")
    )
    bills = with_specialty(
        source["billing"].join(encounters, "encounter_id", "left"), source
    )
    facts = with_dimension_attributes(
        star["fact_encounters"], star, DIM_SPECIALTY, "specialty_name"
    )
    amount = col("allowed_amount")
    difference = expr(
        "billed_allowed - orphan_allowed - undated_allowed - fact_allowed"
    )
    return (
        union_by_name([bills, facts.select("specialty_name", "total_allowed_amount")])
        .groupBy("specialty_name")
        .agg(
            count("billing_id").alias("bills"),
            sum_amounts(amount).alias("billed_allowed"),
            sum_amounts(when(isnull("is_dated"), amount)).alias("orphan_allowed"),
            sum_amounts(when(~col("is_dated"), amount)).alias("undated_allowed"),
            sum_amounts("total_allowed_amount").alias("fact_allowed"),
        )
        .filter("bills > 0 OR fact_allowed <> 0")
        .withColumn("difference", difference.cast(MONEY_TOTAL_TYPE))
    )


def unbilled_encounters(source: Tables, as_of: date) -> DataFrame:
    """Return discharged encounters that have no bill, with the days from discharge to ``as_of``."""
    billed = source["billing"].select("encounter_id").distinct()
    unbilled = (
        source["encounters"]
        .filter(has_admission_time() & is_discharged())
        .join(billed, "encounter_id", "left_anti")
    )
    return with_specialty(
        unbilled.join(count_procedures(source), "encounter_id", "left"), source
    ).select(
        "encounter_id",
        "specialty_name",
        "encounter_type",
        zero_if_null("procedure_count").alias("procedure_count"),
        datediff(lit(as_of), to_date("discharge_date")).alias("days_waiting"),
    )
