"""Reconciliation against the legacy SQL load, to show users why their figures change after migrating.

The legacy load has two defects. Its inner joins drop every encounter with a missing reference, and it sums bills after
joining diagnoses and procedures, so join fan-out inflates the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from wardhouse.functions.clinical import has_admission_time
from wardhouse.functions.dates import month_label, truncate_to_month
from wardhouse.functions.measures import zero_if_null
from wardhouse.plans.fact import aggregate_bill_totals
from wardhouse.schema.table import Tables

_FAN_OUT_TOTAL_TYPE = "decimal(38,2)"


def build_legacy_facts(source: Tables) -> DataFrame:
    """Return the encounters that the legacy SQL load retains, with both inflated and correct totals.

    The inflated totals are computed from link counts (``fan_out``), without materializing the duplicate rows.
    """
    providers_with_specialty = source["providers"].join(
        source["specialties"], "specialty_id", "left_semi"
    )
    matched_encounters = (
        source["encounters"]
        .filter(has_admission_time() & isnotnull("encounter_type"))
        .join(source["departments"], "department_id", "left_semi")
        .join(providers_with_specialty, "provider_id", "left_semi")
        .join(source["patients"], "patient_id", "left_semi")
    )
    for code_type, link_table in {
        "diagnosis": "encounter_diagnoses",
        "procedure": "encounter_procedures",
    }.items():
        counts = (
            source[link_table]
            .groupBy("encounter_id")
            .agg(
                count_distinct(f"{code_type}_id")
                .cast("int")
                .alias(f"{code_type}_count"),
                count("*").alias(f"{code_type}_links"),
            )
        )
        matched_encounters = matched_encounters.join(counts, "encounter_id", "left")

    fan_out = expr("coalesce(diagnosis_links, 1) * coalesce(procedure_links, 1)")
    return matched_encounters.join(
        aggregate_bill_totals(source["billing"]), "encounter_id", "left"
    ).select(
        "encounter_id",
        zero_if_null("diagnosis_count").alias("diagnosis_count"),
        zero_if_null("procedure_count").alias("procedure_count"),
        fan_out.alias("fan_out"),
        (col("total_allowed_amount") * fan_out)
        .cast(_FAN_OUT_TOTAL_TYPE)
        .alias("total_allowed_amount"),
        (col("total_claim_amount") * fan_out)
        .cast(_FAN_OUT_TOTAL_TYPE)
        .alias("total_claim_amount"),
        zero_if_null("total_allowed_amount").alias("true_allowed_amount"),
        zero_if_null("total_claim_amount").alias("true_claim_amount"),
    )


def legacy_revenue_gap(source: Tables) -> DataFrame:
    """Reconcile the legacy SQL load's revenue with the correct revenue, by admission month.

    ``legacy_revenue - multiplied_revenue + dropped_revenue = true_revenue``.
    """
    legacy_facts = build_legacy_facts(source).selectExpr(
        "encounter_id", "true AS kept", "total_allowed_amount AS legacy_amount"
    )
    encounters = (
        source["encounters"]
        .filter(has_admission_time())
        .join(aggregate_bill_totals(source["billing"]), "encounter_id", "left")
        .join(legacy_facts, "encounter_id", "left")
    )
    is_dropped = isnull("kept")
    true_amount = col("total_allowed_amount")
    legacy_amount = col("legacy_amount")
    amounts = {
        "legacy_revenue": legacy_amount,
        "multiplied_revenue": legacy_amount - true_amount,
        "dropped_revenue": when(is_dropped, true_amount),
        "true_revenue": true_amount,
    }
    return (
        encounters.groupBy(truncate_to_month("encounter_date").alias("encounter_month"))
        .agg(
            count("*").alias("encounters"),
            count_if(is_dropped).alias("dropped_encounters"),
            *(
                zero_if_null(F.sum(amount)).cast(_FAN_OUT_TOTAL_TYPE).alias(name)
                for name, amount in amounts.items()
            ),
        )
        .withColumn("encounter_month", month_label("encounter_month"))
    )
