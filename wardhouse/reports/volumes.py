"""Encounter and patient volume reports by time, specialty, encounter type, provider and patient."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    lag,
    lit,
    to_date,
    when,
)

from wardhouse.functions.clinical import has_admission_time, is_inpatient
from wardhouse.functions.dates import month_label, month_name, truncate_to_month
from wardhouse.functions.measures import sum_amounts, zero_if_null
from wardhouse.operators.joins import union_by_name
from wardhouse.plans.calendar import DATE_SPINE
from wardhouse.plans.fact import aggregate_bill_totals
from wardhouse.reports.attributes import (
    count_patients,
    with_dimension_attributes,
    in_report_order,
    with_known_specialty,
)
from wardhouse.schema.production import EMERGENCY
from wardhouse.schema.star import (
    DIM_DATE,
    DIM_ENCOUNTER_TYPE,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_SPECIALTY,
)
from wardhouse.schema.table import Tables

MONTHLY_GROUP_COLUMNS = ("encounter_month", "specialty_name", "encounter_type")


def monthly_encounters_source(source: Tables) -> DataFrame:
    """Count encounters and distinct patient IDs per month, specialty and type. Undated encounters have a null month."""
    return (
        with_known_specialty(source["encounters"], source)
        .groupBy(
            truncate_to_month("encounter_date").alias("encounter_month"),
            "specialty_name",
            "encounter_type",
        )
        .agg(
            count("*").alias("total_encounters"),
            count_distinct("patient_id").alias("unique_patients"),
        )
        .withColumn("encounter_month", month_label("encounter_month"))
        .transform(in_report_order, *MONTHLY_GROUP_COLUMNS)
    )


def monthly_encounters_star(star: Tables, patient: str = "patient_key") -> DataFrame:
    """Count encounters and distinct patients per admission month, specialty and type.

    Args:
        star: the star schema tables.
        patient: the column used for the distinct count. ``patient_key`` counts each version of a patient, while
            ``patient_id`` counts each patient once.
    """
    return (
        with_specialty_and_type(star["fact_encounters"], star)
        .groupBy(admission_month(), "specialty_name", "encounter_type_code")
        .agg(count("*").alias("total_encounters"), count_patients(patient))
        .transform(with_month_columns)
        .transform(
            in_report_order, "year", "month", "specialty_name", "encounter_type_code"
        )
    )


def with_specialty_and_type(facts: DataFrame, star: Tables) -> DataFrame:
    """Facts with their ``specialty_name`` and ``encounter_type_code``."""
    facts_with_specialty = with_dimension_attributes(
        facts, star, DIM_SPECIALTY, "specialty_name"
    )
    return with_dimension_attributes(
        facts_with_specialty, star, DIM_ENCOUNTER_TYPE, "encounter_type_code"
    )


def admission_month() -> Column:
    """Return the admission month as an integer ``month_key`` (yyyymm), which is cheaper to group by than a date."""
    return expr("date_key div 100 AS month_key")


def with_month_columns(rows: DataFrame) -> DataFrame:
    """Replace ``month_key`` with leading ``year``, ``month`` and ``month_name`` columns."""
    year_month_columns = (
        expr("int(month_key div 100) AS year"),
        expr("int(month_key % 100) AS month"),
    )
    month_name_column = month_name(
        expr("make_date(2000, int(month_key % 100), 1)")
    ).alias("month_name")
    return rows.select(
        *year_month_columns, month_name_column, expr("* EXCEPT (month_key)")
    )


def encounters_by_demographics(star: Tables) -> DataFrame:
    """Count encounters and distinct patients by gender and by age group as of when the patient version was loaded."""
    counts_per_version = star["fact_encounters"].groupBy("patient_key").count()
    return (
        with_dimension_attributes(
            counts_per_version, star, DIM_PATIENT, "patient_id", "gender", "age_group"
        )
        .groupBy("gender", "age_group")
        .agg(F.sum("count").alias("total_encounters"), count_patients())
    )


def calendar_slices(star: Tables) -> DataFrame:
    """Aggregate encounters and revenue by the year, quarter and weekend flag of the admission date."""
    return (
        with_dimension_attributes(
            star["fact_encounters"], star, DIM_DATE, "year", "quarter", "is_weekend"
        )
        .groupBy("year", "quarter", "is_weekend")
        .agg(
            count("*").alias("total_encounters"),
            sum_amounts("total_allowed_amount").alias("total_allowed_revenue"),
        )
    )


def daily_activity(star: Tables) -> DataFrame:
    """Aggregate admissions, discharges, procedures and revenue for each date in the date spine.

    Revenue is attributed to the admission date. Dates with no activity are included.
    """
    facts = star["fact_encounters"]
    events = union_by_name(
        [
            facts.selectExpr("date_key", "1 AS admissions", "total_allowed_amount"),
            facts.selectExpr("discharge_date_key AS date_key", "1 AS discharges"),
            star["bridge_encounter_procedures"].selectExpr(
                "procedure_date_key AS date_key", "1 AS procedure_count"
            ),
            star[DATE_SPINE.name].select("date_key"),
        ]
    )
    totals = events.groupBy("date_key").agg(
        *(
            count(column).alias(column)
            for column in ("admissions", "discharges", "procedure_count")
        ),
        sum_amounts("total_allowed_amount").alias("total_allowed_revenue"),
    )
    return (
        star[DATE_SPINE.name]
        .select("date_key", "month_year", "weekday")
        .join(totals, "date_key")
    )


def encounter_complexity(star: Tables) -> DataFrame:
    """Aggregate encounters and revenue by diagnosis count, with and without procedures.

    The counts are precomputed on the fact table, so no join is needed.
    """
    return (
        star["fact_encounters"]
        .groupBy(
            "diagnosis_count", (col("procedure_count") > 0).alias("has_procedures")
        )
        .agg(
            count("*").alias("total_encounters"),
            sum_amounts("total_allowed_amount").alias("total_allowed_revenue"),
        )
    )


def provider_productivity(star: Tables) -> DataFrame:
    """Aggregate workload and revenue per provider across all versions. Unknown providers share a null ID."""
    totals = (
        with_dimension_attributes(
            star["fact_encounters"], star, DIM_PROVIDER, "provider_id"
        )
        .groupBy("provider_id")
        .agg(
            count("*").alias("total_encounters"),
            count_patients(),
            sum_amounts("total_allowed_amount").alias("total_allowed_revenue"),
            avg("diagnosis_count").alias("mean_diagnosis_count"),
        )
    )
    current_providers = (
        star[DIM_PROVIDER.name].filter("is_current").select("provider_id", "credential")
    )
    return totals.join(current_providers, "provider_id", "left").select(
        "provider_id", "credential", *totals.columns[1:]
    )


def patient_history(source: Tables) -> DataFrame:
    """Summarize each patient's visits and spending, with ``patient_id`` as the only identifier.

    Visits are pre-aggregated to one row per patient and day before computing gaps, so even a skewed key such as a
    placeholder patient has at most one row per calendar day in its window partition.
    """
    visits = source["encounters"].filter(has_admission_time() & isnotnull("patient_id"))
    count_conditions = {
        "total_encounters": lit(True),
        "inpatient_stays": is_inpatient(),
        "emergency_visits": col("encounter_type") == EMERGENCY,
    }
    daily_totals = (
        visits.join(aggregate_bill_totals(source["billing"]), "encounter_id", "left")
        .groupBy("patient_id", to_date("encounter_date").alias("day"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.sum("total_allowed_amount").alias("allowed"),
        )
    )
    history = (
        daily_totals.withColumn(
            "gap",
            datediff(
                "day", lag("day").over(Window.partitionBy("patient_id").orderBy("day"))
            ),
        )
        .groupBy("patient_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.min("day").alias("first_visit"),
            F.max("day").alias("last_visit"),
            F.max("gap").alias("gap"),
            sum_amounts("allowed").alias("allowed"),
        )
    )
    provider_counts = visits.groupBy("patient_id").agg(
        count_distinct("provider_id").alias("providers_seen")
    )
    return (
        source["patients"]
        .join(history, "patient_id", "left")
        .join(provider_counts, "patient_id", "left")
        .select(
            "patient_id",
            *(
                zero_if_null(name).alias(name)
                for name in (*count_conditions, "providers_seen")
            ),
            "first_visit",
            "last_visit",
            when(col("total_encounters") > 1, zero_if_null("gap")).alias(
                "longest_gap_days"
            ),
            zero_if_null("allowed").alias("total_allowed_amount"),
        )
    )
