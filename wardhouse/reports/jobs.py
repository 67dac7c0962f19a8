"""Job entry points that build each report from an input folder.

Star schema reports share the warehouse that the session has loaded from that folder. It is loaded lazily by the
first report that needs it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.measures import zero_if_null
from wardhouse.operators.joins import union_by_name
from wardhouse.plans.calendar import DATE_SPINE
from wardhouse.plans.refresh import refresh_warehouse
from wardhouse.reports import (
    codes,
    combinations,
    readmissions,
    restatements,
    revenue,
    stays,
    summaries,
    timeline,
    volumes,
)
from wardhouse.reports.benchmark import benchmark_schemas
from wardhouse.schema.star import BRIDGE_TABLES
from wardhouse.sources.extract import read_extract, read_feed
from wardhouse.workspace import (
    EXTRACT_DATE,
    MONTH_ENDS,
    get_loaded_warehouse,
    create_scratch_store,
    branch_warehouse,
    get_refreshed_warehouse,
)


def monthly_encounters_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters and patients per month, specialty and type from the production tables."""
    return volumes.monthly_encounters_source(read_extract(spark, folder))


def monthly_encounters_star(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters and patients per month, specialty and type from the warehouse."""
    return volumes.monthly_encounters_star(get_loaded_warehouse(spark, folder))


def diagnosis_procedure_pairs_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters per diagnosis and procedure code from the production tables."""
    return combinations.diagnosis_procedure_pairs_source(read_extract(spark, folder))


def diagnosis_procedure_pairs_star(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters per diagnosis and procedure code from the warehouse."""
    return combinations.diagnosis_procedure_pairs_star(
        get_loaded_warehouse(spark, folder)
    )


def readmission_rate_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the specialty with the most return visits per discharge from the production tables."""
    return readmissions.readmission_rate_source(read_extract(spark, folder))


def readmission_rate_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return the specialty with the highest share of readmitted stays from the warehouse."""
    return readmissions.readmission_rate_star(get_loaded_warehouse(spark, folder))


def revenue_by_specialty_source(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue per claim month and specialty from the production tables."""
    return revenue.revenue_by_specialty_source(read_extract(spark, folder))


def revenue_by_specialty_star(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue per admission month and specialty from the warehouse."""
    return revenue.revenue_by_specialty_star(get_loaded_warehouse(spark, folder))


def encounters_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters and patients by gender and age group."""
    return volumes.encounters_by_demographics(get_loaded_warehouse(spark, folder))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Register the date spine as a view and return admissions, discharges, procedures and revenue for each date."""
    star = get_loaded_warehouse(spark, folder)
    star.create_views([DATE_SPINE])
    return volumes.daily_activity(star)


def calendar_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate encounters and revenue by year, quarter and weekend flag."""
    return volumes.calendar_slices(get_loaded_warehouse(spark, folder))


def encounter_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate encounters and revenue by diagnosis count, with and without procedures."""
    return volumes.encounter_complexity(get_loaded_warehouse(spark, folder))


def provider_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate workload and revenue per provider after applying the full change feed."""
    return volumes.provider_productivity(get_refreshed_warehouse(spark, folder))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each patient's visits and spending, excluding names, birth dates and medical record numbers."""
    return volumes.patient_history(read_extract(spark, folder))


def length_of_stay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and maximum length of stay by specialty and encounter type."""
    return stays.length_of_stay_summary(get_loaded_warehouse(spark, folder))


def stay_and_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of inpatient length of stay and revenue by specialty."""
    return stays.stay_and_revenue_quantiles(read_extract(spark, folder))


def department_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly encounter volume and bed utilization per department."""
    return stays.department_utilization(get_loaded_warehouse(spark, folder))


def department_daily_census(
    spark: SparkSession, folder: str, extract_date: date = EXTRACT_DATE
) -> DataFrame:
    """Count occupied beds per department and night."""
    return stays.department_daily_census(read_extract(spark, folder), extract_date)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, encounters and patients by month, specialty and department, with all subtotals."""
    return revenue.revenue_rollup(get_loaded_warehouse(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly totals per specialty with month-over-month and year-over-year revenue changes."""
    return revenue.monthly_trend(get_loaded_warehouse(spark, folder))


def revenue_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate revenue across diagnosis codes without double counting."""
    return revenue.revenue_by_diagnosis(get_loaded_warehouse(spark, folder))


def claim_margin_denials(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the claim margin (claimed minus allowed) and denial rate per specialty."""
    return revenue.claim_margin_denials(read_extract(spark, folder))


def claim_lag_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each admission month's revenue by claim month."""
    return revenue.claim_lag_triangle(read_extract(spark, folder))


def primary_diagnosis_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters per diagnosis code, both overall and as the primary diagnosis."""
    return codes.primary_diagnosis_counts(get_loaded_warehouse(spark, folder))


def procedure_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Count procedures by code and month performed."""
    return codes.procedure_utilization(get_loaded_warehouse(spark, folder))


def procedure_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize procedure timing relative to admission and discharge."""
    return codes.procedure_timing(get_loaded_warehouse(spark, folder))


def provider_case_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each provider's encounters by primary diagnosis."""
    return codes.provider_case_mix(get_loaded_warehouse(spark, folder))


def top_procedures_per_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five procedures that most often co-occur with each diagnosis."""
    return combinations.top_procedures_per_diagnosis(
        get_loaded_warehouse(spark, folder)
    )


def comorbidity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters and patients per pair of diagnosis codes."""
    return combinations.comorbidity_pairs(read_extract(spark, folder))


def frequent_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four codes that co-occur in an encounter."""
    return combinations.frequent_code_sets(read_extract(spark, folder))


def frequent_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent diagnosis-procedure pairs without building the full pair table."""
    return combinations.frequent_pairs(read_extract(spark, folder))


def readmission_rates_compared(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each specialty's 30-day readmission rate under both definitions."""
    return readmissions.readmission_rates_compared(read_extract(spark, folder))


def stay_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the return visits after each inpatient discharge and identify the earliest."""
    return readmissions.stay_returns(read_extract(spark, folder))


def readmissions_across_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the readmissions missed by joining on patient version instead of patient ID."""
    return readmissions.readmissions_across_versions(
        get_refreshed_warehouse(spark, folder)
    )


def readmission_by_primary_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the readmission rate and length of stay per primary diagnosis."""
    return readmissions.readmission_by_primary_diagnosis(
        get_loaded_warehouse(spark, folder)
    )


def provider_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each provider's observed readmissions and inpatient days with those expected for their case mix."""
    return readmissions.provider_outcomes(get_loaded_warehouse(spark, folder))


def readmission_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each inpatient stay back to the first stay in its readmission chain."""
    return readmissions.readmission_chains(read_extract(spark, folder))


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Write each patient's numbered visits with their code lists and return the stored table."""
    return timeline.publish_timeline(branch_warehouse(spark, folder, "timeline"))[
        timeline.PATIENT_TIMELINE.name
    ]


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each daily load changed encounter counts and revenue per admission month and specialty."""
    return restatements.revenue_restatements(
        read_extract(spark, folder), read_feed(spark, folder)
    )


def monthly_summary_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary by month, specialty and type and return the stored table."""
    return summaries.update_monthly_summary(branch_warehouse(spark, folder, "summary"))[
        summaries.MONTHLY_SUMMARY.name
    ]


def monthly_encounters_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly summary and build the volume report from that table alone."""
    snapshot = summaries.update_monthly_summary(
        branch_warehouse(spark, folder, "summary")
    )
    return summaries.monthly_encounters_summary(snapshot)


def revenue_by_specialty_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly summary and build the revenue report from that table alone."""
    snapshot = summaries.update_monthly_summary(
        branch_warehouse(spark, folder, "summary")
    )
    return summaries.revenue_by_specialty_summary(snapshot)


def monthly_summary_refresh(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = MONTH_ENDS[-1:]
) -> DataFrame:
    """Write the monthly summary, then refresh it after applying the change feed up to each cutoff and in full."""
    store = branch_warehouse(spark, folder, "summary", without=BRIDGE_TABLES)
    feed = read_feed(spark, folder)
    summaries.update_monthly_summary(store)
    for cutoff in (*cutoffs, None):
        refresh_warehouse(store, feed, cutoff)
        summaries.update_monthly_summary(store)
    return store.latest()[summaries.MONTHLY_SUMMARY.name].drop("total_claim_amount")


def pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pair counts, refresh them after applying the change feed, and return current and initial counts."""
    store = branch_warehouse(spark, folder, "pairs")
    table_name = summaries.PAIR_SUMMARY.name
    pair_columns = combinations.PAIR
    initial_counts = summaries.update_pair_summary(store)[table_name].withColumnRenamed(
        "encounter_count", "first_load_count"
    )
    refresh_warehouse(store, read_feed(spark, folder))
    return (
        union_by_name(
            [summaries.update_pair_summary(store)[table_name], initial_counts]
        )
        .groupBy(*pair_columns)
        .agg(
            *(
                zero_if_null(F.max(column)).alias(column)
                for column in ("encounter_count", "first_load_count")
            )
        )
        .filter("encounter_count > 0")
    )


def unique_patients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write patient sketches per month and specialty and use them to estimate distinct patients over longer periods."""
    return summaries.unique_patients_approx(
        summaries.update_patient_sketches(branch_warehouse(spark, folder, "sketches"))
    )


def schema_benchmark(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Benchmark the warehouse load, and the four business queries on both schemas."""
    return benchmark_schemas(
        create_scratch_store(spark, "benchmark"),
        read_extract(spark, folder),
        EXTRACT_DATE,
        runs,
    )
