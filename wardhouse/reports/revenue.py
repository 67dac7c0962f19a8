"""Revenue reports. Revenue is the allowed amount of all bills regardless of status, with each bill counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
    year,
)

from wardhouse.functions.clinical import has_admission_time
from wardhouse.functions.dates import (
    month_label,
    month_index,
    truncate_to_month,
    month_start_from_key,
)
from wardhouse.functions.measures import sum_amounts, rate
from wardhouse.operators.joins import union_by_name
from wardhouse.reports.attributes import (
    with_dimension_attributes,
    in_report_order,
    with_known_specialty,
    with_specialty,
)
from wardhouse.reports.volumes import admission_month, with_month_columns
from wardhouse.runtime.scratch import materialize
from wardhouse.schema.production import DENIED
from wardhouse.schema.star import (
    DIM_DEPARTMENT,
    DIM_DIAGNOSIS,
    DIM_SPECIALTY,
    MONEY_TOTAL_TYPE,
)
from wardhouse.schema.table import Tables

# Grouping columns, each mapped to the bit that is set in ``rolled_up`` when the column is rolled up.
_ROLLUP_BITS = {"encounter_month": 4, "specialty_name": 2, "department_name": 1}


def revenue_by_specialty_source(source: Tables) -> DataFrame:
    """Sum revenue per *claim* month and specialty, largest first. The total is null if no bill has an amount yet."""
    billed_encounters = source["billing"].join(source["encounters"], "encounter_id")
    return (
        with_known_specialty(billed_encounters, source)
        .groupBy(truncate_to_month("claim_date").alias("claim_month"), "specialty_name")
        .agg(F.sum("allowed_amount").alias("total_allowed_amount"))
        .withColumn("claim_month", month_label("claim_month"))
        .transform(
            in_report_order,
            desc("total_allowed_amount"),
            "claim_month",
            "specialty_name",
        )
    )


def revenue_by_specialty_star(star: Tables) -> DataFrame:
    """Sum revenue per *admission* month and specialty. Only specialty totals reconcile with the claim month report."""
    return (
        with_dimension_attributes(
            star["fact_encounters"], star, DIM_SPECIALTY, "specialty_name"
        )
        .groupBy(admission_month(), "specialty_name")
        .agg(sum_amounts("total_allowed_amount").alias("total_allowed_revenue"))
        .transform(with_month_columns)
        .transform(
            in_report_order,
            "year",
            "month",
            desc("total_allowed_revenue"),
            "specialty_name",
        )
    )


def revenue_rollup(star: Tables) -> DataFrame:
    """Aggregate encounters, distinct patients and revenue by month, specialty and department, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4 for month, 2 for specialty and 1 for department.

    ``cube`` with a distinct count would shuffle every fact row eight times. Instead, sums are rolled up from the
    finest grain, and each patient's distinct groups at that grain are rolled up within one task. The number of
    groups per patient is bounded by the cardinality of the three columns.
    """
    facts = with_dimension_attributes(
        star["fact_encounters"], star, DIM_SPECIALTY, "specialty_name"
    )
    facts = with_dimension_attributes(facts, star, DIM_DEPARTMENT, "department_name")
    facts = facts.withColumn("encounter_month", month_start_from_key("date_key"))
    base_totals = facts.groupBy(*_ROLLUP_BITS).agg(
        count("*").alias("facts"), F.sum("total_allowed_amount").alias("revenue")
    )
    patients = (
        facts.select(*_ROLLUP_BITS, "patient_id").distinct().repartition("patient_id")
    )
    return (
        union_by_name(
            [
                _expand_rollup_levels(base_totals),
                _expand_rollup_levels(patients).distinct(),
            ]
        )
        .groupBy("rolled_up", *_ROLLUP_BITS)
        .agg(
            F.sum("facts").alias("total_encounters"),
            count_if(isnull("facts")).alias("unique_patients"),
            sum_amounts("revenue").alias("total_allowed_revenue"),
        )
        .withColumn("encounter_month", month_label("encounter_month"))
    )


def _expand_rollup_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``rolled_up`` value, setting the rolled-up columns to null."""
    exploded = df.withColumn(
        "rolled_up", expr(f"explode(sequence(0, {sum(_ROLLUP_BITS.values())}))")
    )
    masked_columns = {
        name: expr(f"if((rolled_up & {bit}) = 0, {name}, NULL)")
        for name, bit in _ROLLUP_BITS.items()
    }
    return exploded.withColumns(masked_columns)


def monthly_trend(star: Tables) -> DataFrame:
    """Return monthly totals per specialty with month-over-month, year-over-year and year-to-date revenue.

    Missing months within the warehouse's date range are filled with zeros.
    """
    monthly_totals = materialize(
        with_dimension_attributes(
            star["fact_encounters"], star, DIM_SPECIALTY, "specialty_name"
        )
        .groupBy("specialty_name", month_start_from_key("date_key").alias("month"))
        .agg(
            count("*").alias("total_encounters"),
            F.sum("total_allowed_amount").alias("revenue"),
        )
    )
    month_range = monthly_totals.agg(
        struct(F.min("month").alias("first"), F.max("month").alias("last"))
    ).scalar()
    month_spine = (
        monthly_totals.select("specialty_name")
        .distinct()
        .withColumn("span", month_range)
        .withColumn(
            "step",
            explode(
                sequence(lit(0), month_index("span.last") - month_index("span.first"))
            ),
        )
        .select(
            "specialty_name",
            add_months("span.first", "step").alias("month"),
            lit(0).alias("total_encounters"),
        )
    )
    gap_filled = (
        union_by_name([monthly_totals, month_spine])
        .groupBy("specialty_name", "month")
        .agg(
            F.sum("total_encounters").alias("total_encounters"),
            sum_amounts("revenue").alias("revenue"),
        )
    )

    revenue = col("revenue")
    specialty_window = Window.partitionBy("specialty_name").orderBy("month")
    ytd_window = Window.partitionBy("specialty_name", year("month")).orderBy("month")
    return gap_filled.select(
        "specialty_name",
        month_label("month").alias("encounter_month"),
        "total_encounters",
        revenue,
        (revenue - lag(revenue, 1).over(specialty_window))
        .cast(MONEY_TOTAL_TYPE)
        .alias("change_on_month"),
        (revenue - lag(revenue, 12).over(specialty_window))
        .cast(MONEY_TOTAL_TYPE)
        .alias("change_on_year"),
        F.sum(revenue)
        .over(ytd_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_year_to_date"),
    )


def revenue_by_diagnosis(star: Tables) -> DataFrame:
    """Compute allocated revenue (additive) and involved revenue (full encounter totals) per diagnosis code.

    An encounter's total is split equally across its diagnoses in whole cents, and the remainder goes to the lowest
    diagnosis ID. The bridge is unique per encounter and diagnosis, so window partitions are bounded by the size of
    the diagnosis dimension.
    """
    diagnoses = with_dimension_attributes(
        star["bridge_encounter_diagnoses"],
        star,
        DIM_DIAGNOSIS,
        "diagnosis_id",
        "icd10_code",
    )
    totals = star["fact_encounters"].selectExpr(
        "encounter_key", "total_allowed_amount AS total"
    )
    encounter_window = Window.partitionBy("encounter_key")
    allocation_weights = (
        diagnoses.repartition("encounter_key")
        .groupBy("encounter_key", "icd10_code")
        .agg(
            count("*").cast("int").alias("parts"),
            F.min("diagnosis_id").alias("lowest_id"),
        )
        .withColumn("all_parts", F.sum("parts").over(encounter_window).cast("int"))
        .withColumn(
            "takes_odd_cents",
            col("lowest_id") == F.min("lowest_id").over(encounter_window),
        )
    )
    equal_share_sql = f"CAST((total - odd_cents) / all_parts AS {MONEY_TOTAL_TYPE})"
    return (
        allocation_weights.join(totals, "encounter_key")
        .withColumn("odd_cents", expr("total % (all_parts * 0.01)"))
        .withColumn(
            "share",
            expr(f"{equal_share_sql} * parts + if(takes_odd_cents, odd_cents, 0)"),
        )
        .groupBy("icd10_code")
        .agg(
            count("*").alias("encounter_count"),
            sum_amounts("share").alias("allocated_revenue"),
            sum_amounts("total").alias("involved_revenue"),
        )
    )


def claim_margin_denials(source: Tables, denied_status: str = DENIED) -> DataFrame:
    """Compute the margin (claimed minus allowed) and the share of claims with ``denied_status`` per specialty."""
    totals = (
        with_specialty(_join_bills_to_dated_encounters(source), source)
        .groupBy("specialty_name")
        .agg(
            count("*").alias("claims"),
            sum_amounts("claim_amount").alias("total_claimed"),
            sum_amounts("allowed_amount").alias("total_allowed"),
            count_if(col("claim_status") == denied_status).alias("denied_claims"),
        )
    )
    return totals.select(
        "specialty_name",
        "claims",
        "total_claimed",
        "total_allowed",
        (col("total_claimed") - col("total_allowed"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("margin"),
        "denied_claims",
        rate(col("denied_claims"), col("claims")).alias("denial_rate"),
    )


def claim_lag_triangle(source: Tables) -> DataFrame:
    """Break down each admission month's revenue by claim month, reconciling the two revenue-by-specialty reports."""
    totals = (
        _join_bills_to_dated_encounters(source)
        .groupBy(
            truncate_to_month("encounter_date").alias("admitted"),
            truncate_to_month("claim_date").alias("claimed"),
        )
        .agg(
            count("*").alias("claims"),
            sum_amounts("allowed_amount").alias("allowed_amount"),
        )
    )
    # Claims with a null date sort first and are excluded from the sum, so their own running total is null.
    cumulative_window = Window.partitionBy("admitted").orderBy(
        col("claimed").asc_nulls_first()
    )
    running_total = F.sum(when(isnotnull("claimed"), col("allowed_amount"))).over(
        cumulative_window
    )
    return totals.select(
        month_label("admitted").alias("encounter_month"),
        month_label("claimed").alias("claim_month"),
        (month_index("claimed") - month_index("admitted")).alias("lag_months"),
        "claims",
        "allowed_amount",
        running_total.cast(MONEY_TOTAL_TYPE).alias("cumulative_allowed"),
    )


def _join_bills_to_dated_encounters(source: Tables) -> DataFrame:
    return source["billing"].join(
        source["encounters"].filter(has_admission_time()), "encounter_id"
    )
