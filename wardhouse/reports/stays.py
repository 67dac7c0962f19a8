"""Length of stay and department occupancy reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    explode,
    expr,
    inline,
    last_day,
    lead,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
)

from wardhouse.functions.clinical import (
    has_admission_time,
    is_discharged,
    is_inpatient,
    length_of_stay_days,
)
from wardhouse.functions.dates import month_label, month_start_from_key
from wardhouse.functions.measures import zero_if_null, rate
from wardhouse.plans.fact import aggregate_bill_totals
from wardhouse.reports.attributes import with_dimension_attributes, with_specialty
from wardhouse.reports.volumes import with_specialty_and_type
from wardhouse.schema.star import DIM_DEPARTMENT
from wardhouse.schema.table import Tables

QUANTILE_ACCURACY = 2000
"""Accuracy for ``percentile_approx``. The relative rank error is at most ``1 / QUANTILE_ACCURACY``."""


def length_of_stay_summary(star: Tables) -> DataFrame:
    """Compute encounter and discharge counts and mean and maximum length of stay per specialty and encounter type."""
    stay_days = col("length_of_stay_days")
    return (
        with_specialty_and_type(star["fact_encounters"], star)
        .groupBy("specialty_name", "encounter_type_code")
        .agg(
            count("*").alias("total_encounters"),
            count(stay_days).alias("discharged"),
            avg(stay_days).alias("mean_stay_days"),
            F.max(stay_days).alias("longest_stay_days"),
        )
    )


def stay_and_revenue_quantiles(
    source: Tables, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of inpatient length of stay and revenue per specialty.

    Mergeable quantile sketches avoid sorting all of a specialty's values in a single task.
    """
    stays = source["encounters"].filter(is_inpatient() & has_admission_time())
    stays_with_totals = with_specialty(stays, source).join(
        aggregate_bill_totals(source["billing"]), "encounter_id", "left"
    )
    measures = stays_with_totals.select(
        "specialty_name",
        length_of_stay_days().cast("double").alias("length_of_stay_days"),
        zero_if_null("total_allowed_amount")
        .cast("double")
        .alias("total_allowed_amount"),
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("specialty_name", None, "measure_name", "value")
        .dropna(subset=["value"])
        .groupBy("specialty_name", "measure_name")
        .agg(count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "specialty_name",
            "measure_name",
            "value_count",
            inline(arrays_zip("percentile", "estimate")),
        )
        .select(
            "specialty_name", "measure_name", "percentile", "value_count", "estimate"
        )
    )


def department_utilization(star: Tables) -> DataFrame:
    """Compute monthly encounter counts and utilization (inpatient days / available bed days) per department.

    All days of a stay are attributed to its admission month. See ``department_daily_census`` for nightly occupancy.
    """
    inpatient_days = zero_if_null(
        F.sum(when(col("is_readmission_candidate"), col("length_of_stay_days")))
    )
    monthly_totals = (
        star["fact_encounters"]
        .groupBy("department_key", month_start_from_key("date_key").alias("month"))
        .agg(
            count("*").alias("total_encounters"), inpatient_days.alias("inpatient_days")
        )
    )
    bed_days = _bed_capacity().cast("bigint") * dayofmonth(last_day("month"))
    return with_dimension_attributes(
        monthly_totals,
        star,
        DIM_DEPARTMENT,
        "department_id",
        "department_name",
        "capacity",
    ).select(
        "department_id",
        month_label("month").alias("encounter_month"),
        "department_name",
        "total_encounters",
        "inpatient_days",
        rate(col("inpatient_days"), bed_days).alias("utilization"),
    )


def department_daily_census(source: Tables, extract_date: date) -> DataFrame:
    """Count occupied inpatient beds per department and night. Open stays occupy a bed until ``extract_date``.

    To avoid exploding every stay into nights, each stay contributes +1 on its admission date and -1 on its discharge
    date. The running totals of these daily deltas are then forward-filled over the dates in between.
    """
    stays = (
        source["encounters"]
        .filter(is_inpatient())
        .select(
            "department_id",
            to_date("encounter_date").alias("arrival"),
            coalesce(to_date("discharge_date"), lit(extract_date)).alias("departure"),
            (~is_discharged()).cast("int").alias("is_open"),
        )
    )
    daily_deltas = (
        stays.filter("arrival < departure")
        .selectExpr(
            "department_id",
            "is_open",
            "stack(2, arrival, 1, departure, -1) AS (day, beds)",
        )
        .groupBy("department_id", "day")
        .agg(
            F.sum("beds").alias("beds"),
            F.sum(col("beds") * col("is_open")).alias("open_beds"),
        )
    )
    department_window = Window.partitionBy("department_id").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "occupied_beds": F.sum("beds").over(department_window),
            "open_stays": F.sum("open_beds").over(department_window),
            "nights": datediff(lead("day").over(department_window), "day"),
        }
    )
    return (
        running_totals.filter("occupied_beds > 0")
        .join(source["departments"], "department_id")
        .withColumn("night", explode(sequence(lit(0), col("nights") - 1)))
        .select(
            "department_id",
            date_add("day", "night").alias("census_date"),
            "occupied_beds",
            "open_stays",
            (col("occupied_beds") / _bed_capacity()).alias("occupancy"),
        )
    )


def _bed_capacity() -> Column:
    """Return the department's capacity, or null if it is not positive, to avoid division by zero."""
    return expr("if(capacity > 0, capacity, NULL)")
