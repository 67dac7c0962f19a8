"""Helpers for joining the descriptive attributes that reports group by."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from wardhouse.schema.star import DIM_DATE, DIM_PATIENT, UNKNOWN
from wardhouse.schema.table import Table, Tables


def with_dimension_attributes(
    df: DataFrame, star: Tables, dimension: Table, *attributes: str
) -> DataFrame:
    """Join a dimension's attributes on its key. The load has already verified that every key has a match."""
    return df.join(star[dimension.name].select(dimension.id, *attributes), dimension.id)


def with_calendar_date(
    df: DataFrame, star: Tables, join_key: str, alias: str
) -> DataFrame:
    """Join the role-playing date dimension on ``join_key``, adding its date as ``alias`` (null if unmatched)."""
    return df.join(
        star[DIM_DATE.name].selectExpr(
            f"date_key AS {join_key}", f"calendar_date AS {alias}"
        ),
        join_key,
        "left",
    )


def with_known_specialty(encounters: DataFrame, source: Tables) -> DataFrame:
    """Add the provider's ``specialty_name``, dropping encounters whose provider or specialty is missing."""
    return _join_specialty(encounters, source, "inner").drop("has_specialty")


def with_specialty(encounters: DataFrame, source: Tables) -> DataFrame:
    """Add ``specialty_name``: Unknown if the provider or specialty is missing, null if the specialty has no name."""
    specialty_name = when(col("has_specialty"), col("specialty_name")).otherwise(
        UNKNOWN
    )
    return (
        with_specialty_if_found(encounters, source)
        .withColumn("specialty_name", specialty_name)
        .drop("has_specialty")
    )


def with_specialty_if_found(encounters: DataFrame, source: Tables) -> DataFrame:
    """Add a non-null ``has_specialty`` flag and, where it is true, the provider's ``specialty_name``."""
    return _join_specialty(encounters, source, "left").withColumn(
        "has_specialty", isnotnull("has_specialty")
    )


def count_patients(patient_column: str = "patient_id") -> Column:
    """Return an aggregate for the exact distinct patient count in facts, with all Unknown patients counted as one."""
    distinct_args = (
        patient_column
        if patient_column == DIM_PATIENT.id
        else f"{patient_column} IS NULL, coalesce({patient_column}, 0)"
    )
    return expr(f"count(DISTINCT {distinct_args}) AS unique_patients")


def in_report_order(groups: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a final report in a single partition. Its size must be bounded by the calendar and small lookup tables.

    ``orderBy`` would run the final aggregation twice, the first time only to sample it for range partitioning.
    """
    return groups.repartition(1).sortWithinPartitions(*order)


def _join_specialty(encounters: DataFrame, source: Tables, how: str) -> DataFrame:
    providers = source["providers"].select("provider_id", "specialty_id")
    specialties = source["specialties"].selectExpr(
        "specialty_id", "specialty_name", "true AS has_specialty"
    )
    return encounters.join(providers, "provider_id", how).join(
        specialties, "specialty_id", how
    )
