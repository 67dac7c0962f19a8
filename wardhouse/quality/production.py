"""Row-level data quality checks on an extract, so that errors can be corrected at the source."""

from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from wardhouse.functions.clinical import has_admission_time
from wardhouse.operators.joins import lookup_join, union_by_name
from wardhouse.plans.fact import aggregate_bill_totals
from wardhouse.quality.constraints import (
    get_unique_keys,
    find_null_violations,
    find_foreign_key_violations,
    find_length_violations,
    find_duplicate_keys,
)
from wardhouse.schema.production import (
    BILLING,
    ENCOUNTER_DIAGNOSES,
    ENCOUNTER_PROCEDURES,
    ENCOUNTERS,
    PRODUCTION_TABLES,
)
from wardhouse.schema.star import FACT_ENCOUNTERS
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.changes import changed_row_id

MAX_AMOUNT = Decimal("9999999999.99")
"""Maximum value of production's money type, decimal(12,2)."""


def check_unique(source: Tables) -> DataFrame:
    """Find duplicate ids, MRNs, specialty codes and links."""
    return find_duplicate_keys(get_unique_keys(source, PRODUCTION_TABLES))


def check_foreign_keys(source: Tables, feed: DataFrame) -> DataFrame:
    """Find orphaned foreign keys. ``arrives_on`` is the load date of a late-arriving parent; null if none arrives."""
    arrivals = feed.groupBy(
        col("source_table").alias("parent_table"), changed_row_id().alias("missing_id")
    ).agg(F.min("load_date").alias("arrives_on"))
    return lookup_join(
        find_foreign_key_violations(source, PRODUCTION_TABLES),
        arrivals,
        ["parent_table", "missing_id"],
    ).drop("parent_table")


def check_not_null(source: Tables) -> DataFrame:
    """Find nulls in columns the warehouse requires, with their ``effect``: not_loaded or unknown_key."""
    is_link_table = col("table_name").isin(
        ENCOUNTER_DIAGNOSES.name, ENCOUNTER_PROCEDURES.name
    )
    effect = when(
        is_link_table | (col("column_name") == "encounter_date"), "not_loaded"
    ).otherwise("unknown_key")
    return find_null_violations(source, PRODUCTION_TABLES).withColumn("effect", effect)


def check_domains(source: Tables) -> DataFrame:
    """Find strings over their length limit and encounter totals that overflow production's money type.

    The warehouse stores both in full; they would only fail if written back to a database with those types.
    """
    totals = aggregate_bill_totals(source["billing"]).unpivot(
        "encounter_id", None, "column_name", "amount"
    )
    overflows = (
        totals.filter(F.abs("amount") > MAX_AMOUNT)
        .join(source["encounters"].filter(has_admission_time()), "encounter_id")
        .selectExpr(
            f"'{FACT_ENCOUNTERS.name}' AS table_name",
            "column_name",
            "encounter_id AS row_id",
            "amount",
        )
    )
    return union_by_name([find_length_violations(source, PRODUCTION_TABLES), overflows])


def check_double_entries(source: Tables) -> DataFrame:
    """Find encounters and bills that duplicate an earlier row in every column but the id, using null-safe equality.

    The warehouse cannot tell which are mistakes and loads them all, so each duplicate inflates volumes or revenue.

    Returns:
        ``table_name``, ``row_id`` and ``original_id``, the lowest id among the matching rows.
    """

    def find_duplicates(table: Table) -> DataFrame:
        content = struct(*(name for name in table.columns if name != table.id))
        entries = source[table.name].select(
            col(table.id).alias("row_id"), content.alias("content")
        )
        originals = entries.groupBy("content").agg(
            F.min("row_id").alias("original_id"), count("*").alias("entries")
        )
        duplicates = lookup_join(
            entries, originals.filter("entries > 1"), "content", "inner"
        ).filter("row_id > original_id")
        return duplicates.select(
            lit(table.name).alias("table_name"), "row_id", "original_id"
        )

    return union_by_name([find_duplicates(ENCOUNTERS), find_duplicates(BILLING)])


def check_chronology(source: Tables) -> DataFrame:
    """Find out-of-order dates, which the warehouse loads unchanged and which distort lengths of stay, ages and lags.

    Admission and discharge are compared as timestamps, so a same-day violation is reported as 0 days. If either
    event has only a date, both are compared as dates.

    Returns:
        ``table_name`` and ``row_id`` of the row with the suspect date, the ``problem``, and the difference in ``days``.
    """
    stays = source["encounters"].selectExpr(
        "encounter_id",
        "patient_id",
        "encounter_date AS admission",
        "discharge_date AS discharge",
    )
    stays_with_birth = stays.join(
        source["patients"].selectExpr("patient_id", "date_of_birth AS birth"),
        "patient_id",
        "left",
    )
    procedures = source["encounter_procedures"].withColumnRenamed(
        "procedure_date", "procedure"
    )
    claims = source["billing"].withColumnRenamed("claim_date", "claim")

    def build_order_check(earlier: str, later: str) -> str:
        days = f"datediff(date({earlier}), date({later}))"
        is_out_of_order = (
            f"{later} < {earlier}"
            if (earlier, later) == ("admission", "discharge")
            else f"{days} > 0"
        )
        return f"'{later}_before_{earlier}', {days}, {is_out_of_order}"

    def find_order_violations(
        table: Table, df: DataFrame, *event_columns: str
    ) -> DataFrame:
        checks = [build_order_check(*pair) for pair in pairwise(event_columns)]
        stack_expr = (
            f"stack({len(checks)}, {', '.join(checks)}) AS (problem, days, is_wrong)"
        )
        check_results = df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.id} AS row_id", stack_expr
        )
        return check_results.filter("is_wrong").drop("is_wrong")

    return union_by_name(
        [
            find_order_violations(
                ENCOUNTERS, stays_with_birth, "birth", "admission", "discharge"
            ),
            find_order_violations(
                ENCOUNTER_PROCEDURES,
                procedures.join(stays, "encounter_id"),
                "admission",
                "procedure",
                "discharge",
            ),
            find_order_violations(
                BILLING, claims.join(stays, "encounter_id"), "admission", "claim"
            ),
        ]
    )
