"""Restatements made by each daily load to the report by admission month and specialty.

The report is not recomputed for each day. Bills and encounters are modeled as signed *deltas* effective from their
``load_date``, or from the initial extract if that is null. Deltas propagate from bills to encounters, providers and
specialties and are aggregated at each level, so the cost scales with the number of rows and changes without being
multiplied by the number of days.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, greatest, lit, stack, struct

from wardhouse.functions.dates import month_label, truncate_to_month
from wardhouse.functions.measures import sum_amounts, zero_if_null
from wardhouse.operators.joins import lookup_join, union_by_name
from wardhouse.schema.production import BILLING, ENCOUNTERS, PROVIDERS, SPECIALTIES
from wardhouse.schema.star import MONEY_TOTAL_TYPE
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.changes import get_latest_changes_per_load, get_state_transitions

_MEASURE_COLUMNS = ("encounters", "revenue")


def revenue_restatements(source: Tables, feed: DataFrame) -> DataFrame:
    """Return the restated totals and deltas of the groups whose encounters or revenue changed on each load date.

    Groups are keyed by admission month and the provider's specialty as of the load date. The specialty is null if
    the provider or specialty is not found.
    """

    def build_changelog(
        table: Table, get_state: Callable[[Column], Column]
    ) -> DataFrame:
        """Emit each row's initial or new state as ``place`` (``sign`` 1) and retract its previous state (-1)."""
        extract_rows = source[table.name]
        old_state = get_state(col("old"))
        new_state = get_state(col("new"))
        transitions = get_state_transitions(
            extract_rows, get_latest_changes_per_load(feed, table), table
        ).filter(~old_state.eqNullSafe(new_state))
        signed_states = stack(lit(2), lit(-1), old_state, lit(1), new_state).alias(
            "sign", "place"
        )
        initial_states = extract_rows.select(
            table.id,
            lit(1).alias("sign"),
            get_state(struct(*table.columns)).alias("place"),
        )
        return union_by_name(
            [
                initial_states,
                transitions.select(
                    col("row_id").alias(table.id), "load_date", signed_states
                ),
            ]
        )

    billing_changelog = build_changelog(
        BILLING,
        lambda row: _named_struct(
            encounter_id=row["encounter_id"], amount=row["allowed_amount"]
        ),
    )
    revenue_deltas = billing_changelog.selectExpr(
        "place.encounter_id", "load_date", "sign * place.amount AS revenue"
    )
    encounter_changelog = build_changelog(
        ENCOUNTERS,
        lambda row: _named_struct(
            month=truncate_to_month(row["encounter_date"]),
            provider_id=row["provider_id"],
        ),
    )
    count_deltas = encounter_changelog.selectExpr(
        "place.*", "load_date", "sign AS encounters"
    )
    by_encounter = _sum_deltas(revenue_deltas.withColumn("encounters", lit(0)))
    by_provider = _sum_deltas(
        union_by_name(
            [
                count_deltas,
                _propagate_deltas(by_encounter, encounter_changelog, ENCOUNTERS),
            ]
        ).dropna(subset=["month"])
    )

    provider_changelog = build_changelog(
        PROVIDERS, lambda row: _named_struct(specialty_id=row["specialty_id"])
    )
    specialty_changelog = build_changelog(
        SPECIALTIES, lambda row: _named_struct(listed_id=row["specialty_id"])
    )
    by_specialty = _propagate_deltas(
        _sum_deltas(_propagate_deltas(by_provider, provider_changelog, PROVIDERS)),
        specialty_changelog,
        SPECIALTIES,
    )
    by_specialty = _sum_deltas(by_specialty.dropna(subset=["listed_id"]))
    # Derive the null-specialty group by subtracting the matched specialties from the overall total.
    negated_deltas = by_specialty.drop("listed_id").withColumns(
        {name: -col(name) for name in _MEASURE_COLUMNS}
    )
    deltas = _sum_deltas(
        union_by_name([by_specialty, by_provider.drop("provider_id"), negated_deltas])
    )

    cumulative_window = Window.partitionBy("month", "listed_id").orderBy(
        asc_nulls_first("load_date")
    )
    return deltas.select(
        "load_date",
        month_label("month").alias("encounter_month"),
        col("listed_id").alias("specialty_id"),
        F.sum("encounters").over(cumulative_window).alias("total_encounters"),
        F.sum("revenue")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_allowed_revenue"),
        col("encounters").alias("encounter_change"),
        col("revenue").alias("revenue_change"),
    ).filter("load_date IS NOT NULL AND (encounter_change <> 0 OR revenue_change <> 0)")


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _propagate_deltas(
    deltas: DataFrame, changelog: DataFrame, table: Table
) -> DataFrame:
    """Join deltas to a table's changelog, replacing its ID with the state columns.

    Each output row is multiplied by the changelog entry's sign and takes the later of the two load dates.
    """
    joined = lookup_join(
        deltas, changelog.withColumnRenamed("load_date", "step_date"), table.id, "inner"
    )
    signed_measures = {name: col("sign") * col(name) for name in _MEASURE_COLUMNS}
    propagated = joined.withColumns(
        {"load_date": greatest("load_date", "step_date"), **signed_measures}
    )
    return propagated.select(
        *(name for name in deltas.columns if name != table.id), "place.*"
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    grouped = deltas.groupBy(
        *(name for name in deltas.columns if name not in _MEASURE_COLUMNS)
    )
    return grouped.agg(
        zero_if_null(F.sum("encounters")).alias("encounters"),
        sum_amounts("revenue").alias("revenue"),
    )
