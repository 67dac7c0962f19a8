"""Patient visit timelines for longitudinal analysis, excluding names, birth dates and medical record numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    isnull,
    lag,
    row_number,
    sort_array,
    struct,
    when,
)

from wardhouse.functions.dates import date_from_key
from wardhouse.operators.joins import union_by_name
from wardhouse.plans.bridges import DIAGNOSIS_BRIDGE, PROCEDURE_BRIDGE, Bridge
from wardhouse.reports.attributes import with_dimension_attributes
from wardhouse.reports.volumes import with_specialty_and_type
from wardhouse.schema.star import FACT_ENCOUNTERS, MONEY_TOTAL_TYPE
from wardhouse.schema.table import Layout, Table, Tables
from wardhouse.sources.store import Snapshot, Store

PATIENT_TIMELINE = Table(
    "patient_timeline",
    {
        "encounter_id": "bigint",
        "date_key": "int",
        "patient_id": "bigint",
        "visit_number": "bigint",
        "days_since_previous": "int",
        "specialty_name": "string",
        "encounter_type_code": "string",
        "icd10_codes": "array<string>",
        "cpt_codes": "array<string>",
        "total_allowed_amount": MONEY_TOTAL_TYPE,
    },
    layout=Layout(sort_by=("patient_id", "visit_number"), searched_by=("patient_id",)),
)


def publish_timeline(store: Store) -> Snapshot:
    """Overwrite the timeline with one row per encounter fact. Visits of Unknown patients have a null visit number."""
    transaction = store.begin()
    facts = transaction[FACT_ENCOUNTERS.name]
    visits = union_by_name(
        [
            _with_visit_numbers(facts.filter("patient_id IS NOT NULL")),
            facts.filter("patient_id IS NULL"),
        ]
    )
    for bridge, code_column in (
        (DIAGNOSIS_BRIDGE, "icd10_code"),
        (PROCEDURE_BRIDGE, "cpt_code"),
    ):
        visits = visits.join(
            _collect_code_lists(transaction, bridge, code_column),
            "encounter_key",
            "left",
        )
        visits = visits.withColumn(f"{code_column}s", coalesce("codes", array())).drop(
            "codes"
        )
    transaction.replace(PATIENT_TIMELINE, with_specialty_and_type(visits, transaction))
    return transaction.commit("publish timeline")


def _with_visit_numbers(visits: DataFrame) -> DataFrame:
    """Number each patient's visits by date and encounter ID, and add the days since the previous visit.

    To limit skew, each window partition holds either a patient's visits on one date or one row per visit date.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("date_key")
    visit_date = date_from_key("date_key")
    daily_counts = visits.groupBy("patient_id", "date_key").count()
    daily_counts = daily_counts.withColumns(
        {
            "before": F.sum("count").over(patient_window) - col("count"),
            "gap": datediff(visit_date, lag(visit_date).over(patient_window)),
        }
    )
    rank_in_day = row_number().over(
        Window.partitionBy("patient_id", "date_key").orderBy("encounter_id")
    )
    return visits.join(daily_counts, ["patient_id", "date_key"]).withColumns(
        {
            "visit_number": col("before") + rank_in_day,
            "days_since_previous": when(rank_in_day == 1, col("gap")).otherwise(0),
        }
    )


def _collect_code_lists(star: Tables, bridge: Bridge, code_column: str) -> DataFrame:
    """Collect each encounter's ``codes`` into an array ordered by sequence or date, then by ID.

    Array length is bounded by the size of the code dimension.

    Bridge tables are clustered by code, so the narrow bridge rows are repartitioned by encounter first; partial
    aggregation before the shuffle would only produce single-element lists. Collecting over a window needs one sort,
    whereas ``groupBy`` would need two, plus another for the downstream join.
    """
    order_column = bridge.own_columns[0]
    id_column = bridge.codes.natural_key
    repartitioned = (
        star[bridge.table.name]
        .repartition("encounter_key")
        .sortWithinPartitions(*bridge.table.key)
    )
    encounter_codes = with_dimension_attributes(
        repartitioned, star, bridge.codes.table, id_column, code_column
    ).dropna(subset=[code_column])
    encounter_window = Window.partitionBy("encounter_key").orderBy(
        bridge.codes.table.id
    )
    unbounded_window = encounter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    code_structs = collect_list(
        struct(isnull(order_column), order_column, id_column, code_column)
    ).over(unbounded_window)
    deduplicated = encounter_codes.withColumns(
        {"ranked": code_structs, "nth": row_number().over(encounter_window)}
    ).filter("nth = 1")
    return deduplicated.select(
        "encounter_key", sort_array("ranked")[code_column].alias("codes")
    )
