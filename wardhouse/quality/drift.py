"""Detect drift between the stored facts and production."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, when

from wardhouse.functions.clinical import has_admission_time
from wardhouse.functions.dates import date_key
from wardhouse.functions.measures import zero_if_null
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.merge import INSERTED, REMOVED, UPDATED, diff_rows
from wardhouse.plans.fact import DETAIL_MEASURES, with_detail_measures
from wardhouse.plans.natural_ids import facts_by_natural_id
from wardhouse.schema.production import DEPARTMENTS, PATIENTS, PROVIDERS, SPECIALTIES
from wardhouse.schema.star import MONEY_TOTAL_TYPE
from wardhouse.schema.table import Tables

COMPARED_COLUMNS = (
    "date_key",
    "discharge_date_key",
    "patient_id",
    "provider_id",
    "specialty_id",
    "department_id",
    "encounter_type",
    *DETAIL_MEASURES,
)


def warehouse_drift(source: Tables, star: Tables) -> DataFrame:
    """Return the encounters whose stored fact differs from the one derived from current production data.

    Returns:
        ``encounter_id``; its ``status`` in the warehouse (missing, surplus or stale); ``stale_columns`` for stale
        facts; and ``allowed_gap``, the revenue that a refresh would add.
    """
    stored_and_expected = (
        facts.select("encounter_id", *COMPARED_COLUMNS)
        for facts in (facts_by_natural_id(star), _build_expected_facts(source))
    )
    changed_columns = (
        when(~expr(f"old.{name} <=> new.{name}"), name) for name in COMPARED_COLUMNS
    )
    allowed_gap = zero_if_null("new.total_allowed_amount") - zero_if_null(
        "old.total_allowed_amount"
    )
    return diff_rows(*stored_and_expected, ["encounter_id"], null_keys=False).select(
        "encounter_id",
        expr(
            f"decode(action, '{INSERTED}', 'missing', '{REMOVED}', 'surplus', 'stale') AS status"
        ),
        when(col("action") == UPDATED, concat_ws(",", *changed_columns)).alias(
            "stale_columns"
        ),
        allowed_gap.cast(MONEY_TOTAL_TYPE).alias("allowed_gap"),
    )


def _build_expected_facts(source: Tables) -> DataFrame:
    """Build facts and measures for encounters with an admission time, setting unmatched foreign keys to null.

    Measures are joined last, so the lookups shuffle only ids and dates and the result is partitioned by encounter id.
    """
    date_keys = {
        "date_key": date_key("encounter_date"),
        "discharge_date_key": date_key("discharge_date"),
    }
    facts = source["encounters"].filter(has_admission_time()).withColumns(date_keys)
    for table, *extra_columns in (
        (PATIENTS,),
        (PROVIDERS, "specialty_id"),
        (SPECIALTIES,),
        (DEPARTMENTS,),
    ):
        joined = lookup_join(
            facts,
            source[table.name].select(
                table.id, col(table.id).alias("found"), *extra_columns
            ),
            table.id,
        )
        facts = joined.drop(table.id).withColumnRenamed("found", table.id)
    return with_detail_measures(facts, source).withColumns(
        {name: zero_if_null(name) for name in DETAIL_MEASURES}
    )
