"""Point-in-time lookup of patient and provider attributes as of each encounter's admission."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from wardhouse.functions.clinical import has_admission_time
from wardhouse.operators.versions import (
    EFFECTIVE_END,
    IS_CURRENT,
    EFFECTIVE_START,
    point_in_time_join,
)
from wardhouse.plans.dimensions import PATIENT, PROVIDER
from wardhouse.schema.production import ENCOUNTERS
from wardhouse.schema.table import Tables
from wardhouse.sources.changes import get_latest_state

_OUTPUT_COLUMNS = {
    PATIENT: (
        f"{EFFECTIVE_START} AS patient_version_start",
        "last_name",
        "gender",
        "mrn",
    ),
    PROVIDER: (
        f"{EFFECTIVE_START} AS provider_version_start",
        "provider_name",
        "credential",
    ),
}


def get_versions_at_admission(
    source: Tables, feed: DataFrame, extract_date: date
) -> DataFrame:
    """Join each dated encounter's latest state to the versions in effect on its admission date; null if unmatched.

    These are the versions that a refreshed warehouse's facts would reference, computed without loading a warehouse.
    """
    encounters = get_latest_state(source, feed)["encounters"].filter(
        has_admission_time()
    )
    for dimension, output_columns in _OUTPUT_COLUMNS.items():
        join_key = dimension.natural_key
        history = dimension.history(source[dimension.source.name], feed, extract_date)
        versions = history.selectExpr(
            join_key, EFFECTIVE_START, EFFECTIVE_END, IS_CURRENT, *output_columns
        )
        encounters = point_in_time_join(
            encounters, versions, join_key, to_date("encounter_date")
        )
    return encounters.drop(
        *(name for name in ENCOUNTERS.columns if name != ENCOUNTERS.id)
    )
