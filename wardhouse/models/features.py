"""Features of a stay that are available at admission time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p, tanh

from wardhouse.functions.clinical import age_on
from wardhouse.operators.bands import Band, summarize_events
from wardhouse.operators.joins import lookup_join
from wardhouse.reports.attributes import with_specialty
from wardhouse.schema.table import Tables

ADMISSION_NUMERIC_FEATURES = ("age", "age_squared", "recent_visits")
ADMISSION_CATEGORICAL_FEATURES = ("specialty_name", "specialty_id", "gender")


def with_admission_features(
    stays: DataFrame, source: Tables, lookback_days: int = 365
) -> DataFrame:
    """Add patient age and gender, the specialty, and the patient's visits in the ``lookback_days`` before the stay.

    The fixed lookback window yields a visit rate, whereas an all-time count would grow with the extract's history.
    Age is scaled with tanh, which saturates far from middle age, so placeholder and future birth dates have little
    leverage.
    """
    lookback_band = Band.by_calendar(
        "patient_id", "encounter_date", "encounter_date", lookback_days
    ).backwards()
    with_visits = summarize_events(
        stays, source["encounters"], lookback_band, col("encounter_id")
    )
    enriched = lookup_join(
        with_visits,
        source["patients"].select("patient_id", "date_of_birth", "gender"),
        "patient_id",
    )

    scaled_age = 2 * tanh((age_on("encounter_date") - 50) / 50)
    return with_specialty(enriched, source).withColumns(
        {
            "age": scaled_age,
            "age_squared": scaled_age * scaled_age,
            "recent_visits": log1p("event_count"),
        }
    )
