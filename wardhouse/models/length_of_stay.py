"""Predict inpatient length of stay, in days, at admission time.

The model is fitted on log-transformed days, which limits the influence of the few stays that last months. Predictions
therefore lie near the median of similar stays, which minimizes absolute error.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofweek, isnotnull, log1p, to_date, when

from wardhouse.functions.clinical import (
    has_admission_time,
    is_inpatient,
    length_of_stay_days,
)
from wardhouse.models.features import (
    ADMISSION_CATEGORICAL_FEATURES,
    ADMISSION_NUMERIC_FEATURES,
    with_admission_features,
)
from wardhouse.models.linear import LinearModel
from wardhouse.schema.table import Tables

MODEL = LinearModel(
    numeric=ADMISSION_NUMERIC_FEATURES,
    categorical=(*ADMISSION_CATEGORICAL_FEATURES, "department_id", "weekday"),
    is_classifier=False,
    without_examples=0.0,
    shrinkage=10,
)


def examples(source: Tables) -> DataFrame:
    """Return inpatient stays that have an admission time, with features and ``actual_days`` (null if open or negative)."""
    stays = with_admission_features(
        source["encounters"].filter(is_inpatient() & has_admission_time()), source
    )
    return (
        stays.withColumn("weekday", dayofweek("encounter_date"))
        .withColumn(
            "actual_days", when(length_of_stay_days() >= 0, length_of_stay_days())
        )
        .select(
            "encounter_id",
            "encounter_date",
            "discharge_date",
            "actual_days",
            *MODEL.features
        )
    )


def train(stays: DataFrame, model_path: str, cutoff_date: date) -> None:
    """Train on stays discharged before ``cutoff_date`` and save the model."""
    discharged = stays.filter(
        isnotnull("actual_days") & (to_date("discharge_date") < cutoff_date)
    )
    MODEL.train(discharged.withColumn("label", log1p("actual_days")), model_path)


def score(stays: DataFrame, model_path: str, since: date) -> DataFrame:
    """Return ``predicted_days`` for each stay admitted on or after ``since``, including open stays."""
    scored = MODEL.score(stays.filter(to_date("encounter_date") >= since), model_path)
    return scored.selectExpr(
        "encounter_id", "actual_days", "greatest(expm1(estimate), 0) AS predicted_days"
    )
