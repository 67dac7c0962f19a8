"""Predict, at discharge, the probability that an inpatient is readmitted 1 to 30 calendar days later."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull, lit, log1p, to_date

from wardhouse.functions.clinical import (
    has_admission_time,
    is_discharged,
    is_inpatient,
    length_of_stay_days,
)
from wardhouse.models.features import (
    ADMISSION_CATEGORICAL_FEATURES,
    ADMISSION_NUMERIC_FEATURES,
    with_admission_features,
)
from wardhouse.models.linear import LinearModel
from wardhouse.operators.bands import flag_any_event
from wardhouse.plans.fact import count_diagnoses, count_procedures
from wardhouse.reports.readmissions import READMISSION_DAYS, calendar_band
from wardhouse.schema.table import Tables

MODEL = LinearModel(
    numeric=(*ADMISSION_NUMERIC_FEATURES, "days_stayed", "diagnoses", "procedures"),
    categorical=ADMISSION_CATEGORICAL_FEATURES,
    is_classifier=True,
    without_examples=0.5,
    shrinkage=10,
)


def examples(source: Tables) -> DataFrame:
    """Return inpatient stays that have a patient ID and both dates, with features and the ``returned`` label."""
    encounters = source["encounters"]
    stays = encounters.filter(
        is_inpatient()
        & has_admission_time()
        & is_discharged()
        & isnotnull("patient_id")
    )
    return (
        flag_any_event(
            with_admission_features(stays, source),
            encounters,
            calendar_band(),
            "returned",
        )
        .join(count_diagnoses(source), "encounter_id", "left")
        .join(count_procedures(source), "encounter_id", "left")
        .withColumns(
            {
                "days_stayed": log1p(greatest(length_of_stay_days(), lit(0))),
                "diagnoses": log1p("diagnosis_count"),
                "procedures": log1p("procedure_count"),
            }
        )
        .select("encounter_id", "discharge_date", "returned", *MODEL.features)
    )


def train(stays: DataFrame, model_path: str, cutoff_date: date) -> None:
    """Train on stays whose readmission window closed at least a full day before ``cutoff_date`` and save the model."""
    is_label_final = to_date("discharge_date") < cutoff_date - timedelta(
        days=READMISSION_DAYS + 1
    )
    MODEL.train(
        stays.filter(is_label_final).withColumnRenamed("returned", "label"), model_path
    )


def score(stays: DataFrame, model_path: str, since: date) -> DataFrame:
    """Return the ``risk`` and the current ``returned`` label for each stay discharged on or after ``since``."""
    scored = MODEL.score(stays.filter(to_date("discharge_date") >= since), model_path)
    return scored.selectExpr("encounter_id", "returned", "estimate AS risk")
