"""Predict, at filing time, the probability that the payer will deny a claim."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    log,
    log1p,
    signum,
    to_date,
    when,
)

from wardhouse.models.linear import LinearModel
from wardhouse.reports.attributes import with_specialty
from wardhouse.schema.production import ADJUSTED, DENIED, PAID
from wardhouse.schema.table import Tables

TYPICAL_CLAIM_AMOUNT = 500
"""Reference amount used to normalize claim amounts and to impute missing ones."""

MODEL = LinearModel(
    numeric=("amount", "delay", "delay_unknown"),
    categorical=("specialty_name", "specialty_id", "encounter_type"),
    is_classifier=True,
    without_examples=0.5,
    shrinkage=3,
)


def examples(source: Tables) -> DataFrame:
    """Return all claims with their features and the ``denied`` label, which is null until the claim is adjudicated.

    The features exclude the claim status and allowed amount, which would leak the label.
    """
    claims = with_specialty(
        source["billing"].join(source["encounters"], "encounter_id", "left"), source
    )
    status = col("claim_status")
    filing_delay = datediff(
        "claim_date", to_date(greatest("encounter_date", "discharge_date"))
    )
    derived_cols = {
        "denied": when(status.isin(DENIED, PAID, ADJUSTED), status == DENIED),
        "amount": log(
            (F.abs("claim_amount").cast("double") + 1) / TYPICAL_CLAIM_AMOUNT
        ),
        "delay": signum(filing_delay) * log1p(F.abs(filing_delay) / 30),
        "delay_unknown": filing_delay.isNull().cast("int"),
    }
    return claims.withColumns(derived_cols).select(
        "billing_id", "claim_date", "denied", *MODEL.features
    )


def train(claims: DataFrame, model_path: str, cutoff_date: date) -> None:
    """Train on adjudicated claims filed before ``cutoff_date`` and save the model."""
    adjudicated = claims.filter(isnotnull("denied") & (col("claim_date") < cutoff_date))
    MODEL.train(adjudicated.withColumnRenamed("denied", "label"), model_path)


def score(claims: DataFrame, model_path: str, since: date) -> DataFrame:
    """Predict the denial ``risk`` of each claim filed on or after ``since``, including pending claims."""
    scored = MODEL.score(claims.filter(col("claim_date") >= since), model_path)
    return scored.selectExpr("billing_id", "denied", "estimate AS risk")
