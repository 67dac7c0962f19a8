"""Job entry points that train a model on an extract's earlier rows and score the later ones."""

from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wardhouse.models import claim_denial, length_of_stay, readmission_risk
from wardhouse.models.volume_forecast import forecast_volumes
from wardhouse.runtime.scratch import materialize, create_scratch_folder
from wardhouse.sources.extract import read_extract

# Models are trained on data available before the start date and applied from that date onward.
SCORING_START = date(2025, 1, 1)
FORECAST_START = date(2025, 7, 1)
FORECAST_END = date(2025, 9, 30)


def readmission_risk_model(
    spark: SparkSession, folder: str, since: date = SCORING_START
) -> DataFrame:
    """Predict the 30-day readmission probability for discharges on or after ``since``."""
    return _train_and_score(readmission_risk, spark, folder, since)


def length_of_stay_model(
    spark: SparkSession, folder: str, since: date = SCORING_START
) -> DataFrame:
    """Predict length of stay from admission-time features for inpatients admitted on or after ``since``."""
    return _train_and_score(length_of_stay, spark, folder, since)


def claim_denial_model(
    spark: SparkSession, folder: str, since: date = SCORING_START
) -> DataFrame:
    """Predict the denial probability for claims filed on or after ``since``, including pending claims."""
    return _train_and_score(claim_denial, spark, folder, since)


def encounter_volume_forecast(
    spark: SparkSession,
    folder: str,
    start: date = FORECAST_START,
    end: date = FORECAST_END,
) -> DataFrame:
    """Forecast a quarter's daily encounter volume by encounter type."""
    return forecast_volumes(read_extract(spark, folder)["encounters"], start, end)


def _train_and_score(
    model: ModuleType, spark: SparkSession, folder: str, since: date
) -> DataFrame:
    model_path = create_scratch_folder(spark, "model").path
    with create_scratch_folder(spark, "examples") as scratch:
        examples = materialize(model.examples(read_extract(spark, folder)), scratch)
        model.train(examples, model_path, since)
        return materialize(model.score(examples, model_path, since))
