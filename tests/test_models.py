"""Tests for model accuracy on holdout data, data leakage, and behaviour without training data."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from tests.support.oracle import connect
from tests.support.rows import to_multiset, create_df, collect_tuples, production
from tests.support.small_hospital import upsert_small_hospital
from wardhouse.models import claim_denial, jobs, length_of_stay, readmission_risk
from wardhouse.models.volume_forecast import forecast_volumes
from wardhouse.operators.joins import union_by_name
from wardhouse.schema.production import ENCOUNTERS
from wardhouse.sources.extract import read_extract


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def features(module, source, condition: str) -> list[tuple]:
    return collect_tuples(
        module.examples(source).where(condition),
        *module.MODEL.numeric,
        *module.MODEL.categorical,
    )


def test_readmission_risk_meets_auc_threshold_on_holdout(spark, sample):
    scored_pdf = (
        jobs.readmission_risk_model(spark, sample)
        .toPandas()
        .set_index("encounter_id")
        .sort_index()
    )
    expected = connect(sample).sql("""SELECT encounter_id, discharge_date, EXISTS (
            FROM encounters v
            WHERE v.patient_id = s.patient_id AND v.encounter_date::DATE - s.discharge_date::DATE BETWEEN 1 AND 30
        ) AS returned
        FROM encounters s
        WHERE encounter_type = 'Inpatient' AND patient_id IS NOT NULL AND encounter_date IS NOT NULL
            AND discharge_date >= '2025-01-01'""")
    expected = expected.df().set_index("encounter_id").sort_index()
    assert (
        scored_pdf.returned.equals(expected.returned)
        and scored_pdf.risk.between(0, 1).all()
    )
    full_follow_up_pdf = scored_pdf[expected.discharge_date < "2025-09-01"]
    assert compute_roc_auc(full_follow_up_pdf.returned, full_follow_up_pdf.risk) >= 0.65


def test_length_of_stay_mae_beats_median_baseline(spark, sample):
    scored_pdf = jobs.length_of_stay_model(spark, sample).toPandas()
    [(median,)] = (
        connect(sample)
        .sql(
            """SELECT median(days) FROM (SELECT *, discharge_date::DATE - encounter_date::DATE AS days FROM encounters)
            WHERE encounter_type = 'Inpatient' AND discharge_date < '2025-01-01' AND days >= 0"""
        )
        .fetchall()
    )
    expected = connect(sample).sql("""SELECT encounter_id, if(days >= 0, days, -1)
        FROM (SELECT *, discharge_date::DATE - encounter_date::DATE AS days FROM encounters)
        WHERE encounter_type = 'Inpatient' AND encounter_date >= '2025-01-01'""")
    assert to_multiset(
        zip(scored_pdf.encounter_id, scored_pdf.actual_days.fillna(-1), strict=True)
    ) == to_multiset(expected.fetchall())
    assert (
        scored_pdf.actual_days.isna().any() and (scored_pdf.predicted_days >= 0).all()
    )
    actual = scored_pdf.actual_days
    assert (actual - scored_pdf.predicted_days).abs().mean() <= 0.85 * (
        actual - median
    ).abs().mean()


def test_claim_denial_meets_auc_threshold_on_holdout(spark, sample):
    scored_pdf = jobs.claim_denial_model(spark, sample).toPandas()
    expected = connect(sample).sql(
        """SELECT billing_id, if(claim_status IN ('Denied', 'Paid', 'Adjusted'), claim_status = 'Denied', NULL)
        FROM billing WHERE claim_date >= '2025-01-01'"""
    )
    assert to_multiset(
        zip(scored_pdf.billing_id, scored_pdf.denied, strict=True)
    ) == to_multiset(expected.fetchall())
    assert scored_pdf.risk.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    assert compute_roc_auc(labelled_pdf.denied, labelled_pdf.risk) >= 0.68


def test_forecast_mae_beats_daily_mean_baseline(spark, sample):
    forecast_pdf = jobs.encounter_volume_forecast(spark, sample).toPandas()
    history_days = (jobs.FORECAST_START - date(2023, 1, 1)).days
    history_sql = "SELECT encounter_type, count(*) FROM encounters WHERE encounter_date < '2025-07-01' GROUP BY 1"
    daily_mean = (
        forecast_pdf.encounter_type.map(
            dict(connect(sample).sql(history_sql).fetchall())
        )
        / history_days
    )
    actual = forecast_pdf.actual_encounters
    assert len(forecast_pdf) == 3 * 92
    assert (actual - forecast_pdf.forecast).abs().mean() <= 0.85 * (
        actual - daily_mean
    ).abs().mean()


def test_forecast_has_no_leakage_from_forecast_period(spark, sample):
    encounters_df = read_extract(spark, sample)["encounters"]
    history_df = encounters_df.where(to_date("encounter_date") < jobs.FORECAST_START)
    full_forecast_df, history_forecast_df = (
        forecast_volumes(df, jobs.FORECAST_START, jobs.FORECAST_END)
        for df in (encounters_df, history_df)
    )
    assert to_multiset(full_forecast_df.drop("actual_encounters")) == to_multiset(
        history_forecast_df.drop("actual_encounters")
    )


def test_forecast_is_zero_for_encounter_type_without_history(spark):
    rows = [
        (1, 1, 1, "ER", "2025-06-29 10:00", None, 1),
        (2, 1, 1, "Inpatient", "2025-07-02 10:00", None, 1),
    ]
    forecast_df = forecast_volumes(
        create_df(spark, ENCOUNTERS, rows), date(2025, 7, 1), date(2025, 7, 7)
    )
    totals_df = forecast_df.groupBy("encounter_type").agg(
        F.sum("actual_encounters"), F.sum("forecast") > 0, count("forecast")
    )
    assert to_multiset(totals_df) == to_multiset(
        [("ER", 0, True, 7), ("Inpatient", 1, False, 7), ("Outpatient", 0, False, 7)]
    )


def test_forecast_uses_full_history(spark):
    def create_encounters_df(encounter_type: str, start_date: str):
        timestamp_expr = f"CAST(date_add(DATE '{start_date}', int(id % 365)) AS timestamp_ntz) AS encounter_date"
        return spark.range(36_500).selectExpr(
            f"'{encounter_type}' AS encounter_type", timestamp_expr
        )

    old, recent = "2020-01-01", "2024-07-01"
    history_dfs = [
        create_encounters_df("ER", old),
        create_encounters_df("Inpatient", old),
        create_encounters_df("Inpatient", recent),
        create_encounters_df("Outpatient", recent),
    ]
    forecast_df = forecast_volumes(
        union_by_name(history_dfs), jobs.FORECAST_START, jobs.FORECAST_END
    )
    min_forecasts = dict(
        collect_tuples(forecast_df.groupBy("encounter_type").agg(F.min("forecast")))
    )
    assert (
        min_forecasts["ER"] > 0
        and min_forecasts["Outpatient"]
        == pytest.approx(100)
        != min_forecasts["Inpatient"]
    )


def test_claim_without_encounter_date_has_unknown_delay(spark):
    bills = [
        (8, 2, "10", None, "2025-01-05", "Paid"),
        (9, None, "10", None, "2025-01-05", "Paid"),
    ]
    examples_df = claim_denial.examples(
        production(spark, upsert_small_hospital(billing=bills))
    ).where("billing_id > 7")
    assert to_multiset(
        examples_df, "billing_id", "delay", "delay_unknown"
    ) == to_multiset([(8, 0, 0), (9, None, 1)])


def test_features_do_not_leak_future_data(spark, small_source):
    def build_source(**upserts):
        return production(spark, upsert_small_hospital(**upserts))

    stay_filter = "encounter_id = 4"
    bill_filter = "billing_id = 3"
    later_visit = build_source(
        encounters=[(7, 2, 13, "ER", "2025-01-10 09:01", None, 1)]
    )
    changed_discharge = build_source(
        encounters=[(4, 2, 13, "Inpatient", "2025-01-10 09:00", "2025-02-20 09:00", 1)]
    )
    changed_claim_status = build_source(
        billing=[(3, 4, "80", "80", "2025-01-20", "Paid")]
    )
    assert features(readmission_risk, later_visit, stay_filter) == features(
        readmission_risk, small_source, stay_filter
    )
    assert features(length_of_stay, changed_discharge, stay_filter) == features(
        length_of_stay, small_source, stay_filter
    )
    assert features(claim_denial, changed_claim_status, bill_filter) == features(
        claim_denial, small_source, bill_filter
    )


@pytest.mark.parametrize(
    ("module", "expected"),
    [(readmission_risk, 0.5), (length_of_stay, 0), (claim_denial, 0.5)],
)
def test_model_without_training_data_predicts_default(
    small_source, tmp_path, module, expected
):
    examples_df = module.examples(small_source)
    module.train(examples_df, str(tmp_path), date(2020, 1, 1))
    assert {
        row[-1]
        for row in collect_tuples(
            module.score(examples_df, str(tmp_path), date(2020, 1, 1))
        )
    } == {expected}


@pytest.mark.parametrize(
    "job",
    [jobs.readmission_risk_model, jobs.length_of_stay_model, jobs.claim_denial_model],
)
def test_predictions_are_finite_for_edge_case_rows(spark, awkward, job):
    predictions = [
        row[-1] for row in collect_tuples(job(spark, awkward, since=date(2025, 12, 1)))
    ]
    assert len(set(predictions)) > 1 and all(
        math.isfinite(value) and value >= 0 for value in predictions
    )


def test_scoring_rejects_saved_model_with_mismatched_features(small_source, tmp_path):
    claim_denial.train(
        claim_denial.examples(small_source), str(tmp_path), date(2020, 1, 1)
    )
    with pytest.raises(ValueError, match="trained on other features"):
        length_of_stay.score(
            length_of_stay.examples(small_source), str(tmp_path), date(2020, 1, 1)
        )
