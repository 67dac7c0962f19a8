from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tests.support.rows import create_df, collect_tuples
from wardhouse.functions.clinical import (
    age_band,
    age_on,
    full_name,
    is_inpatient,
    length_of_stay_days,
)
from wardhouse.functions.dates import (
    calendar_attributes,
    date_key,
    date_from_key,
    epoch_micros,
    month_label,
    truncate_to_month,
)
from wardhouse.functions.measures import sum_amounts, rate


def test_age_is_whole_years_truncated_toward_zero(spark):
    expected_ages = {
        ("2000-02-29", "2018-02-28"): 17,
        ("2000-02-29", "2018-03-01"): 18,
        ("2000-02-29", "2020-02-29"): 20,
        ("2026-06-01", "2025-10-01"): 0,
        ("2027-06-01", "2025-10-01"): -1,
        (None, "2025-10-01"): None,
    }
    patients_df = create_df(spark, "date_of_birth date, day date", expected_ages)
    assert collect_tuples(patients_df.select(age_on("day"))) == [
        (age,) for age in expected_ages.values()
    ]


def test_age_band_boundaries(spark):
    expected_bands = {
        -3: "Child",
        17: "Child",
        18: "Adult",
        39: "Adult",
        40: "Middle Age",
        64: "Middle Age",
        65: "Senior",
    }
    ages_df = create_df(spark, "age int", [(age,) for age in [*expected_bands, None]])
    assert dict(collect_tuples(ages_df.select("age", age_band(col("age"))))) == {
        **expected_bands,
        None: "Senior",
    }


def test_rate_rounds_half_away_from_zero_exactly(spark):
    expected_rates = {
        (1, 32): "0.0313",
        (-1, 32): "-0.0313",
        (201, 20000): "0.0101",
        (7, 3): "2.3333",
        (1, 0): None,
    }
    counts_df = create_df(spark, "count bigint, out_of bigint", expected_rates)
    assert collect_tuples(counts_df.select(rate(col("count"), col("out_of")))) == [
        (r and Decimal(r),) for r in expected_rates.values()
    ]


def test_sum_amounts_widens_decimal_precision_and_defaults_to_zero(spark):
    bills_df = create_df(
        spark,
        "id int, amount decimal(12,2)",
        [(1, "9999999999.99"), (1, "9999999999.99"), (2, None)],
    )
    assert dict(collect_tuples(bills_df.groupBy("id").agg(sum_amounts("amount")))) == {
        1: Decimal("19999999999.98"),
        2: 0,
    }


def test_calendar_attributes_of_a_sunday(spark):
    date_df = create_df(spark, "day date", [("2024-09-01",)])
    assert date_df.withColumns(calendar_attributes("day")).drop(
        "day"
    ).first().asDict() == {
        "date_key": 20240901,
        "day_of_month": 1,
        "month": 9,
        "month_name": "September",
        "month_year": "2024-09",
        "quarter": 3,
        "year": 2024,
        "weekday": 1,
        "is_weekend": True,
    }


def test_date_keys_and_months_ignore_time_of_day(spark):
    timestamps_df = create_df(
        spark,
        "at timestamp_ntz",
        [("2024-02-29 23:59:59",), ("9999-12-31 00:00",), (None,)],
    )
    keyed_df = timestamps_df.withColumn("key", date_key("at"))
    assert collect_tuples(
        keyed_df.select(
            "key", date_from_key("key"), month_label(truncate_to_month("at"))
        )
    ) == [
        (20240229, date(2024, 2, 29), "2024-02"),
        (99991231, date(9999, 12, 31), "9999-12"),
        (None, None, None),
    ]


def test_epoch_micros_ignores_dst_transition(spark):
    interval_from_dst_gap = ("2024-03-10 02:30", "2024-03-11 02:30:00.000001")
    interval_df = create_df(
        spark, "start timestamp_ntz, finish timestamp_ntz", [interval_from_dst_gap]
    )
    assert collect_tuples(
        interval_df.select(epoch_micros("finish") - epoch_micros("start"))
    ) == [(86_400_000_001,)]


def test_length_of_stay_uses_calendar_days_and_is_inpatient_requires_exact_match(spark):
    encounters_df = create_df(
        spark,
        "encounter_type string, encounter_date timestamp_ntz, discharge_date timestamp_ntz",
        [
            ("Inpatient", "2025-01-01 23:50", "2025-01-02 00:10"),
            ("inpatient", "2025-01-03 08:00", "2025-01-01 09:00"),
            (None, "2025-01-01 08:00", None),
        ],
    )
    assert collect_tuples(
        encounters_df.select(is_inpatient(), length_of_stay_days())
    ) == [(True, 1), (False, -2), (False, None)]


def test_full_name_is_null_when_a_part_is_null(spark):
    names_df = create_df(
        spark,
        "first_name string, last_name string",
        [("Ann", "Ash"), ("Ann", None), ("", "Ash")],
    )
    assert collect_tuples(names_df.select(full_name())) == [
        ("Ann Ash",),
        (None,),
        (" Ash",),
    ]
