"""Forecast daily encounter volume by encounter type for the coming months.

The forecast is the product of a type's level, its trend, and day-of-week and monthly seasonal factors. All are fitted
on every day since the type's first encounter, with exponentially decaying weights. Encounters are aggregated to daily
counts first, so later steps operate on a table whose size depends only on the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    date_from_unix_date,
    datediff,
    dayofweek,
    exp,
    explode,
    least,
    lit,
    month,
    percentile,
    sequence,
    to_date,
    try_divide,
    unix_date,
    when,
)

from wardhouse.functions.measures import zero_if_null
from wardhouse.schema.production import EMERGENCY, INPATIENT, OUTPATIENT

FORECAST_TYPES = (INPATIENT, OUTPATIENT, EMERGENCY)

HALF_LIFE_YEARS = 1.0
"""Age at which an observation has half the weight of the most recent one."""

SHRINKAGE = 10.0
"""Prior strength, in encounters. Shrinks trends and seasonal factors estimated from few encounters toward no effect."""

_DAYS_PER_YEAR = 365.25


def count_daily_encounters(encounters: DataFrame, start: date, end: date) -> DataFrame:
    """Count ``encounters`` per ``encounter_type`` and ``day`` through ``end``, filling missing days with zero.

    The date range begins at the first admission or at ``start``, whichever is earlier.
    """
    counts = (
        encounters.filter(col("encounter_type").isin(*FORECAST_TYPES))
        .groupBy("encounter_type", to_date("encounter_date").alias("day"))
        .count()
    )
    first_day = unix_date(least(F.min("day"), lit(start)))
    date_range = counts.agg(sequence(first_day, unix_date(lit(end))).alias("days"))
    date_spine = date_range.select(explode("days").alias("number")).select(
        explode(lit(list(FORECAST_TYPES))).alias("encounter_type"),
        date_from_unix_date("number").alias("day"),
    )
    return (
        date_spine.join(counts, ["encounter_type", "day"], "left")
        .withColumn("encounters", zero_if_null("count"))
        .drop("count")
    )


def forecast_volumes(encounters: DataFrame, start: date, end: date) -> DataFrame:
    """Fit on the days before ``start`` and return daily forecasts from ``start`` to ``end``, with actuals to date."""
    day, actual, years, expected = map(col, ("day", "encounters", "years", "expected"))
    type_window = Window.partitionBy("encounter_type")
    daily = count_daily_encounters(encounters, start, end).withColumn(
        "years", datediff(day, lit(start)) / _DAYS_PER_YEAR
    )

    is_active = (day < start) & (actual > 0)
    is_training_day = (day < start) & (
        day >= F.min(when(is_active, day)).over(type_window)
    )
    # Counts far above the 98th percentile are probably bulk entries. Downweight them smoothly instead of clipping.
    outlier_weight = 1 / (
        1
        + F.pow(
            actual / (3 * percentile(when(is_active, actual), 0.98).over(type_window)),
            4,
        )
    )
    daily = daily.withColumn(
        "weight",
        when(is_training_day, F.pow(2.0, years / HALF_LIFE_YEARS) * outlier_weight),
    )
    daily = daily.withColumn(
        "expected",
        try_divide(
            _weighted_training_sum(actual, type_window),
            _weighted_training_sum(lit(1), type_window),
        ),
    )

    # Trend and seasonality explain some of the same variation, so fit them alternately for two iterations.
    for _ in range(2):
        mean_years = try_divide(
            _weighted_training_sum(years * expected, type_window),
            _weighted_training_sum(expected, type_window),
        )
        daily = daily.withColumn("since", years - mean_years)
        centered_years = col("since")
        growth_rate = _weighted_training_sum(
            centered_years * (actual - expected), type_window
        ) / (
            _weighted_training_sum(
                centered_years * centered_years * expected, type_window
            )
            + SHRINKAGE
        )
        # Damp the trend with asinh: growth is steady near the center and neither explodes nor reaches zero far from it.
        daily = daily.withColumn(
            "expected", expected * exp(asinh(growth_rate * centered_years))
        )
        daily = daily.withColumn(
            "expected",
            expected
            * try_divide(
                _weighted_training_sum(actual, type_window),
                _weighted_training_sum(expected, type_window),
            ),
        )
        for period in (dayofweek(day), month(day)):
            season_window = Window.partitionBy("encounter_type", period)
            seasonal_factor = (
                _weighted_training_sum(actual, season_window) + SHRINKAGE
            ) / (_weighted_training_sum(expected, season_window) + SHRINKAGE)
            daily = daily.withColumn("expected", expected * seasonal_factor)

    forecasts = daily.filter(day >= start).withColumn(
        "forecast", zero_if_null(expected)
    )
    return forecasts.selectExpr(
        "encounter_type",
        "day AS forecast_date",
        "encounters AS actual_encounters",
        "forecast",
    )


def _weighted_training_sum(value: Column, window: WindowSpec) -> Column:
    """Return the weighted sum of ``value`` over the training days in ``window``."""
    return zero_if_null(F.sum(col("weight") * value).over(window))
