"""Date and time expressions. Timestamps are treated as wall-clock values, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    expr,
    month,
    quarter,
    to_date,
    trunc,
    unix_date,
    year,
)

_SUNDAY, _SATURDAY = 1, 7


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to an integer yyyymmdd key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key_col: str) -> Column:
    """Convert a yyyymmdd key to a date."""
    return expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def month_start_from_key(key_col: str) -> Column:
    """Return the first day of the month for a yyyymmdd key."""
    return expr(f"make_date({key_col} div 10000, {key_col} div 100 % 100, 1)")


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of the month. Group by this and format afterwards, since formatting every row is slow."""
    return trunc(to_date(date_col), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(date_col, "MMMM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the date dimension's attribute expressions, keyed by column name."""
    return {
        "date_key": date_key(date_col),
        "day_of_month": dayofmonth(date_col),
        "month": month(date_col),
        "month_name": month_name(date_col),
        "month_year": month_label(date_col),
        "quarter": quarter(date_col),
        "year": year(date_col),
        "weekday": dayofweek(date_col),
        "is_weekend": dayofweek(date_col).isin(_SATURDAY, _SUNDAY),
    }


def epoch_days(date_col: Column | str) -> Column:
    """Return the calendar days since the Unix epoch, ignoring the time of day."""
    return unix_date(to_date(date_col))


def epoch_micros(timestamp_col: str) -> Column:
    """Return wall-clock microseconds since the Unix epoch, treating every day as 24 hours."""
    return expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )
