"""Exact arithmetic for amounts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from wardhouse.schema.star import MONEY_TOTAL_TYPE


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 when there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def rate(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero to four decimal places. Return null on division by zero.

    Uses decimal arithmetic because floating-point error can round a halfway value in the wrong direction.
    """
    quotient = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, 4).cast("decimal(18,4)")
