"""The hospital's business rules for ages, names and stays."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, datediff, lit, to_date, when

from wardhouse.functions.dates import date_key
from wardhouse.schema.production import INPATIENT

# Age bands with their inclusive upper bounds, followed by the fallback band.
AGE_BANDS = (("Child", 17), ("Adult", 39), ("Middle Age", 64))
LAST_AGE_BAND = "Senior"


def age_on(
    as_of_date: Column | str, birth_date: Column | str = "date_of_birth"
) -> Column:
    """Return the age in years on ``as_of_date``, truncated toward zero. Leap-day birthdays roll over to 1 March."""
    return ((date_key(as_of_date) - date_key(birth_date)) / 10000).cast("int")


def age_band(age: Column) -> Column:
    """Map an age to its band. Null ages fall in the last band, consistent with the hospital's existing reports."""
    return coalesce(
        *(when(age <= max_age, band) for band, max_age in AGE_BANDS), lit(LAST_AGE_BAND)
    )


def full_name() -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def has_admission_time() -> Column:
    """Return whether an encounter has an admission time, which is required to load it into the fact table."""
    return col("encounter_date").isNotNull()


def is_discharged() -> Column:
    """Return whether an encounter has a discharge time."""
    return col("discharge_date").isNotNull()


def is_inpatient() -> Column:
    """Return whether an encounter is an inpatient stay. The result is never null."""
    return col("encounter_type").eqNullSafe(INPATIENT)


def length_of_stay_days() -> Column:
    """Return the calendar days from admission to discharge: 0 for a same-day visit, null if not yet discharged."""
    return datediff(to_date("discharge_date"), to_date("encounter_date"))
