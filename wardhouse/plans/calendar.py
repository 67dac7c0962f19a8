"""Load the date dimension, which holds only referenced dates, and the continuous date spine."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    to_date,
    unix_date,
)

from wardhouse.functions.dates import calendar_attributes
from wardhouse.operators.joins import union_by_name
from wardhouse.schema.production import BILLING, ENCOUNTER_PROCEDURES, ENCOUNTERS
from wardhouse.schema.star import DIM_DATE
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.store import Transaction

# Minimum range covered by the date spine.
CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2035, 12, 31)

EVENT_DATE_COLUMNS = {
    ENCOUNTERS: ("encounter_date", "discharge_date"),
    ENCOUNTER_PROCEDURES: ("procedure_date",),
    BILLING: ("claim_date",),
}

DATE_SPINE = Table(
    "date_spine",
    {
        "date_key": "int",
        "calendar_date": "date",
        "day_of_month": "int",
        "month": "int",
        "month_name": "string",
        "month_year": "string",
        "quarter": "int",
        "year": "int",
        "weekday": "int",
        "is_weekend": "boolean",
    },
)
_DATE_RANGE_PROPERTY = f"{DATE_SPINE.name}_days"


def get_event_dates(source: Tables) -> DataFrame:
    """Return the ``calendar_date`` of every admission, discharge, procedure and claim, including duplicates."""
    event_dates = union_by_name(
        source[table.name].select(
            explode(array(*map(to_date, columns))).alias("calendar_date")
        )
        for table, columns in EVENT_DATE_COLUMNS.items()
    )
    return event_dates.dropna()


def load_dates(draft: Transaction, source: Tables) -> None:
    """Merge the event dates in ``source`` into the date dimension and extend the date spine to cover them."""
    dates = (
        get_event_dates(source)
        .unionByName(draft.read(DIM_DATE).select("calendar_date"))
        .distinct()
    )
    draft.replace(DIM_DATE, dates.withColumns(calendar_attributes("calendar_date")))
    extend_date_spine(draft, draft[DIM_DATE.name])


def extend_date_spine(
    draft: Transaction,
    days: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> None:
    """Extend the date spine to cover ``start`` through ``end`` and every ``calendar_date`` in ``days``.

    The spine's bounds are stored in the commit properties, so a load within them neither reads nor writes the table.
    """
    min_day, max_day = days.agg(
        unix_date(least(F.min("calendar_date"), lit(start))),
        unix_date(greatest(F.max("calendar_date"), lit(end))),
    ).first()
    stored_min, stored_max = draft.properties.get(
        _DATE_RANGE_PROPERTY, (min_day, min_day - 1)
    )
    min_day = min(min_day, stored_min)
    max_day = max(max_day, stored_max)
    if (min_day, max_day) != (stored_min, stored_max):
        epoch_days = draft.spark.range(min_day, max_day + 1, numPartitions=1)
        missing_days = epoch_days.filter(~col("id").between(stored_min, stored_max))
        new_dates = missing_days.select(
            date_from_unix_date(col("id").cast("int")).alias("calendar_date")
        )
        draft.append(
            DATE_SPINE, new_dates.withColumns(calendar_attributes("calendar_date"))
        )
        draft.properties[_DATE_RANGE_PROPERTY] = [min_day, max_day]
