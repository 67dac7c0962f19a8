"""SCD Type 2 operators: build history from daily states and run point-in-time joins against it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, struct, when

from wardhouse.operators.joins import lookup_join, union_by_name

EFFECTIVE_START = "effective_start_date"
EFFECTIVE_END = "effective_end_date"
IS_CURRENT = "is_current"

# Sentinel dates for the start of a backdated version and the end of a current version.
MIN_EFFECTIVE_DATE = date(1900, 1, 1)
MAX_EFFECTIVE_DATE = date(9999, 12, 31)


def apply_scd2_changes(
    versions: DataFrame,
    daily_states: DataFrame,
    key: str,
    tracked: Sequence[str],
    backdate: bool = True,
    null_safe: bool = True,
) -> DataFrame:
    """Apply any number of daily states to an SCD Type 2 history in a single pass.

    A state creates a version when its key is new or a tracked column differs from the previous version, which
    expires on that date. A version retains all values from the state that created it. Only one state is kept per
    day, so a state dated on an existing version's start date replaces that version. Each key's window partition
    therefore holds about one row per load date, regardless of how often the key changed.

    Args:
        versions: the existing history, with ``effective_start_date`` and the columns of ``daily_states``.
        daily_states: the incoming records, at most one per key and ``load_date``.
        key: the natural key column.
        tracked: the columns whose changes create a new version.
        backdate: start each key's first version at ``MIN_EFFECTIVE_DATE`` instead of its load date.
        null_safe: use null-safe comparison, so changes to or from null are detected.

    Returns:
        The full history: the columns of ``daily_states`` plus the effective dates and current flag.
    """
    timeline = union_by_name(
        [versions.select(*daily_states.columns, EFFECTIVE_START), daily_states]
    )
    timeline = timeline.withColumn("_day", coalesce(EFFECTIVE_START, "load_date"))
    window = Window.partitionBy(key).orderBy(
        "_day", col(EFFECTIVE_START).asc_nulls_last()
    )

    is_replaced = lead("_day").over(window) == col("_day")
    deduplicated = timeline.withColumn("_replaced", is_replaced).filter(
        "_replaced IS NOT TRUE"
    )

    comparison_op = "IS DISTINCT FROM" if null_safe else "<>"
    has_changed = " OR ".join(
        f"_before.{name} {comparison_op} {name}" for name in tracked
    )
    with_previous = deduplicated.withColumn(
        "_before", lag(struct(*tracked)).over(window)
    )
    version_starts = with_previous.filter(f"_before IS NULL OR {has_changed}")

    should_backdate = expr(
        f"{backdate} AND _before IS NULL AND {EFFECTIVE_START} IS NULL"
    )
    next_start = lead("_day").over(window)
    return version_starts.select(
        *daily_states.columns,
        when(should_backdate, lit(MIN_EFFECTIVE_DATE))
        .otherwise(col("_day"))
        .alias(EFFECTIVE_START),
        coalesce(next_start, lit(MAX_EFFECTIVE_DATE)).alias(EFFECTIVE_END),
        next_start.isNull().alias(IS_CURRENT),
    )


def has_started(start: Column, as_of_date: Column) -> Column:
    """Check whether a version starts on or before ``as_of_date``. Always true for backdated versions."""
    return (start <= as_of_date) | (start == lit(MIN_EFFECTIVE_DATE))


def point_in_time_join(
    df: DataFrame, versions: DataFrame, key: str, as_of_date: Column
) -> DataFrame:
    """Left join each row to the version of its key that was effective on ``as_of_date``.

    Start dates are inclusive and end dates are exclusive. The effective dates and current flag are dropped
    from the result; copy one under another name to keep it.
    """
    is_valid = has_started(col(EFFECTIVE_START), as_of_date) & (
        (as_of_date < col(EFFECTIVE_END)) | col(IS_CURRENT)
    )
    return lookup_join(df, versions, key, where=is_valid).drop(
        EFFECTIVE_START, EFFECTIVE_END, IS_CURRENT
    )
