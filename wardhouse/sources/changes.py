"""Change data capture (CDC) semantics for the change feed.

Each change contains a full row image. For each row, the change with the greatest (``update_date``, ``change_id``)
takes precedence, regardless of arrival order or duplicate delivery. A row's *daily state* reflects only the changes
loaded up to that date, while its *latest state* reflects all changes. A row without changes keeps its extracted
values. Rows are never deleted.

``feed`` holds changes for all tables; ``changes`` holds those for one table, as returned by
``get_latest_changes_per_load``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lag, struct, when

from wardhouse.operators.joins import having_keys, union_by_name
from wardhouse.operators.key_sets import KeySet
from wardhouse.operators.merge import deduplicate_by_max
from wardhouse.schema.production import PRODUCTION_TABLES
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.extract import ProductionTables

WRITE_ORDER = ("update_date", "change_id")

# Reasons for rejecting a change.
UNKNOWN_TABLE = "unknown_table"
MISSING_ID = "missing_id"
SUPERSEDED_BY_EXTRACT = "overtaken_by_extract"


def changed_row_id() -> Column:
    """Return the id of the changed row, or null if it is missing or the source is not a production table."""
    cases = " ".join(
        f"WHEN '{table.name}' THEN {table.id}" for table in PRODUCTION_TABLES
    )
    return expr(f"CASE source_table {cases} END")


def rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    is_known_table = col("source_table").isin(
        [table.name for table in PRODUCTION_TABLES]
    )
    return when(~is_known_table, UNKNOWN_TABLE).when(
        changed_row_id().isNull(), MISSING_ID
    )


def get_valid_changes(feed: DataFrame, table: Table) -> DataFrame:
    """Return a table's valid changes with its data columns, the write order columns and the load date."""
    valid_df = feed.filter(f"source_table = '{table.name}' AND {table.id} IS NOT NULL")
    return valid_df.selectExpr(*table.columns, *WRITE_ORDER, "load_date")


def get_latest_changes_per_load(feed: DataFrame, table: Table) -> DataFrame:
    """Deduplicate a table's changes, keeping the latest for each id and load date.

    Downstream steps see at most one change per id per day, even if the feed is heavily skewed towards one id.
    """
    return deduplicate_by_max(
        get_valid_changes(feed, table), [table.id, "load_date"], WRITE_ORDER
    )


def get_latest_changes(changes: DataFrame, table: Table) -> DataFrame:
    """Return the latest state of each changed row."""
    return deduplicate_by_max(changes, [table.id], WRITE_ORDER).selectExpr(
        *table.columns
    )


def get_latest_state(source: Tables, feed: DataFrame) -> Tables:
    """Return all production tables with the latest changes applied."""

    def apply_changes(table: Table) -> DataFrame:
        changes = get_valid_changes(feed, table)
        unchanged_df = KeySet.of(changes.select(table.id)).lacking(source[table.name])
        return unchanged_df.unionByName(get_latest_changes(changes, table))

    return ProductionTables(apply_changes)


def get_daily_states(changes: DataFrame, table: Table) -> DataFrame:
    """Return each row's state per ``load_date``, skipping changes that are no newer than one already loaded."""
    write_order = struct(*WRITE_ORDER)
    arrival_window = Window.partitionBy(table.id).orderBy(
        "load_date", write_order.desc()
    )
    previous_max = F.max(write_order).over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = changes.withColumn("_outdated", write_order <= previous_max)
    return flagged_df.filter("_outdated IS NOT TRUE").selectExpr(
        *table.columns, "load_date"
    )


def get_state_transitions(
    extract_df: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Return the inserts and updates for each row by load date, excluding no-op updates.

    Returns:
        ``row_id``, ``load_date`` and the before and after images as structs: ``old`` (null for inserts) and ``new``.
    """
    initial_df = having_keys(extract_df, changes.select(table.id))
    states_df = union_by_name(
        [initial_df, get_daily_states(changes, table)]
    ).selectExpr(
        f"{table.id} AS row_id",
        "load_date",
        f"struct({', '.join(table.columns)}) AS new",
    )
    history_window = Window.partitionBy("row_id").orderBy(asc_nulls_first("load_date"))
    return states_df.withColumn("old", lag("new").over(history_window)).filter(
        "load_date IS NOT NULL AND NOT old <=> new"
    )
