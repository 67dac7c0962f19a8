"""Jobs that ingest a delivery's tables, change feed or SQL dump and report on the stored data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from wardhouse.operators.merge import INSERTED, UNCHANGED, UPDATED
from wardhouse.quality.restore import build_restore_report
from wardhouse.schema.production import BILLING, DUMP_LINES, PRODUCTION_TABLES
from wardhouse.sources.dump import PARSED_LINES, ingest_dump
from wardhouse.sources.extract import (
    read_extract,
    read_feed,
    read_table,
    read_verified_extract,
)
from wardhouse.sources.production_copy import (
    CLAIM_DECISION,
    column_profile,
    land_extract,
    merge_changes,
    row_counts,
)
from wardhouse.workspace import create_scratch_store


def source_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and store the ten production tables, and return row and null counts for each stored column."""
    return column_profile(
        land_extract(
            create_scratch_store(spark, "production"),
            read_verified_extract(spark, folder),
        )
    )


def source_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into a stored copy of the ten production tables, and return merge counts per table."""
    store = create_scratch_store(spark, "production")
    before = land_extract(store, read_verified_extract(spark, folder))
    merge_counts = merge_changes(store, read_feed(spark, folder))

    def get_count(action: str) -> Column:
        count_by_table = map_from_arrays(
            lit(list(merge_counts)),
            lit([counts[action] for counts in merge_counts.values()]),
        )
        return count_by_table[col("table_name")].cast("bigint")

    return (
        row_counts(before, PRODUCTION_TABLES, "rows_before")
        .join(row_counts(store.latest(), PRODUCTION_TABLES, "rows_after"), "table_name")
        .withColumns(
            {
                "inserted": get_count(INSERTED),
                "updated": get_count(UPDATED),
                "rewritten": get_count(UNCHANGED),
            }
        )
        .select(
            "table_name",
            "rows_before",
            "inserted",
            "updated",
            "rewritten",
            "rows_after",
        )
    )


def billing_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new claims and claim decisions into the billing table, and return each row with its merge action."""
    store = create_scratch_store(spark, "billing")
    before = land_extract(store, read_extract(spark, folder), [BILLING])
    merge_changes(store, read_feed(spark, folder), overwrite=CLAIM_DECISION)
    after = store.latest()
    actions_df = after.changes_since(before, BILLING).select(BILLING.id, "action")
    return (
        after[BILLING.name]
        .join(actions_df, BILLING.id, "left")
        .fillna({"action": UNCHANGED})
    )


def dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid lines of the SQL dump into typed tables, and return the parse status of every data line."""
    snapshot = ingest_dump(
        create_scratch_store(spark, "dump"), read_table(spark, folder, DUMP_LINES)
    )
    return snapshot[PARSED_LINES.name].select(
        "line_id", "table_name", "status", "field_values"
    )


def dump_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the ten production tables from the SQL dump, deduplicated by id, and return a per-table report."""
    lines_df = read_table(spark, folder, DUMP_LINES)
    return build_restore_report(
        ingest_dump(create_scratch_store(spark, "dump"), lines_df, enforce_keys=True)
    )
