"""Persistent change journals for the production tables.

Jobs that consume the feed append each batch to the journals and read the state of the affected rows from there. This
makes them idempotent and independent of batch boundaries and arrival order: a stale or duplicate change never
overrides the one already in the journal.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from wardhouse.operators.joins import lacking_keys
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.schema.production import CHANGE_FEED, PRODUCTION_TABLES
from wardhouse.schema.table import Layout, Table
from wardhouse.sources.changes import (
    SUPERSEDED_BY_EXTRACT,
    WRITE_ORDER,
    get_latest_changes_per_load,
    rejection_reason,
    get_latest_changes,
)
from wardhouse.sources.store import Transaction

_CHANGE_METADATA_COLUMNS = {
    name: CHANGE_FEED.columns[name] for name in (*WRITE_ORDER, "load_date")
}

JOURNALS = {
    table: Table(
        f"journal_{table.name}",
        {**table.columns, **_CHANGE_METADATA_COLUMNS},
        layout=Layout.for_search(
            *(name for name in table.columns if name in (table.id, "encounter_id"))
        ),
    )
    for table in PRODUCTION_TABLES
}
"""The journal table for each production table."""

REJECTED_CHANGES = Table(
    "rejected_changes",
    {**CHANGE_FEED.columns, "reason": "string"},
    layout=Layout.for_search("change_id"),
)


@dataclass(frozen=True)
class ChangeBatch:
    """A batch of changes that has just been appended to the journals.

    Attributes:
        draft: the transaction containing the journals, including this batch.
        arrived: this batch's changes by table. Tables without changes are omitted.
    """

    draft: Transaction
    arrived: Mapping[Table, DataFrame]

    def touches(self, *tables: Table) -> bool:
        """Return whether the batch contains changes for any of the given tables."""
        return any(table in self.arrived for table in tables)

    def changes(self, table: Table) -> DataFrame:
        """Return the batch's changes for a table."""
        return (
            self.arrived[table]
            if self.touches(table)
            else JOURNALS[table].empty(self.draft.spark)
        )

    def ids(self, table: Table) -> DataFrame:
        """Return the ids of the table's affected rows, once per load date on which they received a change."""
        return self.changes(table).select(table.id)

    def history(self, table: Table) -> DataFrame:
        """Return all changes to the table's affected rows, including those from earlier batches."""
        if JOURNALS[table].name not in self.draft.parent:
            return self.changes(table)
        return self.draft.read(JOURNALS[table], only=self.ids(table))

    def latest(self, table: Table) -> DataFrame:
        """Return the latest state of the table's affected rows."""
        return get_latest_changes(self.history(table), table)


def record_changes(
    draft: Transaction,
    feed: DataFrame,
    tables: Iterable[Table],
    is_superseded: Column | None = None,
) -> ChangeBatch:
    """Append the given tables' changes to their journals. Quarantine invalid changes and ``is_superseded`` matches."""
    reason = (
        rejection_reason()
        if is_superseded is None
        else rejection_reason().when(is_superseded, SUPERSEDED_BY_EXTRACT)
    )
    valid_df = feed.filter(reason.isNull())
    rejected_df = feed.withColumn("reason", reason).filter("reason IS NOT NULL")
    valid_source_table = when(reason.isNull(), col("source_table"))
    counts_by_table = dict(
        feed.groupBy(valid_source_table).agg(count(reason)).collect()
    )
    rejected_count = sum(counts_by_table.values())
    changes_by_table = {}

    def append_to_journal(table: Table) -> None:
        changes_by_table[table] = draft.append(
            JOURNALS[table], get_latest_changes_per_load(valid_df, table)
        )

    writes = [
        partial(append_to_journal, table)
        for table in tables
        if table.name in counts_by_table
    ]
    if rejected_count:
        writes.append(partial(_quarantine_changes, draft, rejected_df))
    run_in_parallel(draft.spark, writes)
    return ChangeBatch(draft, changes_by_table)


def filter_changes_to_record(feed: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Filter the feed to the changes that ``record_changes`` would store for the given tables."""
    return feed.filter(
        col("source_table").isin([table.name for table in tables])
        | rejection_reason().isNotNull()
    )


def clear_journals(draft: Transaction, tables: Iterable[Table]) -> None:
    """Drop the journals of tables that have been re-extracted."""
    for table in tables:
        draft.drop(JOURNALS[table])


def _quarantine_changes(draft: Transaction, rejected: DataFrame) -> None:
    """Append rejected changes to the quarantine table, skipping duplicates and changes already stored."""
    existing_df = draft.read(REJECTED_CHANGES, only=rejected.select("change_id"))
    draft.append(
        REJECTED_CHANGES,
        lacking_keys(rejected.distinct(), existing_df.select("change_id")),
    )
