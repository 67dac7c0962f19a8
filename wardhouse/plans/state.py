"""Load state of a warehouse. It is stored in each commit, so it is updated atomically with the data."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from wardhouse.errors import LoadOrderError
from wardhouse.schema.production import DEPARTMENTS, PATIENTS, PROVIDERS, SPECIALTIES
from wardhouse.sources.store import Transaction, Snapshot

_LOAD_STATE_PROPERTY = "loads"
_REPAIRED_TABLES = [
    table.name for table in (PATIENTS, PROVIDERS, SPECIALTIES, DEPARTMENTS)
]


@dataclass(frozen=True)
class LoadState:
    """Watermarks and flags that track a warehouse's load progress.

    Attributes:
        extract_date: the load date of the last full load.
        as_of: the latest load date reflected anywhere in the warehouse.
        changes_through: the last change feed load date applied by incremental loads.
        written_from: changes written before this date are superseded, because a reload's extract contains them.
        refreshable: whether the warehouse has the staged data needed for incremental refresh.
        repaired_on: the extract date of the latest repair of the four late-arriving dimensions since the full load.
        keys_behind: whether a repair may have left resolved keys stale, so the next refresh resolves them all again.
        business_keys: whether patients are identified by MRN and specialties by code.
    """

    extract_date: date | None = None
    as_of: date | None = None
    changes_through: date | None = None
    written_from: date | None = None
    refreshable: bool = False
    repaired_on: date | None = None
    keys_behind: bool = False
    business_keys: bool = False

    @classmethod
    def of(cls, snapshot: Snapshot) -> LoadState:
        """Read the state from a snapshot. Before the initial load, every field has its default."""
        stored = snapshot.properties.get(_LOAD_STATE_PROPERTY, {})
        return cls(
            **{
                name: date.fromisoformat(v) if isinstance(v, str) else v
                for name, v in stored.items()
            }
        )

    def record(self, txn: Transaction, **overrides: date | bool | None) -> None:
        """Write this state, with any field overrides, to the properties that the transaction will commit."""
        values = asdict(replace(self, **overrides))
        txn.properties[_LOAD_STATE_PROPERTY] = {
            name: v.isoformat() if isinstance(v, date) else v
            for name, v in values.items()
        }

    def after_full_load(self, load_date: date) -> LoadState:
        """Return the post-load state. The initial load precedes the whole feed; a reload supersedes earlier changes."""
        written_from = (
            load_date
            if self.extract_date and self.extract_date < load_date
            else self.written_from
        )
        watermark = written_from - timedelta(days=1) if written_from else None
        return LoadState(
            extract_date=load_date,
            as_of=load_date,
            changes_through=watermark,
            written_from=written_from,
        )

    def is_overtaken(self) -> Column:
        """Return a predicate for changes superseded by a later reload or repair of their source table."""
        repair_date = when(
            col("source_table").isin(_REPAIRED_TABLES),
            lit(self.repaired_on).cast("date"),
        )
        return to_date("update_date") < coalesce(repair_date, lit(self.written_from))

    def refuse_going_back(self, load_date: date) -> None:
        """Reject an out-of-order load, which would create versions that start before existing ones."""
        if self.as_of and load_date < self.as_of:
            raise LoadOrderError(
                f"Cannot load as of {load_date}: the warehouse has reached {self.as_of} already"
            )
