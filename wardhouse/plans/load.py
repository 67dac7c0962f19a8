"""Full load of the star schema from the ten production tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from wardhouse.errors import LoadOrderError
from wardhouse.functions.clinical import has_admission_time
from wardhouse.plans.bridges import BRIDGES
from wardhouse.plans.business_keys import BUSINESS_KEY_DIMENSIONS, with_business_keys
from wardhouse.plans.calendar import DATE_SPINE, load_dates
from wardhouse.plans.dimensions import DIMENSIONS
from wardhouse.plans.fact import (
    UNDATED_ENCOUNTERS,
    find_deleted_encounters,
    load_facts,
    register_encounters,
)
from wardhouse.plans.policy import DEFAULT_POLICY, LoadPolicy
from wardhouse.plans.state import LoadState
from wardhouse.quality.warehouse import verify_warehouse
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.runtime.scratch import create_scratch_folder
from wardhouse.schema.production import (
    BILLING,
    ENCOUNTER_DETAILS,
    ENCOUNTERS,
    PRODUCTION_TABLES,
    PROVIDERS,
)
from wardhouse.schema.star import (
    DIM_DATE,
    FACT_ENCOUNTERS,
    STAR_TABLES,
    get_star_tables,
)
from wardhouse.schema.table import Layout, Table, Tables
from wardhouse.sources.journal import clear_journals
from wardhouse.sources.store import Snapshot, Store

PUBLISHED_TABLES = (*STAR_TABLES, DATE_SPINE)
"""Tables exposed for querying: the star schema and the date spine."""


def _define_staging_table(table: Table, *lookup_columns: str) -> Table:
    return Table(
        f"staged_{table.name}", table.columns, layout=Layout.for_search(*lookup_columns)
    )


STAGING_TABLES = {
    PROVIDERS: _define_staging_table(PROVIDERS, "provider_id"),
    ENCOUNTERS: _define_staging_table(ENCOUNTERS, "encounter_id"),
    BILLING: _define_staging_table(BILLING, "encounter_id"),
    **{
        bridge.links: _define_staging_table(
            bridge.links, "encounter_id", bridge.codes.natural_key
        )
        for bridge in BRIDGES
    },
}
"""Staged copies of the extract, keyed by production table. Incremental refreshes recompute facts from them."""

STAGING_TABLES_BY_ID = {
    table: Table(
        f"staged_{table.name}_by_id",
        {table.id: "bigint", "encounter_id": "bigint"},
        layout=Layout.for_search(table.id),
    )
    for table in ENCOUNTER_DETAILS
}
"""Encounter lookups for staged links and bills, sorted by row ID, as change records omit the previous encounter."""


class FullLoad:
    """The individual steps of a full load. Writes are not visible in the store until ``publish``.

    Initial loads and reloads share the same logic: existing rows keep their keys, changed patients and providers get a
    new version, and rows deleted from production are retained. ``load_warehouse`` runs all the steps.
    """

    def __init__(
        self,
        store: Store,
        source: Tables,
        load_date: date,
        tables: Iterable[Table] = STAR_TABLES,
        policy: LoadPolicy = DEFAULT_POLICY,
        refreshable: bool = True,
    ) -> None:
        """See ``load_warehouse`` for the arguments."""
        self.draft = store.begin()
        self.source = source
        self.load_date = load_date
        self.policy = policy
        self.refreshable = refreshable and policy == DEFAULT_POLICY
        self.tables = _with_referenced_tables(
            [*tables, *(table for table in STAR_TABLES if table.name in self.draft)]
        )
        state = LoadState.of(self.draft)
        state.refuse_going_back(load_date)
        if state.extract_date and state.business_keys != policy.business_keys:
            raise LoadOrderError(
                "A warehouse cannot change between production's ids and business keys"
            )

    def write_dimensions(self) -> None:
        """Write the dimensions and assign surrogate keys to encounters."""
        txn, source = self.draft, self.source
        overrides = BUSINESS_KEY_DIMENSIONS if self.policy.business_keys else {}
        dimensions = [
            overrides.get(dimension, dimension)
            for dimension in DIMENSIONS
            if dimension.table in self.tables
        ]
        writes = [
            partial(dim.load, txn, source[dim.source.name], self.load_date, self.policy)
            for dim in dimensions
        ]
        if DIM_DATE in self.tables:
            writes.append(partial(load_dates, txn, source))
        if FACT_ENCOUNTERS in self.tables:
            writes.append(partial(register_encounters, txn, source["encounters"]))
        run_in_parallel(txn.spark, writes)

    def write_facts(self) -> None:
        """Write the fact table, then its bridges. In parallel, quarantine undated encounters and stage the extract."""
        if FACT_ENCOUNTERS not in self.tables:
            return
        txn, source = self.draft, self.source

        def write_fact_and_bridges() -> None:
            keyed_source = (
                with_business_keys(source) if self.policy.business_keys else source
            )
            bridges = [bridge for bridge in BRIDGES if bridge.table in self.tables]
            with create_scratch_folder(txn.spark, "load") as scratch:
                deleted_encounters = find_deleted_encounters(txn, source, scratch)
                load_facts(txn, keyed_source, deleted_encounters, self.policy)
                run_in_parallel(
                    txn.spark,
                    (
                        partial(bridge.load, txn, source, deleted_encounters)
                        for bridge in bridges
                    ),
                )

        writes = [
            write_fact_and_bridges,
            partial(
                txn.replace,
                UNDATED_ENCOUNTERS,
                source["encounters"].filter(~has_admission_time()),
            ),
        ]
        for table, staging_table in (
            *STAGING_TABLES.items(),
            *STAGING_TABLES_BY_ID.items(),
        ):
            txn.drop(staging_table)
            if self.refreshable:
                writes.append(partial(txn.replace, staging_table, source[table.name]))
        run_in_parallel(txn.spark, writes)

    def publish(self) -> Snapshot:
        """Validate the written tables, then record the load state and commit the transaction."""
        txn = self.draft
        business_keys = self.policy.business_keys
        verify_warehouse(txn, get_star_tables(business_keys))
        state = LoadState.of(txn).after_full_load(self.load_date)
        state.record(txn, refreshable=self.refreshable, business_keys=business_keys)
        clear_journals(txn, PRODUCTION_TABLES)
        return txn.commit("full load")


def load_warehouse(
    store: Store,
    source: Tables,
    load_date: date,
    tables: Iterable[Table] = STAR_TABLES,
    policy: LoadPolicy = DEFAULT_POLICY,
    refreshable: bool = True,
) -> Snapshot:
    """Load or reload the warehouse. Safe to rerun after an interruption or failure, with no cleanup.

    Args:
        store: the store that holds the warehouse.
        source: the production tables.
        load_date: the extract date, as of start of day. Used as the effective date of new versions and to compute ages.
        tables: the star tables to load. Tables they reference and tables already stored are loaded as well.
        policy: how to handle history, nulls and failed lookups, and which keys identify patients and specialties.
        refreshable: stage the copy of the extract that ``refresh_warehouse`` needs. Deployments that only run full
            loads can disable this to save storage. Only the default policy supports incremental refresh.

    Returns:
        The committed snapshot. ``create_views`` makes its tables queryable in SQL.

    Raises:
        IntegrityError: the result violates a constraint. The previous snapshot remains current.
    """
    load = FullLoad(store, source, load_date, tables, policy, refreshable)
    load.write_dimensions()
    load.write_facts()
    return load.publish()


def _with_referenced_tables(tables: Iterable[Table]) -> set[Table]:
    return {
        required
        for table in tables
        for required in (table, *_with_referenced_tables(table.references.values()))
    }
