"""Repair of fact keys for late-arriving dimensions, without recomputing measures."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, struct

from wardhouse.plans.dimensions import DEPARTMENT, PATIENT, PROVIDER, SPECIALTY
from wardhouse.plans.load import STAGING_TABLES
from wardhouse.plans.lookups import has_unknown_key, resolve_keys
from wardhouse.plans.state import LoadState
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.schema.star import FACT_ENCOUNTERS, LOOKUP_DIMENSIONS, UNKNOWN_KEY
from wardhouse.schema.table import Tables
from wardhouse.sources.journal import clear_journals
from wardhouse.sources.store import Snapshot, Store

REPAIRABLE_DIMENSIONS = (PATIENT, PROVIDER, SPECIALTY, DEPARTMENT)
"""Dimensions whose rows can arrive later than the encounters that reference them."""


def repair_late_dimensions(store: Store, source: Tables, load_date: date) -> Snapshot:
    """Reload the late-arriving dimensions and patch facts whose Unknown keys can now be resolved.

    This is a lightweight fix between full loads. Previously resolved keys and all measures are unchanged.
    Incremental refreshes can resume afterwards: they reject changes that the newer tables already contain.

    Args:
        store: the store that holds the warehouse.
        source: newer patients, providers, specialties and departments, and the encounters as originally loaded.
        load_date: the extract date of the newer tables.
    """
    txn = store.begin()
    state = LoadState.of(txn)
    state.refuse_going_back(load_date)
    run_in_parallel(
        store.spark,
        (
            partial(dim.load, txn, source[dim.source.name], load_date)
            for dim in REPAIRABLE_DIMENSIONS
        ),
    )
    unresolved_facts = txn[FACT_ENCOUNTERS.name].filter(has_unknown_key())
    unresolved_encounters = source["encounters"].join(
        unresolved_facts, "encounter_id", "left_semi"
    )
    resolved = resolve_keys(unresolved_encounters, txn, source["providers"])
    txn.patch(FACT_ENCOUNTERS, _replace_unknown_keys(unresolved_facts, resolved))
    if state.refreshable:
        txn.replace(STAGING_TABLES[PROVIDER.source], source["providers"])
    clear_journals(txn, (dimension.source for dimension in REPAIRABLE_DIMENSIONS))
    state.record(txn, as_of=load_date, repaired_on=load_date, keys_behind=True)
    return txn.commit("repair late dimensions")


def _replace_unknown_keys(facts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace Unknown keys with the keys in ``resolved``, and return only the facts that changed."""
    resolved_keys = resolved.select(
        "encounter_id", struct(*LOOKUP_DIMENSIONS, "patient_id").alias("found")
    )
    key_exprs = {
        key: expr(f"if({key} = {UNKNOWN_KEY}, found.{key}, {key})")
        for key in LOOKUP_DIMENSIONS
    }
    repaired_facts = facts.join(resolved_keys, "encounter_id").filter(
        array(*key_exprs.values()) != array(*key_exprs)
    )
    return repaired_facts.withColumns(
        {**key_exprs, "patient_id": coalesce("patient_id", "found.patient_id")}
    )
