"""Shared helpers for the end-to-end jobs.

Each package has a ``jobs`` module of ``job(spark, folder)`` functions. A job reads an input folder, runs one
warehouse task end to end and returns the result as a DataFrame. Jobs write to the session's scratch space; to
persist tables, call the underlying functions with your own ``Store``.
"""

from collections.abc import Iterable
from datetime import date
from functools import cache
from hashlib import sha256
from threading import Lock

from pyspark.sql import Column, SparkSession

from wardhouse.plans.load import load_warehouse
from wardhouse.plans.refresh import refresh_warehouse
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import create_scratch_folder
from wardhouse.schema.production import CHANGE_FEED, PRODUCTION_TABLES
from wardhouse.schema.table import Table
from wardhouse.sources.changes import get_latest_state
from wardhouse.sources.extract import read_extract, read_feed, read_verified_extract
from wardhouse.sources.production_copy import land_extract
from wardhouse.sources.store import Snapshot, Store

# Default job dates: the date of the full extract, the month ends at which the change feed is applied,
# and the date of the next full load.
EXTRACT_DATE = date(2025, 10, 1)
MONTH_ENDS = (date(2025, 10, 31), date(2025, 11, 30))
RELOAD_DATE = date(2026, 1, 1)

EARLY_RELOAD_DATE = date(2025, 12, 1)
"""Date of a full load partway through the change feed, for the job that resumes incremental refreshes after it."""

_INITIAL_LOAD_VERSION = 1
_load_lock = Lock()


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the session's scratch space."""
    return Store(spark, create_scratch_folder(spark, label).path)


def get_loaded_warehouse(spark: SparkSession, folder: str) -> Snapshot:
    """Return the warehouse after its initial load, cached per session and input folder so reports can share it."""
    fingerprint = Folder(spark, folder).fingerprint(
        f"{table.name}.parquet" for table in (*PRODUCTION_TABLES, CHANGE_FEED)
    )
    with _load_lock:
        return _load_warehouse_cached(
            spark, folder, sha256(fingerprint.encode()).digest()
        )


def get_refreshed_warehouse(spark: SparkSession, folder: str) -> Snapshot:
    """Return the loaded warehouse with the entire change feed applied."""
    store = get_loaded_warehouse(spark, folder).store
    with _load_lock:
        if store.versions() == [_INITIAL_LOAD_VERSION]:
            refresh_warehouse(store, read_feed(spark, folder))
    return store.latest()


def branch_warehouse(
    spark: SparkSession, folder: str, label: str, without: Iterable[Table] = ()
) -> Store:
    """Create a shallow clone of the loaded warehouse for a job to modify, excluding the tables in ``without``."""
    store = create_scratch_store(spark, label)
    store.branch_from(get_loaded_warehouse(spark, folder), without)
    return store


def build_updated_extract(
    spark: SparkSession, folder: str, change_filter: Column | str = "true"
) -> Snapshot:
    """Apply the changes that match ``change_filter`` to the extract.

    The result is materialized because a load reads each table several times.
    """
    updated_tables = get_latest_state(
        read_extract(spark, folder), read_feed(spark, folder).filter(change_filter)
    )
    return land_extract(create_scratch_store(spark, "extract"), updated_tables)


@cache
def _load_warehouse_cached(
    spark: SparkSession, folder: str, fingerprint: bytes
) -> Snapshot:
    """Load the warehouse. ``fingerprint`` is part of the cache key, so rewriting any input file triggers a reload."""
    return load_warehouse(
        create_scratch_store(spark, "warehouse"),
        read_verified_extract(spark, folder),
        EXTRACT_DATE,
    )
