"""Streaming monthly volume report, updated as encounters arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.dates import month_label, truncate_to_month
from wardhouse.operators.joins import salted_join, union_by_name
from wardhouse.operators.merge import upsert
from wardhouse.reports.volumes import MONTHLY_GROUP_COLUMNS
from wardhouse.runtime.session import ROCKSDB_STATE_SETTINGS, using_settings
from wardhouse.schema.table import Table, Tables
from wardhouse.sources.store import Transaction, Store
from wardhouse.streaming.sink import start_stream

PROVIDER_SALT_BUCKETS = 16
"""Number of salt buckets that spread a pooled provider's encounters across tasks to reduce join skew."""

MONTHLY_ENCOUNTERS = Table(
    "monthly_encounters",
    {
        **dict.fromkeys(MONTHLY_GROUP_COLUMNS, "string"),
        "total_encounters": "bigint",
        "unique_patients": "bigint",
    },
    composite_key=MONTHLY_GROUP_COLUMNS,
)


def stream_monthly_encounters(
    store: Store,
    encounters: DataFrame,
    static: Tables,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``monthly_encounters`` from a stream of new encounters.

    Structured Streaming does not support distinct counts, so patients are deduplicated with ``dropDuplicates`` and
    counted the first time they appear in a group. The deduplication state has one small entry per group and patient
    and is partitioned by both, and each batch only accesses its own entries. State is kept on disk in RocksDB unless
    the session configures another state store.

    Args:
        store: the target store for the report.
        encounters: a stream of encounters without duplicates.
        static: the ``providers`` and ``specialties`` tables.
        trigger_interval: see ``start_stream``.
    """
    provider_specialties = static["providers"].join(
        static["specialties"], "specialty_id"
    )
    visits = salted_join(
        encounters,
        provider_specialties,
        "provider_id",
        "encounter_id",
        PROVIDER_SALT_BUCKETS,
    )
    visits = visits.withColumn("encounter_month", truncate_to_month("encounter_date"))
    distinct_patients = (
        visits.select(*MONTHLY_GROUP_COLUMNS, "patient_id")
        .dropna(subset=["patient_id"])
        .dropDuplicates()
    )
    totals = (
        union_by_name(
            [visits.select(*MONTHLY_GROUP_COLUMNS, "encounter_id"), distinct_patients]
        )
        .groupBy(*MONTHLY_GROUP_COLUMNS)
        .agg(
            count("encounter_id").alias("total_encounters"),
            count("patient_id").alias("unique_patients"),
        )
        .withColumn("encounter_month", month_label("encounter_month"))
    )
    with using_settings(store.spark, ROCKSDB_STATE_SETTINGS):
        return start_stream(
            totals,
            store,
            MONTHLY_ENCOUNTERS.name,
            _upsert_monthly_totals,
            trigger_interval,
            output_mode="update",
        )


def _upsert_monthly_totals(draft: Transaction, totals: DataFrame) -> None:
    draft.replace(
        MONTHLY_ENCOUNTERS,
        upsert(draft.read(MONTHLY_ENCOUNTERS), totals, MONTHLY_GROUP_COLUMNS),
    )
