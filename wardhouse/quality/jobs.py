"""Data quality jobs for a source delivery and the warehouse loaded from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.quality import completeness, drift, feed, identity, production
from wardhouse.quality.warehouse import (
    FOREIGN_KEY,
    audit_warehouse,
    raise_on_violations,
)
from wardhouse.runtime.scratch import materialize
from wardhouse.schema.production import PRODUCTION_TABLES
from wardhouse.schema.star import STAR_TABLES
from wardhouse.sources.extract import read_extract, read_feed
from wardhouse.sources.journal import record_changes
from wardhouse.sources.namespaces import PRODUCTION, STAR_SCHEMA, register_snapshot
from wardhouse.workspace import (
    EXTRACT_DATE,
    get_loaded_warehouse,
    create_scratch_store,
    build_updated_extract,
)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate ids, business keys and links."""
    return production.check_unique(read_extract(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List orphaned foreign keys, distinguishing late-arriving parents from missing ones."""
    return production.check_foreign_keys(
        read_extract(spark, folder), read_feed(spark, folder)
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """List the nulls that exclude a row from the warehouse or map it to an Unknown key."""
    return production.check_not_null(read_extract(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """List the strings and encounter totals that don't fit their declared types."""
    return production.check_domains(read_extract(spark, folder))


def check_double_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List suspected duplicate encounters and bills."""
    return production.check_double_entries(read_extract(spark, folder))


def check_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """List the admissions, discharges, procedures and claims whose dates are out of chronological order."""
    return production.check_chronology(read_extract(spark, folder))


def check_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, Unknown and orphaned values of each foreign key; raise if any constraint is violated."""
    audit = materialize(audit_warehouse(get_loaded_warehouse(spark, folder)))
    raise_on_violations(audit)
    return (
        audit.filter(audit.kind == FOREIGN_KEY)
        .drop("kind")
        .withColumnRenamed("offending_rows", "broken_keys")
    )


def warehouse_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Register the latest production state and the initial load as SQL schemas, and list the facts that differ."""
    register_snapshot(
        build_updated_extract(spark, folder), PRODUCTION_TABLES, PRODUCTION
    )
    register_snapshot(get_loaded_warehouse(spark, folder), STAR_TABLES, STAR_SCHEMA)
    source = {
        table.name: spark.table(f"{PRODUCTION}.{table.name}")
        for table in PRODUCTION_TABLES
    }
    star = {
        table.name: spark.table(f"{STAR_SCHEMA}.{table.name}") for table in STAR_TABLES
    }
    return drift.warehouse_drift(source, star)


def check_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid changes and count the rows of each daily extract by outcome."""
    changes = read_feed(spark, folder)
    transaction = create_scratch_store(spark, "feed-audit").begin()
    record_changes(transaction, changes, tables=[])
    transaction.commit("audit change feed")
    return feed.audit_feed(changes)


def changed_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """List, per daily load, the encounters that need recomputing and why."""
    return feed.changed_encounters(
        read_extract(spark, folder), read_feed(spark, folder)
    )


def tracked_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List every change to a tracked patient or provider attribute."""
    return feed.tracked_changes(read_extract(spark, folder), read_feed(spark, folder))


def missing_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per month, the facts assigned an Unknown key or a default value."""
    return completeness.missing_data_report(
        get_loaded_warehouse(spark, folder), read_extract(spark, folder)
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile fact table revenue against billing, per specialty."""
    return completeness.revenue_reconciliation(
        get_loaded_warehouse(spark, folder), read_extract(spark, folder)
    )


def unbilled_encounters(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List the discharged encounters that have no bill."""
    return completeness.unbilled_encounters(read_extract(spark, folder), as_of)


def patient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group patient ids that may be the same person."""
    return identity.patient_identity_groups(
        read_extract(spark, folder)["patients"], read_feed(spark, folder)
    )
