"""End-to-end jobs that stream all available files in an input folder and return the stored result.

All available files are processed in one micro-batch, unless ``files_per_batch`` limits the batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.versions import EFFECTIVE_END, IS_CURRENT, EFFECTIVE_START
from wardhouse.plans.dimensions import PATIENT
from wardhouse.plans.load import load_warehouse
from wardhouse.plans.natural_ids import facts_by_natural_id
from wardhouse.quality.warehouse import exclude_unknown_member
from wardhouse.schema.production import BILLING, CHANGE_FEED, ENCOUNTERS
from wardhouse.schema.star import DIM_PATIENT
from wardhouse.sources.extract import read_extract, stream_table
from wardhouse.streaming.claims import (
    CLAIM_STATUS,
    REVENUE,
    stream_claim_status,
    stream_revenue,
)
from wardhouse.streaming.readmissions import READMISSION_FLAGS, stream_readmissions
from wardhouse.streaming.volumes import MONTHLY_ENCOUNTERS, stream_monthly_encounters
from wardhouse.streaming.warehouse import stream_warehouse_refresh
from wardhouse.workspace import EXTRACT_DATE, create_scratch_store, branch_warehouse


def daily_refresh_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed into the loaded warehouse and return its fact table."""
    store = branch_warehouse(spark, folder, "refresh-stream")
    stream_warehouse_refresh(
        store, stream_table(spark, folder, CHANGE_FEED, files_per_batch)
    ).awaitTermination()
    return facts_by_natural_id(store.latest()).drop(
        "encounter_key", "is_readmission_candidate"
    )


def patient_versions_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed into the patient dimension and return its SCD Type 2 history."""
    store = create_scratch_store(spark, "patient-stream")
    load_warehouse(
        store, read_extract(spark, folder), EXTRACT_DATE, tables=[DIM_PATIENT]
    )
    stream_warehouse_refresh(
        store, stream_table(spark, folder, CHANGE_FEED, files_per_batch)
    ).awaitTermination()
    return exclude_unknown_member(store.latest(), DIM_PATIENT).select(
        "patient_id", EFFECTIVE_START, *PATIENT.tracked, EFFECTIVE_END, IS_CURRENT
    )


def build_monthly_encounters_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream encounters and return monthly counts of encounters and distinct patients."""
    store = create_scratch_store(spark, "volume-stream")
    encounters = stream_table(spark, folder, ENCOUNTERS, files_per_batch)
    stream_monthly_encounters(
        store, encounters, read_extract(spark, folder)
    ).awaitTermination()
    return store.latest().read(MONTHLY_ENCOUNTERS)


def revenue_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream bills and encounters, in any arrival order, and return revenue by claim month and specialty."""
    store = create_scratch_store(spark, "revenue-stream")
    bills, encounters = (
        stream_table(spark, folder, table, files_per_batch)
        for table in (BILLING, ENCOUNTERS)
    )
    stream_revenue(
        store, bills, encounters, read_extract(spark, folder)
    ).awaitTermination()
    return store.latest().read(REVENUE)


def claim_status_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed and return claim counts and amounts by month and status."""
    store = create_scratch_store(spark, "claim-stream")
    feed = stream_table(spark, folder, CHANGE_FEED, files_per_batch)
    stream_claim_status(
        store, read_extract(spark, folder)["billing"], feed
    ).awaitTermination()
    return store.latest().read(CLAIM_STATUS)


def readmission_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream encounters and return the inpatient stays flagged for a 30-day readmission."""
    store = create_scratch_store(spark, "readmission-stream")
    stream_readmissions(
        store, stream_table(spark, folder, ENCOUNTERS, files_per_batch)
    ).awaitTermination()
    return store.latest().read(READMISSION_FLAGS)
