"""Streaming revenue and claim status reports, updated as bills arrive and are adjudicated.

Both reports are additive, so each micro-batch applies its deltas to the stored totals instead of recomputing them.
State from earlier batches is looked up by ID range.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.dates import month_label, truncate_to_month
from wardhouse.functions.measures import sum_amounts
from wardhouse.operators.joins import lacking_keys, union_by_name
from wardhouse.reports.attributes import with_specialty_if_found
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.runtime.scratch import materialize, create_scratch_folder
from wardhouse.schema.production import BILLING
from wardhouse.schema.star import MONEY_TOTAL_TYPE
from wardhouse.schema.table import Layout, Table, Tables
from wardhouse.sources.changes import get_latest_changes
from wardhouse.sources.journal import JOURNALS, filter_changes_to_record, record_changes
from wardhouse.sources.store import Transaction, Store
from wardhouse.streaming.sink import start_stream

REVENUE = Table(
    "revenue_by_specialty",
    {
        "claim_month": "string",
        "specialty_name": "string",
        "claims": "bigint",
        "total_allowed_amount": MONEY_TOTAL_TYPE,
    },
    composite_key=("claim_month", "specialty_name"),
)
ENCOUNTER_SPECIALTIES = Table(
    "encounter_specialties",
    {"encounter_id": "bigint", "has_specialty": "boolean", "specialty_name": "string"},
    layout=Layout.for_search("encounter_id"),
)
PENDING_BILLS = Table(
    "waiting_bills",
    {
        "encounter_id": "bigint",
        "month": "date",
        "claims": "bigint",
        "total_allowed_amount": MONEY_TOTAL_TYPE,
    },
    composite_key=("encounter_id", "month"),
    patched_by=("encounter_id",),
    layout=Layout.for_search("encounter_id"),
)

CLAIM_STATUS = Table(
    "claim_status",
    {
        "claim_month": "string",
        "claim_status": "string",
        "claims": "bigint",
        "total_claimed": MONEY_TOTAL_TYPE,
        "total_allowed": MONEY_TOTAL_TYPE,
    },
    composite_key=("claim_month", "claim_status"),
)
EXTRACTED_BILLS = Table(
    "extracted_bills", BILLING.columns, layout=Layout.for_search(BILLING.id)
)


def stream_revenue(
    store: Store,
    bills: DataFrame,
    encounters: DataFrame,
    static: Tables,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``revenue_by_specialty`` from streams of new bills and new encounters.

    A stream-stream join without a watermark would keep every bill in state indefinitely and send all bills for an
    encounter to one task. Instead, bills are pre-aggregated by encounter and month, and buffered only until their
    encounter arrives.

    Args:
        store: the target store for the report, the encounter-to-specialty lookup and the pending bills.
        bills: a stream of bills without duplicates.
        encounters: a stream of encounters without duplicates.
        static: the ``providers`` and ``specialties`` tables.
        trigger_interval: see ``start_stream``.
    """
    combined_stream = union_by_name(
        [
            bills.selectExpr(
                "true AS is_bill", "encounter_id", "claim_date", "allowed_amount"
            ),
            encounters.selectExpr("false AS is_bill", "encounter_id", "provider_id"),
        ]
    )
    return start_stream(
        combined_stream,
        store,
        REVENUE.name,
        partial(_update_revenue, static=static),
        trigger_interval,
    )


def _update_revenue(draft: Transaction, arrived: DataFrame, static: Tables) -> None:
    draft.append(
        ENCOUNTER_SPECIALTIES,
        with_specialty_if_found(arrived.filter("NOT is_bill"), static),
    )
    new_bills = arrived.filter("is_bill AND encounter_id IS NOT NULL").select(
        "encounter_id",
        truncate_to_month("claim_date").alias("month"),
        lit(1).alias("claims"),
        col("allowed_amount").alias("total_allowed_amount"),
    )
    encounter_ids = arrived.select("encounter_id").dropna().distinct()
    pending_bills = draft.read(PENDING_BILLS, only=encounter_ids)
    bill_totals = _sum_by_key(PENDING_BILLS, pending_bills, new_bills)
    encounter_specialties = draft.read(ENCOUNTER_SPECIALTIES, only=encounter_ids)
    with create_scratch_folder(draft.spark, "bills") as scratch:
        joined_bills = materialize(
            bill_totals.join(encounter_specialties, "encounter_id", "left"), scratch
        )
        revenue_deltas = joined_bills.filter("has_specialty").withColumn(
            "claim_month", month_label("month")
        )
        write_tasks = [
            partial(
                draft.patch,
                PENDING_BILLS,
                joined_bills.filter("has_specialty IS NULL"),
                removed=pending_bills,
            ),
            partial(
                draft.replace,
                REVENUE,
                _sum_by_key(REVENUE, draft.read(REVENUE), revenue_deltas),
            ),
        ]
        run_in_parallel(draft.spark, write_tasks)


def stream_claim_status(
    store: Store,
    billing: DataFrame,
    feed: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``claim_status`` from a streaming change feed.

    For each changed bill, the previous state is retracted from its group and the latest state is added to its
    group. For a duplicate or stale change, the two cancel out.

    Args:
        store: the target store for the report, a copy of the bills and their change journal.
        billing: the extracted bills, read only on the first run.
        feed: the streaming change feed.
        trigger_interval: see ``start_stream``.
    """
    draft = store.begin()
    if CLAIM_STATUS.name not in draft:
        draft.replace(EXTRACTED_BILLS, billing)
        draft.replace(
            CLAIM_STATUS, _aggregate_status_totals(billing.withColumn("sign", lit(1)))
        )
        draft.commit("summarize extracted bills")
    changes = filter_changes_to_record(feed, [BILLING])
    return start_stream(
        changes, store, CLAIM_STATUS.name, _update_claim_status, trigger_interval
    )


def _update_claim_status(draft: Transaction, feed: DataFrame) -> None:
    batch = record_changes(draft, feed, [BILLING])
    bill_ids = batch.ids(BILLING)
    extracted_bills = draft.parent.read(EXTRACTED_BILLS, only=bill_ids)
    prior_changes = draft.parent.read(JOURNALS[BILLING], only=bill_ids)
    previous_state = union_by_name(
        [
            lacking_keys(extracted_bills, prior_changes.select(BILLING.id)),
            get_latest_changes(prior_changes, BILLING),
        ]
    )
    signed_bills = union_by_name(
        [
            previous_state.withColumn("sign", lit(-1)),
            batch.latest(BILLING).withColumn("sign", lit(1)),
        ]
    )
    totals = _sum_by_key(
        CLAIM_STATUS, draft.read(CLAIM_STATUS), _aggregate_status_totals(signed_bills)
    )
    draft.replace(CLAIM_STATUS, totals.filter("claims > 0"))


def _aggregate_status_totals(signed_bills: DataFrame) -> DataFrame:
    sign = col("sign")
    return (
        signed_bills.groupBy(
            truncate_to_month("claim_date").alias("claim_month"), "claim_status"
        )
        .agg(
            F.sum(sign).alias("claims"),
            sum_amounts(sign * col("claim_amount")).alias("total_claimed"),
            sum_amounts(sign * col("allowed_amount")).alias("total_allowed"),
        )
        .withColumn("claim_month", month_label("claim_month"))
    )


def _sum_by_key(table: Table, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, group by the table's key and sum its non-key columns."""
    sum_exprs = [
        F.sum(name).alias(name) for name in table.columns if name not in table.key
    ]
    return union_by_name(dfs).groupBy(*table.key).agg(*sum_exprs)
