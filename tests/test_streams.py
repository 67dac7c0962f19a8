"""Test that streams match batch results regardless of micro-batch boundaries, row order, replays and restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.oracle import assert_matches_reference_sql
from tests.support.plans import recorded_tasks
from tests.support.rows import make_change_row, append_stream_file, collect_tuples
from wardhouse.schema.production import BILLING, CHANGE_FEED, ENCOUNTERS
from wardhouse.schema.star import DIM_PATIENT, DIM_PROVIDER
from wardhouse.sources.extract import read_extract, stream_table
from wardhouse.sources.store import Transaction
from wardhouse.streaming import jobs
from wardhouse.streaming.claims import stream_claim_status, stream_revenue
from wardhouse.streaming.readmissions import stream_readmissions
from wardhouse.streaming.sink import start_stream
from wardhouse.workspace import get_loaded_warehouse


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def arriving(spark, inbox):
    """Return a helper that reads a table from the input directory as a stream."""
    return lambda table: stream_table(spark, str(inbox), table)


@pytest.fixture
def run_roughly(awkward_rows, inbox, monkeypatch):
    """Return a helper that writes tables in three shuffled batches, restarting the stream for each.

    The second run fails after the store commit but before Spark checkpoints the batch, so the batch is replayed.
    """
    original_commit = Transaction.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise ConnectionError

    def run(start_query, *tables):
        for batch_index in range(3):
            for table in tables:
                rows = awkward_rows[table.name]
                append_stream_file(
                    inbox, table, Random(2).sample(rows, len(rows))[batch_index::3]
                )
            if batch_index == 1:
                with monkeypatch.context() as patcher, pytest.raises(
                    StreamingQueryException
                ):
                    patcher.setattr(Transaction, "commit", commit_then_fail)
                    start_query().awaitTermination()
            else:
                start_query().awaitTermination()

    return run


def test_claim_status_stream_matches_reference_sql(
    spark, store, awkward, arriving, run_roughly
):
    billing_df = read_extract(spark, awkward)["billing"]
    run_roughly(
        lambda: stream_claim_status(store, billing_df, arriving(CHANGE_FEED)),
        CHANGE_FEED,
    )
    assert_matches_reference_sql(
        store.latest()["claim_status"], jobs.claim_status_stream, awkward
    )


def test_readmission_stream_matches_reference_sql(
    store, awkward, arriving, run_roughly
):
    run_roughly(lambda: stream_readmissions(store, arriving(ENCOUNTERS)), ENCOUNTERS)
    assert_matches_reference_sql(
        store.latest()["readmission_flags"], jobs.readmission_stream, awkward
    )


def test_batch_is_retried_after_commit_conflict_and_applied_exactly_once(
    store, inbox, arriving
):
    def append_with_concurrent_commit(txn, batch_df):
        txn.append(ENCOUNTERS, batch_df)
        if txn.version == 1:
            store.begin().commit("another job")

    append_stream_file(inbox, ENCOUNTERS, [(1, *[None] * 6)])
    start_stream(
        arriving(ENCOUNTERS), store, "copy", append_with_concurrent_commit
    ).awaitTermination()
    assert [store.at(version).rows_written for version in store.versions()] == [
        {},
        {"encounters": 1},
    ]
    assert collect_tuples(store.latest()["encounters"], "encounter_id") == [(1,)]


def test_readmission_flags_update_each_batch_for_out_of_order_encounters(
    store, inbox, arriving
):
    return_visit = (1, 5, None, "ER", "2025-01-20 08:00", None, None)
    index_stay = (2, 5, None, "Inpatient", "2024-12-20 08:00", "2024-12-30 08:00", None)
    earlier_return = (3, 5, None, "ER", "2025-01-10 08:00", None, None)
    first_returns = []
    for encounter in (return_visit, index_stay, earlier_return):
        append_stream_file(inbox, ENCOUNTERS, [encounter])
        stream_readmissions(store, arriving(ENCOUNTERS)).awaitTermination()
        flags_df = store.latest()["readmission_flags"]
        first_returns.append(
            collect_tuples(
                flags_df.selectExpr("encounter_id", "day(first_return_date)")
            )
        )
    assert first_returns == [[], [(2, 20)], [(2, 10)]]


@pytest.mark.parametrize("stream", ["readmissions", "revenue", "claim_status"])
def test_small_batch_avoids_full_history_scan(
    spark, store, sample_data, inbox, arriving, tmp_path, stream
):
    source = read_extract(spark, str(sample_data / "sf0.1"))
    for table in (ENCOUNTERS, BILLING):
        source[table.name].write.parquet(str(inbox / f"{table.name}.parquet"))
    append_stream_file(inbox, CHANGE_FEED, [])
    start_query = {
        "readmissions": lambda: stream_readmissions(store, arriving(ENCOUNTERS)),
        "revenue": lambda: stream_revenue(
            store, arriving(BILLING), arriving(ENCOUNTERS), source
        ),
        "claim_status": lambda: stream_claim_status(
            store, source["billing"], arriving(CHANGE_FEED)
        ),
    }[stream]
    start_query().awaitTermination()
    initial_version = store.latest().version

    stay_row = (
        source["encounters"].filter("encounter_type = 'Inpatient'").dropna().first()
    )
    billing_row = tuple(source["billing"].dropna().first())
    append_stream_file(inbox, ENCOUNTERS, [(10**12, *stay_row[1:])])
    append_stream_file(inbox, BILLING, [(10**12, *billing_row[1:])])
    append_stream_file(
        inbox,
        CHANGE_FEED,
        [make_change_row(1, BILLING, "2025-10-02", "2025-10-03", billing_row)],
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        start_query().awaitTermination()
    assert store.latest().version == initial_version + 1
    assert sum(task.rows_scanned for task in tasks) < source["encounters"].count() / 5
