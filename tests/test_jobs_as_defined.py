"""Tests that every job with a reference SQL query returns exactly the result of that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support.oracle import SURROGATE_COLUMNS, assert_matches_reference_sql
from wardhouse.catalog import JOBS
from wardhouse.definitions import get_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def delivery(request, sample_data, awkward) -> str:
    return awkward if request.param == "awkward" else str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def started(request, spark, delivery) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently in one Spark session, for speed and to check that they do not interfere."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(JOBS[name], spark, delivery)
        for name in JOBS_WITH_REFERENCE_SQL
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(started, delivery, name):
    result_df = started[name].result()
    assert_matches_reference_sql(result_df, JOBS[name], delivery)

    if key_columns := SURROGATE_COLUMNS.intersection(result_df.columns):
        prior_key_columns = key_columns & {"first_load_key", "assigned_key"}
        (current_key_column,) = key_columns - prior_key_columns
        rows = result_df.select(*key_columns).collect()
        assert len(
            {row[current_key_column] for row in rows if row[current_key_column] > 0}
        ) == len(rows)
        assert all(
            row[column] in (None, row[current_key_column])
            for row in rows
            for column in prior_key_columns
        )
