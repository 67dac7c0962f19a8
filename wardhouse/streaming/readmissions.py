"""Streaming readmission detection for inpatient stays."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.clinical import is_inpatient
from wardhouse.operators.bands import summarize_events
from wardhouse.operators.joins import lacking_keys, union_by_name
from wardhouse.reports.readmissions import READMISSION_DAYS, clock_band
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.runtime.scratch import materialize, create_scratch_folder
from wardhouse.schema.table import Layout, Table
from wardhouse.sources.store import Transaction, Store
from wardhouse.streaming.sink import start_stream

READMISSION_FLAGS = Table(
    "readmission_flags",
    {
        "encounter_id": "bigint",
        "patient_id": "bigint",
        "discharge_date": "timestamp_ntz",
        "first_return_date": "timestamp_ntz",
    },
    layout=Layout.for_search("encounter_id"),
)

# All admissions and inpatient discharges seen so far, looked up by time bucket (``cell``) and patient.
_BUCKET_KEY_COLUMNS = {"cell": "bigint", "patient_id": "bigint"}
ADMISSIONS = Table(
    "admissions",
    {**_BUCKET_KEY_COLUMNS, "encounter_date": "timestamp_ntz"},
    layout=Layout.for_search(*_BUCKET_KEY_COLUMNS),
)
DISCHARGES = Table(
    "discharges",
    {
        **_BUCKET_KEY_COLUMNS,
        "encounter_id": "bigint",
        "discharge_date": "timestamp_ntz",
    },
    layout=Layout.for_search(*_BUCKET_KEY_COLUMNS),
)


def stream_readmissions(
    store: Store,
    encounters: DataFrame,
    days: int = READMISSION_DAYS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``readmission_flags`` from a stream of unique encounters, which may arrive out of order.

    A flag is written once both the stay and its return visit have arrived, and updated if an earlier return visit
    arrives late. Visits are stored in a table rather than in per-patient streaming state, which would put all rows
    for a placeholder patient into a single state value. ``days`` must not change between restarts.
    """
    return start_stream(
        encounters,
        store,
        READMISSION_FLAGS.name,
        partial(_update_readmission_flags, days=days),
        trigger_interval,
    )


def _update_readmission_flags(
    draft: Transaction, encounters: DataFrame, days: int
) -> None:
    """Recompute flags only for patient time buckets with a new discharge or in a new visit's lookback window."""
    readmission_window = clock_band(days)
    new_rows_by_table = {
        ADMISSIONS: encounters.withColumn(
            "cell", readmission_window.cell(readmission_window.event_time)
        ),
        DISCHARGES: encounters.filter(is_inpatient()).withColumn(
            "cell", readmission_window.cell(readmission_window.row_time)
        ),
    }
    append_tasks = (
        partial(draft.append, table, df.dropna(subset=[*_BUCKET_KEY_COLUMNS]))
        for table, df in new_rows_by_table.items()
    )
    new_admissions, new_discharges = run_in_parallel(draft.spark, append_tasks)

    def select_bucket_keys(df: DataFrame, bucket_offset: int = 0) -> DataFrame:
        return df.select(
            (col("cell") + bucket_offset * readmission_window.width).alias("cell"),
            "patient_id",
        )

    with create_scratch_folder(draft.spark, "stays") as scratch:
        affected_buckets = union_by_name(
            [
                select_bucket_keys(new_discharges),
                select_bucket_keys(new_admissions),
                select_bucket_keys(new_admissions, -1),
            ]
        ).distinct()
        stays = materialize(draft.read(DISCHARGES, only=affected_buckets), scratch)
        visits = materialize(
            draft.read(
                ADMISSIONS,
                only=union_by_name(
                    [select_bucket_keys(stays), select_bucket_keys(stays, 1)]
                ).distinct(),
            ),
            scratch,
        )
        readmission_summary = summarize_events(
            stays, visits, readmission_window, col("encounter_date")
        )
        flags = readmission_summary.filter("event_count > 0").withColumnRenamed(
            "nearest_event", "first_return_date"
        )
        existing_flags = draft.read(
            READMISSION_FLAGS, only=stays.select("encounter_id")
        )
        draft.patch(
            READMISSION_FLAGS,
            lacking_keys(
                flags, existing_flags.select("encounter_id", "first_return_date")
            ),
        )
