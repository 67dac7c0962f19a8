"""An exactly-once ``foreachBatch`` sink that writes to a store."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardhouse.errors import ConcurrentCommitError
from wardhouse.runtime.scratch import materialize, create_scratch_folder
from wardhouse.sources.store import Transaction, Store


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and commits its writes with the batch ID.

    On restart, Spark replays the last batch not committed to the checkpoint. It is skipped if the store has already
    recorded its ID. If another job, such as a summary update, commits mid-batch, the batch is retried on the new
    snapshot.

    Each batch is first materialized to scratch space. This runs the streaming operators only once, however often
    ``process_batch`` reads the rows, and gives it a regular DataFrame with size statistics and adaptive execution.

    Args:
        stream_df: the streaming DataFrame to write.
        store: the target store for the results and the checkpoint, which goes under ``_checkpoints/<name>``.
        name: identifies the stream among those writing to the same store.
        process_batch: applies a micro-batch to the open transaction.
        trigger_interval: an interval such as ``"10 minutes"``. If omitted, the query processes all available data
            and stops.
        output_mode: use ``update`` for a stream that ends in an aggregation.
    """
    batch_id_property = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with create_scratch_folder(store.spark, name) as scratch:
            materialized_df = materialize(batch_df, scratch)
            while batch_id > (transaction := store.begin()).properties.get(
                batch_id_property, -1
            ):
                process_batch(transaction, materialized_df)
                with suppress(ConcurrentCommitError):
                    transaction.commit(
                        f"stream {name}", **{batch_id_property: batch_id}
                    )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{store.root.path}/_checkpoints/{name}")
