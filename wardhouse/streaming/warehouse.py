"""Streaming version of the daily warehouse refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardhouse.plans.refresh import apply_changes, followed_tables
from wardhouse.sources.journal import filter_changes_to_record
from wardhouse.sources.store import Store
from wardhouse.streaming.sink import start_stream


def stream_warehouse_refresh(
    store: Store, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply a streaming change feed to the star schema tables present in a loaded warehouse.

    Each micro-batch goes through the same steps as an incremental load. The query is stateless: the warehouse's
    journal stores the history of every row, as well as link rows and bills that arrive before their encounter.
    """
    changes = filter_changes_to_record(feed, followed_tables(store.latest()))
    return start_stream(changes, store, "refresh", apply_changes, trigger_interval)
