"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex

from wardhouse.operators.joins import lookup_join
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import materialize
from wardhouse.runtime.session import using_settings

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "1m"


def empty_if_null(text_col: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(text_col), lit(""))


def digest(content: Column) -> Column:
    """Return the binary SHA-256 digest, used as a join key in place of the full text."""
    return unhex(sha2(content, 256))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with an input column."""
    return f"_{uuid4().hex}"


def skew_safe_left_join(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, matching ``join_key`` to the lookup's first column, which must be unique.

    Unmatched rows get nulls. The join key may be arbitrarily skewed in ``df``.
    """
    key_col = temp_column_name()
    value_cols = lookup_df.columns[1:]
    return lookup_join(
        df.withColumn(key_col, join_key).drop(*value_cols),
        lookup_df.toDF(key_col, *value_cols),
        key_col,
    ).drop(key_col)


def materialize_and_clean_shuffle(
    df: DataFrame, folder: Folder | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch space and immediately delete its upstream shuffle files.

    Otherwise the files remain until garbage collection, and each step leaves another copy of the corpus on disk.
    """
    with using_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, folder)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to 1 MB, unless the session already sets a limit.

    A batch's intermediate arrays are dozens of times its size, so this limit is what bounds worker memory.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``step`` to each partition, in Arrow batches of bounded size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release_memory, step), schema)


def _run_and_release_memory(
    step: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run ``step``, then release unused memory so that reused workers do not retain their peak allocation."""
    yield from step(batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
