"""Generate surrogate keys without a global sort or counter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

NUM_KEY_BUCKETS = 1 << 16
"""Number of interleaved key sequences. A trillion new rows yield about 15 million per bucket."""


def assign_surrogate_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str], above: int
) -> DataFrame:
    """Assign an unused key greater than ``above`` to each row whose ``key_col`` is null, preserving existing keys.

    Rows are hashed into buckets by their natural key, which must be unique, and numbered within each bucket. Bucket
    ``i`` uses the keys ``above + 1 + i``, ``above + 1 + i + NUM_KEY_BUCKETS`` and so on, so buckets need no
    coordination. Keys are deterministic for a given set of rows, regardless of partitioning or order, so a task
    retried after executor loss assigns the same keys. Uneven bucket sizes leave gaps in the key sequence.
    """
    natural_key_sql = ", ".join(natural_key)
    bucketed = df.withColumn(
        "_lane", expr(f"pmod(xxhash64({natural_key_sql}), {NUM_KEY_BUCKETS})")
    )
    row_index_sql = f"bigint(row_number() OVER (PARTITION BY _lane ORDER BY {key_col} NULLS FIRST, {natural_key_sql})) - 1"
    return bucketed.withColumn(
        key_col,
        expr(
            f"coalesce({key_col}, {above + 1} + _lane + ({row_index_sql}) * {NUM_KEY_BUCKETS})"
        ),
    ).drop("_lane")
