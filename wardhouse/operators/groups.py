"""Window functions for groups that may be too large for one task. Both split groups and combine partial results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    pmod,
    shiftright,
    when,
    xxhash64,
)

NUM_SALT_BUCKETS = 4096
"""Number of salt buckets each group is split into for counting."""

BLOCK_BITS = 16
"""Each block covers 2 ** BLOCK_BITS consecutive positions of an ordered group."""


def with_group_size(
    df: DataFrame, group_col: str, row_id: str, size_col: str
) -> DataFrame:
    """Add ``size_col``, the number of rows with the same non-null ``group_col``. ``row_id`` must be unique."""
    salted = df.withColumn("_salt", pmod(xxhash64(row_id), lit(NUM_SALT_BUCKETS)))
    partial_counts = salted.groupBy(group_col, "_salt").count()
    sizes = partial_counts.select(
        group_col,
        "_salt",
        F.sum("count").over(Window.partitionBy(group_col)).alias(size_col),
    )
    return salted.join(sizes, [group_col, "_salt"]).select(*df.columns, size_col)


def forward_fill(
    df: DataFrame,
    group_col: str,
    position_col: str,
    value_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Replace each null in ``value_col`` with the last preceding non-null value in its group.

    ``group_col`` must be non-null, and ``position_col`` must be an integer that is unique within a group. Each block
    of positions is filled independently; values carried over from earlier blocks come from a one-row-per-block table.
    """
    with_blocks = df.withColumn("_block", shiftright(position_col, block_bits))
    last_non_null = max_by(
        value_col, when(col(value_col).isNotNull(), col(position_col))
    )
    prior_blocks_window = (
        Window.partitionBy(group_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        with_blocks.groupBy(group_col, "_block")
        .agg(last_non_null.alias("_last"))
        .select(
            group_col,
            "_block",
            last("_last", ignorenulls=True)
            .over(prior_blocks_window)
            .alias("_inherited"),
        )
    )
    block_window = (
        Window.partitionBy(group_col, "_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_value = coalesce(
        last(value_col, ignorenulls=True).over(block_window), "_inherited"
    )
    return (
        with_blocks.join(carryover, [group_col, "_block"])
        .withColumn(value_col, filled_value)
        .select(*df.columns)
    )
