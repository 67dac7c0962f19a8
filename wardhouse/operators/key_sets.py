"""Filter a large table by many integer keys without shuffling it.

A batch can easily have too many keys to broadcast as rows, and a join would then shuffle the whole table to select a
small subset. A bitmap needs only one row per 64 consecutive values. Keys too sparse for that fall back to a plain join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col

from wardhouse.operators.bitmaps import WORD_BITS, bitmap_bit_mask, bitmap_word_index
from wardhouse.operators.joins import having_keys, lacking_keys
from wardhouse.operators.ranges import HistogramBin, compute_key_histogram

MAX_BITMAP_WORDS = 1 << 20
"""Maximum number of words in a broadcast bitmap: 16 MB including word indices, for up to 67 million keys."""

SMALL_KEY_SET_THRESHOLD = 1 << 12
"""Key sets up to this size are broadcast directly, skipping the stage that builds the bitmap."""


@dataclass(frozen=True, eq=False)
class KeySet:
    """The keys in one integer column. Duplicates and nulls are allowed.

    Attributes:
        keys: a DataFrame containing only the key column.
        cells: histogram bins of the key distribution. They affect only the join strategy, never which rows match.
    """

    keys: DataFrame
    cells: list[HistogramBin]

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Build a key set by computing the histogram of ``keys``, which should be cheap to read."""
        (key_col,) = keys.columns
        return cls(keys, compute_key_histogram(keys, key_col))

    def having(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set, using null-safe equality."""
        return self._filter(df, having_keys, "left_semi")

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this set, using null-safe equality."""
        return self._filter(df, lacking_keys, "left_anti")

    def _filter(
        self,
        df: DataFrame,
        filter_fn: Callable[[DataFrame, DataFrame], DataFrame],
        how: str,
    ) -> DataFrame:
        broadcast_disabled = df.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        if (
            broadcast_disabled
            or sum(_max_word_count(*key_bin) for key_bin in self.cells)
            > MAX_BITMAP_WORDS
        ):
            return filter_fn(df, self.keys)
        if sum(count for _, _, count in self.cells) <= SMALL_KEY_SET_THRESHOLD:
            return filter_fn(df, broadcast(self.keys))
        (key_col,) = self.keys.columns
        word_index = bitmap_word_index(key_col)
        mask = bitmap_bit_mask(key_col)
        bitmap = self.keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return df.join(
            broadcast(bitmap),
            (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
            how,
        )


def _max_word_count(min_key: int | None, max_key: int | None, count: int) -> int:
    return (
        1
        if min_key is None
        else min(count, (max_key >> WORD_BITS) - (min_key >> WORD_BITS) + 1)
    )
