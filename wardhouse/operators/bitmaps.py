"""Integer sets encoded as bitmaps: each integer is one bit in a 64-bit word that covers consecutive values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

WORD_BITS = 6
"""Each word covers 2 ** WORD_BITS consecutive integers."""

# Sentinel word index for null; no integer maps to it.
_NULL_WORD = (1 << 63) - 1


def bitmap_word_index(column: str) -> Column:
    """Return the index of the bitmap word that contains the value. The result is never null."""
    return expr(f"coalesce(shiftright(bigint({column}), {WORD_BITS}), {_NULL_WORD}L)")


def bitmap_bit_mask(column: str) -> Column:
    """Return a 64-bit mask with only the value's bit set."""
    return expr(f"shiftleft(1L, int(coalesce({column}, 0) & {(1 << WORD_BITS) - 1}))")
