"""Build range filters from a DataFrame of keys so that Parquet scans can skip row groups and pages."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright

MAX_RANGES = 64
"""Maximum number of ranges per filter. More scattered keys produce wider ranges, so every key is still covered."""

BASE_RANGE_COUNT = 4
"""Range limit for unselective filters. Spark evaluates the filter on every row read, so a long one is very slow."""

PAGE_BITS = 10
"""Search-optimized tables have 2 ** PAGE_BITS rows per page, so smaller gaps between keys are not worth skipping."""

_MAX_HISTOGRAM_BINS = 4096
_LARGE_VALUE_COUNT = 1 << 18

HistogramBin = tuple[int | None, int | None, int]
"""The (min, max, count) of the keys in a bin. Null keys get their own bin with null bounds."""


def compute_key_histogram(keys: DataFrame, column: str) -> list[HistogramBin]:
    """Compute a histogram of an integer column with a bounded number of bins."""
    for bits in range(PAGE_BITS, 64, 8):
        histogram = keys.groupBy(shiftright(column, bits)).agg(
            F.min(column), F.max(column), count("*")
        )
        if (
            len(bins := histogram.coalesce(1).take(_MAX_HISTOGRAM_BINS + 1))
            <= _MAX_HISTOGRAM_BINS
        ):
            break
    return [row[1:] for row in bins]


def build_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of the integer ``column`` in ``keys``, including null.

    It may also match values in between; join with ``keys`` for an exact result. ``keys`` should be cheap to read.
    """
    return build_range_filter_from_histogram(
        compute_key_histogram(keys, column), column
    )


def build_range_filter_from_histogram(bins: list[HistogramBin], column: str) -> Column:
    """Build a range filter on ``column`` from the bins returned by ``compute_key_histogram``."""
    bounds = sorted((low, high) for low, high, _ in bins if low is not None)
    conditions = [f"{column} IS NULL"] if len(bounds) < len(bins) else []
    if bounds:
        gaps = [
            (high, low)
            for (_, high), (low, _) in pairwise(bounds)
            if low - high > 1 << PAGE_BITS
        ]
        skipped_gaps = _select_gaps_to_skip(gaps, span=bounds[-1][1] - bounds[0][0])
        edges = [
            bounds[0][0],
            *(edge for gap in skipped_gaps for edge in gap),
            bounds[-1][1],
        ]
        conditions += [
            f"({column} >= {low}L AND {column} <= {high}L)"
            for low, high in zip(edges[::2], edges[1::2])
        ]
    return expr(" OR ".join(conditions) or "false")


def _select_gaps_to_skip(
    gaps: list[tuple[int, int]], span: int
) -> list[tuple[int, int]]:
    """Return the widest gaps in key order.

    Exceed ``BASE_RANGE_COUNT`` ranges only if the span left to scan is then small or shrinks at least tenfold.
    """
    by_width = sorted(gaps, key=lambda gap: gap[0] - gap[1])
    base_gaps = by_width[: BASE_RANGE_COUNT - 1]
    extended_gaps = by_width[: MAX_RANGES - 1]
    base_scan, extended_scan = (
        span - sum(high - low for low, high in skipped)
        for skipped in (base_gaps, extended_gaps)
    )
    return sorted(
        extended_gaps
        if extended_scan <= max(_LARGE_VALUE_COUNT, base_scan / 10)
        else base_gaps
    )
