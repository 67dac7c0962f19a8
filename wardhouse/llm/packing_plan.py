"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Identically packed sequences are stored
as one pattern with a count, so time and memory depend on the capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-4
_PIVOTS_PER_SIZE = 20


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences: pieces of the given ``lengths`` and ``room`` tokens of free capacity."""

    room: int
    lengths: tuple[int, ...]
    count: int


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_piece_ratio: float,
) -> list[PackingPattern]:
    """Return packing patterns covering every piece in ``histogram``, which maps lengths to counts.

    Pieces longer than ``small_piece_ratio * capacity`` are large. They are split into ``num_groups`` groups of equal
    cardinality and rounded up to their group's maximum length. A linear programme chooses how often to use each
    configuration of those few sizes, then the actual lengths are restored. Small pieces, and those left over from
    rounding down the fractional solution, are packed with best-fit decreasing.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_piece_ratio * capacity < length < capacity
    }
    queues_by_size = _round_up_lengths(large_counts, num_groups)
    patterns = [
        PackingPattern(capacity - sum(lengths), lengths, count)
        for sizes, num_sequences in _solve_configuration_lp(queues_by_size, capacity)
        for lengths, count in _restore_actual_lengths(
            sizes, num_sequences, queues_by_size
        )
    ]
    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for queue in queues_by_size.values():
        for length, count in queue:
            remaining[length] += count
    return pack_best_fit_decreasing(patterns, remaining, capacity)


def pack_best_fit_decreasing(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add each piece, longest first, to the fullest sequence that fits it, opening a new sequence if none does."""
    patterns = sorted(patterns)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit_index = bisect_left(patterns, (length,))
            fits_existing = best_fit_index < len(patterns)
            free_capacity, lengths, count = (
                patterns.pop(best_fit_index)
                if fits_existing
                else (capacity, (), remaining)
            )
            # Adding a piece makes the sequence a tighter fit, so it stays the best fit while this length still fits.
            per_sequence = min(free_capacity // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    free_capacity - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if fits_existing and num_filled < count:
                insort(
                    patterns, PackingPattern(free_capacity, lengths, count - num_filled)
                )
            remaining -= per_sequence * num_filled
    return patterns


def _round_up_lengths(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque]:
    """Map each rounded-up size to a queue of its actual (length, count) pairs, longest first."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    pieces = deque(sorted(histogram.items(), reverse=True))
    queues_by_size = defaultdict(deque)
    while pieces:
        queues_by_size[pieces[0][0]].extend(_dequeue_pieces(pieces, cardinality))
    return queues_by_size


def _dequeue_pieces(queue: deque, limit: int) -> Iterator[tuple[int, int]]:
    """Remove and yield up to ``limit`` pieces from the front of a queue of (length, count) pairs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def _restore_actual_lengths(
    sizes: list[int], num_sequences: int, queues_by_size: dict[int, deque]
) -> list[tuple[tuple[int, ...], int]]:
    layouts = [((), num_sequences)]
    for size in sizes:
        layouts = [
            ((*prefix, length), n)
            for prefix, count in layouts
            for length, n in _dequeue_pieces(queues_by_size[size], count)
        ]
    return layouts


def _solve_configuration_lp(
    queues_by_size: dict[int, deque], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP by the simplex method with column generation, and round the solution down."""
    if not queues_by_size:
        return []
    sizes = np.array(sorted(queues_by_size))
    remaining = np.array(
        [sum(count for _, count in queues_by_size[size]) for size in sizes]
    )
    # Perturb the demand: groups of equal cardinality would tie in every ratio test and stall the simplex method.
    demand = remaining * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        leaving_candidates = np.flatnonzero(direction > 1e-9)
        leaving = leaving_candidates[
            np.argmin(
                (inverse @ demand)[leaving_candidates] / direction[leaving_candidates]
            )
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    solution = []
    for configuration, fractional_count in zip(basis, inverse @ demand):
        used_mask = configuration > 0
        num_sequences = int(
            min(
                fractional_count,
                (remaining[used_mask] // configuration[used_mask]).min(),
            )
        )
        if num_sequences > 0:
            remaining -= num_sequences * configuration
            solution.append((np.repeat(sizes, configuration).tolist(), num_sequences))
    return solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count of each size that maximises one sequence's total price. ``sizes`` must be ascending."""
    non_dominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.concatenate([[0], prices[:-1]])) + 1e-12
    )
    best_value = np.zeros(capacity + 1)
    for size, price in zip(
        sizes[non_dominated].tolist(), prices[non_dominated].tolist()
    ):
        for _ in range(capacity // size):
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
    configuration = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while len(feasible := non_dominated[sizes[non_dominated] <= free_capacity]):
        best_index = feasible[
            np.argmax(best_value[free_capacity - sizes[feasible]] + prices[feasible])
        ]
        configuration[best_index] += 1
        free_capacity -= sizes[best_index]
    return configuration
