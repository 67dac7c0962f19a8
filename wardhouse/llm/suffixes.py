"""Task-local steps of repeated substring detection: bucket assignment and suffix sorting."""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardhouse.llm.arrays import changes, combine, members

LONGEST_RUN = 256

_WORD_BYTES = 8
# This byte never occurs in valid UTF-8, so a suffix that extends into the padding cannot match another.
_PADDING_BYTE = 0xFF
# Arrays of about this many elements fit in the CPU cache.
_CHUNK = 1 << 15


def qgram_length(length: int) -> int:
    """Return the length of the q-grams used as bucket keys, such that two cover a string of ``length`` bytes."""
    return (length + 1) // 2


def bucket_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> dict[str, np.ndarray]:
    """Bucket each suffix of at least ``length`` bytes by its minimizer, the q-gram with the lowest hash in those bytes.

    Suffixes with the same first ``length`` bytes share a bucket. So do most consecutive suffixes, forming runs of
    dozens of suffixes.

    Returns:
        For each run of at most ``LONGEST_RUN`` suffixes: the ``row`` of its text, its ``start`` and ``stop`` offsets in
        that text, its ``bucket``, and whether the q-gram ``recurs`` within it. If not, its suffixes are all distinct.
    """
    q = qgram_length(length)
    num_suffixes = max(len(data) - length + 1, 0)
    buckets = np.empty(num_suffixes, np.uint64)
    recurs = np.empty(num_suffixes, bool)
    for chunk_start in range(0, num_suffixes, _CHUNK):
        qgram_hashes = _sliding_window_reduce(
            data[chunk_start : chunk_start + _CHUNK + length - 1].astype(np.uint64)
            + np.uint64(1),
            q,
            combine,
        )
        qgram_hashes = combine(qgram_hashes, np.uint64(0))
        minimizers = _sliding_window_reduce(qgram_hashes, length - q + 1, np.minimum)
        (
            buckets[chunk_start : chunk_start + _CHUNK],
            recurs[chunk_start : chunk_start + _CHUNK],
        ) = (minimizers, qgram_hashes[: len(minimizers)] == minimizers)
    is_run_start = changes(buckets)
    # A minimizer recurs if it leaves the window after this suffix but the next suffix still has the same bucket.
    recurs &= ~np.append(is_run_start[1:], True)[:num_suffixes]

    is_long_enough = np.diff(offsets) >= length
    start_limits = np.where(is_long_enough, offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [
                np.flatnonzero(is_run_start),
                offsets[:-1][is_long_enough],
                start_limits[is_long_enough],
            ]
        )
    )
    starts, stops = boundaries[:-1], boundaries[1:]
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    has_recurrence = np.diff(np.searchsorted(np.flatnonzero(recurs), boundaries)) > 0
    run_indices, part_indices = members(
        np.where(
            starts < start_limits[row_indices], -(-(stops - starts) // LONGEST_RUN), 0
        )
    )
    row_indices = row_indices[run_indices]
    starts = starts[run_indices] + part_indices * LONGEST_RUN
    return {
        "row": row_indices,
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "stop": (
            np.minimum(starts + LONGEST_RUN, stops[run_indices]) - offsets[row_indices]
        ).astype(np.int32),
        "bucket": buckets[starts].view(np.int64),
        "recurs": has_recurrence[run_indices],
    }


def _sliding_window_reduce(
    values: np.ndarray, width: int, reduce_fn: np.ufunc
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the width covered on each pass."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = reduce_fn(values[:-step], values[step:])
        covered_width += step
    return values


def find_repeated_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the offsets whose substring of ``length`` bytes occurs more than once.

    Equal substrings are adjacent in the suffix array. ``weights`` gives the occurrence count of each offset; offsets
    with weight 0 are not counted and are never marked as repeated.
    """
    padded = np.concatenate(
        [data, np.full(length + _WORD_BYTES, _PADDING_BYTE, np.uint8)]
    )
    suffix_array, is_bucket_start = sort_suffixes(padded, len(data), length)
    # Recheck bucket boundaries: refinement may have compared past ``length`` bytes and split equal substrings.
    boundaries_to_check = np.flatnonzero(is_bucket_start[1:]) + 1
    words = _words(padded)
    for offset in range(length - _WORD_BYTES, -1, -4 * _WORD_BYTES):
        boundaries_to_check = boundaries_to_check[
            words[suffix_array[boundaries_to_check] + offset]
            == words[suffix_array[boundaries_to_check - 1] + offset]
        ]
    substrings = sliding_window_view(padded, length)
    for chunk in np.array_split(
        boundaries_to_check, len(boundaries_to_check) // _CHUNK + 1
    ):
        is_bucket_start[chunk] = (
            substrings[suffix_array[chunk]] != substrings[suffix_array[chunk - 1]]
        ).any(axis=1)
    substring_ids = np.cumsum(is_bucket_start)
    sorted_weights = weights[suffix_array]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array] = (np.bincount(substring_ids, sorted_weights) > 1)[
        substring_ids
    ] & (sorted_weights > 0)
    return is_repeated


def sort_suffixes(
    padded: np.ndarray, size: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the first ``size`` suffixes by bucket-pointer refinement (Schürmann and Stoye, 2007).

    Suffixes are initially bucketed by their first eight bytes, and each has a pointer to its bucket. A bucket with a
    common prefix of d bytes is sorted by the pointers of the suffixes d bytes later, then split. Pointers are updated
    in place, one chunk of buckets at a time, so later buckets reuse earlier results: a suffix's depth increases by the
    full depth of the bucket it is sorted by. Refinement continues until each bucket is a singleton or has a common
    prefix of ``length`` bytes.

    Returns:
        The suffix array and a mask marking the start of each bucket. Order within a bucket is arbitrary.
    """
    keys = _words(padded)[:size].astype(np.uint64)
    suffix_array = np.argsort(keys)
    is_bucket_start = changes(keys[suffix_array])
    del keys
    pointers = np.full(size + 1, size, np.int32)
    depths = np.full(size + 1, _WORD_BYTES, np.int32)
    pointers[suffix_array] = np.maximum.accumulate(
        np.where(is_bucket_start, np.arange(size), 0)
    )
    pending = np.flatnonzero(_in_non_singleton_bucket(is_bucket_start))
    while len(pending):
        # Round each chunk boundary down to a bucket start so that no bucket spans two chunks.
        chunk_boundaries = np.searchsorted(
            pending, pointers[suffix_array[pending[::_CHUNK]]]
        )
        next_pending = []
        for start, stop in pairwise(np.unique([*chunk_boundaries, len(pending)])):
            positions = pending[start:stop]
            suffixes = suffix_array[positions]
            current_depths = depths[suffixes]
            shifted_suffixes = suffixes + current_depths
            keys = (
                pointers[suffixes].astype(np.int64) << 32 | pointers[shifted_suffixes]
            )
            order = np.argsort(keys, kind="stable")
            suffixes = suffixes[order]
            new_depths = (current_depths + depths[shifted_suffixes])[order]
            is_subbucket_start = changes(keys[order])
            suffix_array[positions], is_bucket_start[positions], depths[suffixes] = (
                suffixes,
                is_subbucket_start,
                new_depths,
            )
            pointers[suffixes] = np.maximum.accumulate(
                np.where(is_subbucket_start, positions, 0)
            )
            next_pending.append(
                positions[
                    _in_non_singleton_bucket(is_subbucket_start) & (new_depths < length)
                ]
            )
        pending = np.concatenate(next_pending)
    return suffix_array, is_bucket_start


def _in_non_singleton_bucket(is_bucket_start: np.ndarray) -> np.ndarray:
    return ~(
        is_bucket_start & np.append(is_bucket_start[1:], True)[: len(is_bucket_start)]
    )


def _words(padded: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(len(padded) - _WORD_BYTES + 1, ">u8", padded, strides=(1,))
