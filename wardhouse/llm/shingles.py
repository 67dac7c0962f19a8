"""Convert texts to sets of word n-grams (shingles), partitioned into fragments of a global ordering.

Each n-gram is identified and ordered by its 64-bit hash, so equal-width fragments are balanced regardless of the
corpus.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardhouse.llm.arrays import (
    changes,
    combine,
    hash_strings,
    to_list_array,
    members,
    lengths_to_offsets,
    split_words,
)
from wardhouse.llm.frames import Batches, map_batches

FRAGMENT_BITS = 4
NUM_FRAGMENTS = 1 << FRAGMENT_BITS


def build_shingle_sets(
    df: DataFrame, n: int, fragments: int = NUM_FRAGMENTS
) -> DataFrame:
    """Replace the non-null ``text`` of each row with its set of ``n``-word shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``n`` words produces one n-gram,
    and a text with no words produces an empty set.

    Returns:
        The other columns, the set's ``size``, and its ``segments``: one array of n-gram hashes for each of the first
        ``fragments`` fragments.
    """
    schema = (
        f"{df.drop('text').schema.toDDL()}, size bigint, segments array<array<bigint>>"
    )
    return map_batches(df, partial(_shingle_batches, n, fragments), schema)


def _shingle_batches(n: int, fragments: int, batches: Batches) -> Batches:
    for batch in batches:
        row_indices, ngrams = _hash_distinct_ngrams(batch["text"], n)
        set_sizes = np.bincount(row_indices, minlength=len(batch))
        fragment_ids = (ngrams >> np.uint64(64 - FRAGMENT_BITS)).view(np.int64)
        segment_lengths = np.bincount(
            row_indices * NUM_FRAGMENTS + fragment_ids,
            minlength=len(batch) * NUM_FRAGMENTS,
        ).reshape(-1, NUM_FRAGMENTS)
        segments = to_list_array(
            ngrams[fragment_ids < fragments].view(np.int64),
            segment_lengths[:, :fragments].ravel(),
        )
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [
                *passthrough.columns,
                set_sizes,
                to_list_array(segments, np.full(len(batch), fragments)),
            ],
            [*passthrough.column_names, "size", "segments"],
        )


def _hash_distinct_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct n-grams, sorted by row and then hash."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.row, minlength=len(texts))
    # Zero padding after each text completes a short text's only n-gram and stops it from crossing into the next text.
    padded_hashes = np.zeros(len(words.row) + (len(texts) + 1) * (n - 1), np.uint64)
    padded_hashes[np.arange(len(words.row)) + words.row * (n - 1)] = hash_strings(
        words.spellings
    )[words.spelling]
    hashes = padded_hashes
    for shift in range(1, n):
        hashes = combine(hashes[:-1], padded_hashes[shift:])
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    row_indices, positions = members(ngram_counts)
    ngrams = hashes[lengths_to_offsets(word_counts + n - 1)[row_indices] + positions]
    for start, stop in pairwise(lengths_to_offsets(ngram_counts).tolist()):
        ngrams[start:stop].sort()
    is_first_occurrence = changes(ngrams) | changes(row_indices)
    return row_indices[is_first_occurrence], ngrams[is_first_occurrence]
