"""NumPy views of Arrow batches for vectorised text processing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and value offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive groups to their start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def members(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the lengths of consecutive groups."""
    group_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(lengths)[group_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group a flat array of values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first value and for each value that differs from the previous one."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values element-wise into order-sensitive 64-bit hashes."""
    hashes = left * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    return hashes


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    spellings: pa.Array
    """The vocabulary of distinct words."""
    spelling: np.ndarray
    """For each word, its index in ``spellings``."""
    row: np.ndarray
    """For each word, the row index of its source text."""


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string. The input must not contain nulls."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(values))
