"""Approximate substring matching over a batch of texts, using edit distance.

A pattern that allows k edits is split into k + 1 seeds, so any match contains at least one seed unchanged. A single
Aho-Corasick automaton finds all exact seed hits, and the bit-parallel algorithm of Myers (1999) computes the edit
distance around them.

Short seeds also occur by chance, so verification is hierarchical (Navarro and Baeza-Yates, 1999). By the same
pigeonhole argument, a match contains a part (p consecutive seeds) with fewer than p edits. A part fits in a machine
word, so thousands of hits are checked at once, and the full pattern is verified only where the part matches.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np

from wardhouse.llm.arrays import members, lengths_to_offsets

Bits = TypeVar("Bits", int, np.ndarray)

_PART_PIECES = 3
_WORD_BITS = 64
_HIT_BATCH_SIZE = 1 << 14


def normalise(text: str) -> str:
    """Case-fold the text and collapse whitespace, so that case and spacing differences do not count as edits."""
    return " ".join(text.casefold().split())


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty ``pattern`` and any substring of ``text``."""
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    return _myers_distance((masks[char] for char in text), len(pattern), min)


def _myers_distance(
    match_masks: Iterable[Bits],
    pattern_length: Bits,
    min_fn: Callable[[Bits, Bits], Bits],
) -> Bits:
    """Return the minimum edit distance over a text, given each character's bitmask of matching pattern positions.

    Accepts Python integers for a single pattern of any length, or arrays of 64-bit words for many patterns at once.
    """
    high_bit = 1 << (pattern_length - 1)
    pattern_mask = high_bit | (high_bit - 1)
    # Standard notation: vp/vn and hp/hn mark the +1/-1 vertical and horizontal deltas, d0 the zero diagonal deltas.
    vp = pattern_mask
    vn = pattern_mask & 0
    distance = pattern_length
    min_distance = pattern_length
    for match_mask in match_masks:
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + ((hp & high_bit) != 0) - ((hn & high_bit) != 0)
        hp, hn = hp << 1, hn << 1
        vp = (hn | ~(d0 | hp)) & pattern_mask
        vn = hp & d0 & pattern_mask
        min_distance = min_fn(min_distance, distance)
    return min_distance


class EditMatcher:
    """An index of normalised, non-empty patterns, each allowing edits in up to ``error_percent`` of its characters."""

    def __init__(self, patterns: Sequence[str], error_percent: int) -> None:
        self._items = patterns
        self._budgets = [len(pattern) * error_percent // 100 for pattern in patterns]
        parts, seed_postings = [], defaultdict(list)
        for index, (pattern, max_edits) in enumerate(zip(patterns, self._budgets)):
            seed_spans = pairwise(
                len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for part_spans in batched(seed_spans, _PART_PIECES):
                part_start = part_spans[0][0]
                part_end = part_spans[-1][1]
                for seed_start, seed_end in part_spans:
                    seed_postings[pattern[seed_start:seed_end]].append(
                        (len(parts), seed_end - 1 - part_start)
                    )
                parts.append(
                    (
                        index,
                        part_start,
                        min(part_end - part_start, _WORD_BITS),
                        len(part_spans) - 1,
                    )
                )
        self._part_item, self._part_start, self._part_length, self._part_budget = (
            np.array(parts).T
        )
        # Parts compare only each character's low byte. This can only add false positives, which verification rejects.
        self._part_masks = np.zeros((len(parts), 256), np.uint64)
        for masks, (index, part_start, length, _) in zip(self._part_masks, parts):
            bits = 1 << np.arange(length, dtype=np.uint64)
            np.bitwise_or.at(
                masks,
                _low_bytes(patterns[index][part_start : part_start + length]),
                bits,
            )
        self._use_part, self._use_end = np.array(
            list(chain.from_iterable(seed_postings.values()))
        ).T
        self._first_use = lengths_to_offsets(
            [len(postings) for postings in seed_postings.values()]
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, seed in enumerate(seed_postings):
            self._pieces.add_word(seed, index)
        self._pieces.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, pattern index, edit distance) for each matching pair. The texts must be normalised."""
        offsets = lengths_to_offsets([len(text) for text in texts])
        candidate_starts = defaultdict(set)
        for hit_ends, pattern_indices, pattern_starts in self._promising(
            "".join(texts)
        ):
            row_idx = np.searchsorted(offsets, hit_ends, side="right") - 1
            for pair, position in zip(
                zip(row_idx.tolist(), pattern_indices.tolist()),
                (pattern_starts - offsets[row_idx]).tolist(),
            ):
                candidate_starts[pair].add(position)
        for (row_idx, pattern_idx), positions in candidate_starts.items():
            pattern, max_edits = self._items[pattern_idx], self._budgets[pattern_idx]
            windows = _merge_search_windows(
                sorted(positions), max_edits, len(pattern) + max_edits
            )
            distance = min(
                substring_distance(pattern, texts[row_idx][begin:end])
                for begin, end in windows
            )
            if distance <= max_edits:
                yield row_idx, pattern_idx, distance

    def _promising(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the seed hits whose part also matches, as arrays of seed end, pattern index and implied pattern start."""
        text_bytes = _low_bytes(text)
        hits = self._pieces.iter(text)
        posting_counts = np.diff(self._first_use)
        batch_size = max(
            1, min(_HIT_BATCH_SIZE, 64 * _HIT_BATCH_SIZE // posting_counts.max())
        )
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, batch_size)), np.int64
            )
        ):
            hit_ends = hit_batch[::2]
            seed_indices = hit_batch[1::2]
            hit_indices, posting_offsets = members(posting_counts[seed_indices])
            posting_indices = (
                self._first_use[seed_indices[hit_indices]] + posting_offsets
            )
            hit_ends = hit_ends[hit_indices]
            part_indices, part_starts = (
                self._use_part[posting_indices],
                hit_ends - self._use_end[posting_indices],
            )
            part_lengths = self._part_length[part_indices]
            max_edits = self._part_budget[part_indices]
            offsets = range(-max_edits.max(), part_lengths.max() + max_edits.max())
            match_masks = (
                self._part_masks[
                    part_indices, text_bytes.take(part_starts + offset, mode="clip")
                ]
                for offset in offsets
            )
            is_match = (
                _myers_distance(match_masks, part_lengths.astype(np.uint64), np.minimum)
                <= max_edits
            )
            yield hit_ends[is_match], self._part_item[
                part_indices[is_match]
            ], part_starts[is_match] - self._part_start[part_indices[is_match]]


def _low_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4].copy()


def _merge_search_windows(
    starts: list[int], chars_before: int, chars_after: int
) -> list[list[int]]:
    """Build a window around each start position and merge overlapping windows. ``starts`` must be ascending."""
    windows = []
    for start in starts:
        if windows and start - chars_before <= windows[-1][1]:
            windows[-1][1] = start + chars_after
        else:
            windows.append([max(start - chars_before, 0), start + chars_after])
    return windows
