from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checking_passthrough,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support.rows import to_multiset, collect_tuples
from wardhouse.llm.frames import materialize_and_clean_shuffle
from wardhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from wardhouse.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from wardhouse.llm.tokenization import ID_TYPE, Vocabulary

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_sequences(patterns) -> int:
    return sum(pattern.count for pattern in patterns)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**12)),
    st.integers(1, 20),
)
def test_plan_assigns_each_piece_exactly_once(histogram, num_groups):
    assigned_counts = Counter()
    for free_space, lengths, count in plan_sequences(histogram, 60, num_groups, 0.1):
        assert 0 <= free_space == 60 - sum(lengths) < 60 and count > 0
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(free_spaces, length)
        insort(
            free_spaces,
            (
                free_spaces.pop(best_fit_index)
                if best_fit_index < len(free_spaces)
                else 30
            )
            - length,
        )
    assert [
        free_space
        for free_space, _, count in pack_best_fit_decreasing([], Counter(lengths), 30)
        for _ in range(count)
    ] == free_spaces


def test_plan_is_near_optimal_on_best_fit_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert count_sequences(pack_best_fit_decreasing([], histogram, 100)) == 11_000
    assert count_sequences(plan_sequences(histogram, 100, 5, 0.2)) <= 9001


def test_padding_overhead_is_under_half_a_percent_on_large_corpus():
    histogram = {length: 10**9 // (length + 200) for length in range(1, 2049)}
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        count_sequences(plan_sequences(histogram, 2048, 256, 0.25))
        < 1.005 * total_tokens / 2048
    )


def test_document_tokens_round_trip_through_packed_sequences(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    rows = [
        *((n, generate_text(n, n)) for n in range(60)),
        (60, " a" * 63),
        (61, " a" * 64),
        (62, " a" * 127),
        *EDGE_CASE_ROWS,
    ]
    packed_df = materialize_and_clean_shuffle(
        pack_pieces(
            materialize_and_clean_shuffle(
                tokenize_and_split(
                    create_documents_df(spark, rows), vocabulary, 64, end_id=0
                )
            ),
            64,
        )
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )

    expected = []
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        stops = range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)
        expected += [
            (doc_id, n, max(stop - 64, 0), *token_ids[max(stop - 64, 0) : stop])
            for n, stop in enumerate(stops)
        ]
    assignments = collect_tuples(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert to_multiset(
        (*piece, *sequences[sequence_id][offset : offset + length])
        for *piece, sequence_id, offset, length in assignments
    ) == to_multiset(expected)


def test_assignments_are_contiguous_and_independent_of_partitioning(spark):
    rows = [
        (n, 0, 100 if n % 3 == 0 else Random(n).randint(1, 99)) for n in range(900)
    ] + [(None, None, 7)] * 30
    pieces_df = add_conflicting_columns(table(spark, PIECES_SCHEMA, rows))
    columns = ("sequence_id", "offset", "length", "doc_id")
    assignments = collect_checking_passthrough(pack_pieces(pieces_df, 100), *columns)
    assert to_multiset(assignments) == to_multiset(
        pack_pieces(pieces_df.repartition(5), 100), *columns
    )
    assert to_multiset(
        (doc_id, length) for *_, length, doc_id in assignments
    ) == to_multiset((row[0], row[2]) for row in rows)
    spans_by_sequence = defaultdict(list)
    for sequence_id, offset, length, _ in assignments:
        spans_by_sequence[sequence_id].append((offset, length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 100


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length between 1 and 100"):
        pack_pieces(table(spark, PIECES_SCHEMA, [(1, 0, length)]), 100)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, []),
        Vocabulary.load("byte_bpe_50k.json"),
        64,
        end_id=0,
    )
    assert collect_tuples(assemble_sequences(pack_pieces(pieces_df, 64))) == []
