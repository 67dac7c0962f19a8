from random import Random

import pytest

from tests.llm.corpus import table, add_conflicting_columns
from tests.support.rows import to_multiset, collect_tuples
from wardhouse.llm.search import quantise_vectors, top_k


def create_sparse_vectors_df(spark, rows, weight_type="bigint"):
    return add_conflicting_columns(
        table(spark, f"id bigint, terms array<int>, weights array<{weight_type}>", rows)
    )


def reference_top_k(queries, rows, k):
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights))
        scores = [
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                row_id,
            )
            for row_id, *vector in rows
            if row_id != query_id
        ]
        yield from (
            (query_id, rank, row_id, -score)
            for rank, (score, row_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("k", "task_postings"), [(5, 1_000_000), (3, 60), (500, 1_000_000)]
)
def test_top_k_matches_brute_force_reference(spark, k, task_postings):
    rng, rows = Random(1), []
    for row_id in range(-10, 150):
        terms = rng.sample(range(12), rng.randrange(6))
        rows.append((row_id, terms, [rng.randint(-2, 2) for _ in terms]))
    rows += [rows[20], rows[21], (500, list(range(300)), [-1] * 300)]
    invalid_rows = [
        (None, [1], [9]),
        (600, None, None),
        (601, [None], [9]),
        (602, [1], [None]),
        (603, [1, 2], [9]),
    ]
    queries = rows[:40]
    queries_df = create_sparse_vectors_df(spark, [*queries, queries[0], *invalid_rows])
    result_df = top_k(
        queries_df,
        create_sparse_vectors_df(spark, rows + invalid_rows),
        k,
        task_postings,
    )
    assert to_multiset(result_df) == to_multiset(reference_top_k(queries, rows, k))


def test_fractional_weights_give_fractional_scores(spark):
    df = create_sparse_vectors_df(
        spark, [(1, [7], [0.5]), (2, [7, 8], [0.25, 3.0])], "double"
    )
    assert to_multiset(top_k(df, df, 1)) == to_multiset(
        [(1, 1, 2, 0.125), (2, 1, 1, 0.125)]
    )


def test_sums_weights_of_duplicate_terms(spark):
    df = create_sparse_vectors_df(
        spark, [(1, [7, 7], [1, 2]), (2, [7, 8, 7], [4, 9, 6]), (3, [7], [5])]
    )
    assert to_multiset(top_k(df, df, 1)) == to_multiset(
        [(1, 1, 2, 30), (2, 1, 3, 50), (3, 1, 2, 50)]
    )


def test_rows_without_terms_tie_at_zero(spark):
    df = create_sparse_vectors_df(spark, [(1, [], []), (2, [], []), (3, [], [])])
    assert to_multiset(top_k(df, df, 1)) == to_multiset(
        [(1, 1, 2, 0), (2, 1, 1, 0), (3, 1, 1, 0)]
    )


def test_quantisation_drops_vectors_with_null_or_non_finite_values(spark):
    vectors = [[0.5, -0.001], [], None, [None, 1.0], [float("nan")], [float("-inf")]]
    quantised_df = quantise_vectors(
        table(spark, "id bigint, terms array<float>", enumerate(vectors)),
        "id",
        "terms",
        256,
    )
    assert collect_tuples(quantised_df) == [(0, [0, 1], [128, -1]), (1, [], [])]


def test_top_k_is_empty_without_queries_or_candidates(spark):
    single_df = create_sparse_vectors_df(spark, [(1, [1], [1])])
    empty_df = create_sparse_vectors_df(spark, [])
    assert (
        collect_tuples(top_k(single_df, empty_df, 5))
        == collect_tuples(top_k(empty_df, single_df, 5))
        == collect_tuples(top_k(single_df, single_df, 5))
        == []
    )
