from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checking_passthrough,
    generate_text,
    replace_random_words,
)
from tests.support.rows import to_multiset, collect_tuples
from wardhouse.llm import set_join
from wardhouse.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def generate_near_duplicate_texts() -> list[str]:
    """Generate borderline duplicates, transitive chains with dissimilar ends, and texts sharing only boilerplate."""
    original = generate_text("original", 200)
    chain = [generate_text("chain", 120)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 2))
    return [
        *(replace_random_words(original, n, n % 8) for n in range(40)),
        *chain,
        *(
            f"{generate_text('boilerplate', 50)} {generate_text(n, n)}"
            for n in range(1, 25)
        ),
        *(
            make_numbered_words(0, 104),
            make_numbered_words(0, 84),
            make_numbered_words(200, 304),
            make_numbered_words(200, 283),
        ),
        *(
            "One two",
            "one\n TWO",
            "two one",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
            "a a a a",
            "a\u00a0a a a a",
        ),
    ]


ROWS = [
    *zip(Random(1).sample(range(500), 500), generate_near_duplicate_texts()),
    *EDGE_CASE_ROWS,
    (None, "ONE TWO"),
    (904, make_numbered_words(0, 100)),
]


def reference_shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def min_non_null_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def reference_groups(
    rows: list[tuple], n: int = 5, percent: int = 80
) -> list[set[int]]:
    """Return the row indices in each row's connected component, computed by comparing all pairs."""
    shingle_sets, groups = [reference_shingles(text, n) for _, text in rows], [
        {i} for i in range(len(rows))
    ]
    for left, right in combinations(range(len(rows)), 2):
        if right not in groups[left] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], percent
        ):
            merged = groups[left] | groups[right]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    return groups


def assert_groups_match_reference(spark, rows, n=5, percent=80):
    expected = [
        (
            doc_id,
            len(reference_shingles(text, n)),
            min_non_null_id(rows[i][0] for i in group),
        )
        for (doc_id, text), group in zip(rows, reference_groups(rows, n, percent))
    ]
    assert to_multiset(
        group_near_duplicates(create_documents_df(spark, rows), n, percent)
    ) == to_multiset(expected)


def test_groups_match_all_pairs_reference(spark):
    assert_groups_match_reference(spark, ROWS)


def test_groups_dense_sets_when_most_hub_comparisons_fail(spark):
    rng = Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(3, 9)))
        for _ in range(250)
    ]
    assert_groups_match_reference(spark, list(enumerate(texts)), n=1, percent=55)


def test_empty_input_returns_no_groups(spark):
    assert_groups_match_reference(spark, [])


def test_groups_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_linked = set_join._linked

    def spy_linked(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_linked(candidates, *args)

    monkeypatch.setattr(set_join, "_linked", spy_linked)
    base_text = generate_text("family", 300)
    groups_df = group_near_duplicates(
        create_documents_df(
            spark,
            [(n, replace_random_words(base_text, n, 1 + n % 3)) for n in range(1500)],
        )
    )
    assert collect_tuples(groups_df.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(candidate_counts) < 3 * 1500


def test_similarity_join_returns_all_matching_pairs_of_distinct_texts(spark):
    pairs_df, membership_df = find_similar_pairs(create_documents_df(spark, ROWS))
    shingle_sets = {
        text: shingles for _, text in ROWS if (shingles := reference_shingles(text, 5))
    }
    canonical_ids = {
        text: min_non_null_id(doc_id for doc_id, doc_text in ROWS if doc_text == text)
        for text in shingle_sets
    }
    assert to_multiset(membership_df) == to_multiset(
        (doc_id, canonical_ids.get(text, doc_id)) for doc_id, text in ROWS
    )
    expected = [
        (
            frozenset([canonical_ids[left], canonical_ids[right]]),
            len(shingle_sets[left] & shingle_sets[right]),
            len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], 80)
    ]
    assert to_multiset(
        (frozenset([left, right]), *sizes)
        for left, right, *sizes in collect_tuples(pairs_df)
    ) == to_multiset(expected)


def test_deduplication_keeps_lowest_id_per_group(spark):
    docs = create_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    groups = set(map(frozenset, reference_groups(ROWS)))
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(
        collect_checking_passthrough(deduplicated_df, "doc_id")
    ) == to_multiset((min_non_null_id(ROWS[i][0] for i in group),) for group in groups)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent from 1 to 100"):
        group_near_duplicates(create_documents_df(spark, []), percent=0)
