from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checking_passthrough,
    generate_text,
    table,
)
from tests.support.rows import to_multiset
from wardhouse.llm.decontamination import drop_contaminated, find_contamination
from wardhouse.llm.edit_matching import EditMatcher, substring_distance

# "š" shares its low byte with "a".
ALPHABET = "ab š"
QUESTION = generate_text("question", 60)[:199] + "?"
RIDDLE = generate_text("riddle", 20)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, RIDDLE),
    (None, RIDDLE),
    (3, None),
    (4, ""),
    (5, " "),
]


def reference_substring_distance(item: str, text: str) -> int:
    """Compute the minimum edit distance from ``item`` to any substring of ``text`` by dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def items(spark, rows=BENCHMARK_ITEMS):
    return table(spark, "item_id bigint, text string", rows)


@settings(deadline=None, database=None)
@given(st.text(ALPHABET, min_size=1, max_size=150), st.text(ALPHABET, max_size=200))
def test_bit_parallel_distance_matches_reference(item, text):
    assert substring_distance(item, text) == reference_substring_distance(item, text)


@pytest.mark.parametrize("percent", [0, 2, 10, 30, 60])
def test_candidate_filters_have_no_false_negatives(percent):
    rng = Random(percent)

    def generate_string(size: int) -> str:
        return "".join(rng.choices(ALPHABET, k=size))

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, len(text) * percent // 60 + 1)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + generate_string(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    patterns = [generate_string(size) for size in (1, 7, 20, 33, 64, 65, 140)] + [
        "ab" * 20
    ]
    texts = [
        "",
        *(
            generate_string(pad) + apply_random_edits(item) + generate_string(pad)
            for item in patterns
            for pad in (0, 0, 0, 3, 20)
        ),
    ]
    distances = [
        (t, i, reference_substring_distance(item, text))
        for t, text in enumerate(texts)
        for i, item in enumerate(patterns)
    ]
    expected = [
        (t, i, distance)
        for t, i, distance in distances
        if 100 * distance <= percent * len(patterns[i])
    ]
    assert sorted(EditMatcher(patterns, percent).search(texts)) == expected


@pytest.mark.parametrize("block_chars", [500_000, 200])
def test_finds_contamination_within_edit_distance_threshold(spark, block_chars):
    def corrupt_question(num_edits: int) -> str:
        return "".join(
            "#" if i % 9 == 4 and i < 9 * num_edits else char
            for i, char in enumerate(QUESTION)
        )

    expected_leaks = {
        (1, f"{generate_text(1, 30_000)} {QUESTION}"): ((1, 0),),
        (2, QUESTION.upper().replace(" ", "\n  ")): ((1, 0),),
        (3, f"{generate_text(3, 30)} {corrupt_question(20)} {generate_text(4, 30)}"): (
            (1, 20),
        ),
        (4, corrupt_question(21)): (),
        (5, QUESTION[:100]): (),
        (6, QUESTION[100:]): (),
        (None, f"{RIDDLE} {corrupt_question(3)} {corrupt_question(1)}"): (
            (None, 0),
            (1, 1),
            (2, 0),
        ),
    }
    rows = [*expected_leaks, *expected_leaks, *EDGE_CASE_ROWS]
    flagged_df = find_contamination(
        create_documents_df(spark, rows), items(spark), block_chars=block_chars
    )
    actual = [
        (doc_id, tuple(map(tuple, leaks)))
        for doc_id, leaks in collect_checking_passthrough(flagged_df, "doc_id", "leaks")
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], expected_leaks.get(row, ())) for row in rows
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = create_documents_df(spark, [*EDGE_CASE_ROWS, (904, RIDDLE)])
    clean_df = drop_contaminated(docs, items(spark))
    assert clean_df.columns == docs.columns and to_multiset(
        collect_checking_passthrough(clean_df, "doc_id", "text")
    ) == to_multiset(EDGE_CASE_ROWS)


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        collect_checking_passthrough(
            find_contamination(create_documents_df(spark, []), items(spark)), "leaks"
        )
        == []
    )
    assert collect_checking_passthrough(
        find_contamination(
            create_documents_df(spark, [(1, QUESTION)]), items(spark, [])
        ),
        "leaks",
    ) == [([],)]
