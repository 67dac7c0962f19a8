from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checking_passthrough,
    generate_text,
    replace_random_words,
)
from tests.support.rows import to_multiset
from wardhouse.llm import suffixes
from wardhouse.llm.arrays import to_byte_buffer
from wardhouse.llm.repeats import find_repeats, remove_repeats

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.tuples(st.text("ab\0é", min_size=1, max_size=5), st.integers(1, 30)), max_size=8
).map(lambda parts: "".join(part * times for part, times in parts).encode())


def reference_spans(texts: list[str | None], length: int) -> list[tuple]:
    """Compute repeated byte spans by brute force, counting every substring of the given length."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + length]
        for text in encoded
        for pos in range(len(text) - length + 1)
    )
    result = []
    for text in encoded:
        covered = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                covered[pos : pos + length] = True
        boundaries = np.flatnonzero(
            np.diff(covered, prepend=False, append=False)
        ).tolist()
        result.append(tuple(zip(boundaries[::2], boundaries[1::2])))
    return result


def assert_spans_match_reference(spark, rows, length, **options):
    actual = collect_checking_passthrough(
        find_repeats(create_documents_df(spark, rows), length, **options),
        "doc_id",
        "repeats",
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_spans([text for _, text in rows], length),
    )
    assert to_multiset(
        (doc_id, tuple(map(tuple, spans))) for doc_id, spans in actual
    ) == to_multiset(expected)


@pytest.mark.parametrize("chunk", [7, 1 << 15])
def test_refinement_sorts_suffixes_and_finds_repeated_substrings(monkeypatch, chunk):
    monkeypatch.setattr(suffixes, "_CHUNK", chunk)

    @settings(deadline=None, database=None)
    @given(REPETITIVE_TEXT_STRATEGY.filter(len), st.integers(1, 50))
    def check(text, length):
        padded = text + b"\xff" * (length + 8)
        order, _ = suffixes.sort_suffixes(
            np.frombuffer(padded, np.uint8), len(text), length
        )
        substrings = [padded[pos : pos + length] for pos in range(len(text))]
        assert sorted(order) == list(range(len(text))) and [
            substrings[pos] for pos in order
        ] == sorted(substrings)
        counts = Counter(substrings)
        repeated = suffixes.find_repeated_starts(
            np.frombuffer(text, np.uint8), np.ones(len(text), np.uint8), length
        )
        assert repeated.tolist() == [counts[substring] > 1 for substring in substrings]

    check()


@pytest.mark.parametrize("chunk", [7, 1 << 15])
def test_equal_substrings_share_a_bucket_that_is_not_pruned(monkeypatch, chunk):
    monkeypatch.setattr(suffixes, "_CHUNK", chunk)
    monkeypatch.setattr(suffixes, "LONGEST_RUN", 40)

    @settings(deadline=None, database=None)
    @given(st.lists(REPETITIVE_TEXT_STRATEGY, max_size=4), st.integers(1, 30))
    def check(texts, length):
        runs = pa.table(
            suffixes.bucket_runs(*to_byte_buffer(pa.array(texts, pa.binary())), length)
        ).to_pylist()
        starts = [
            (run["row"], pos)
            for run in runs
            for pos in range(run["start"], run["stop"])
        ]
        assert starts == [
            (row, pos)
            for row, text in enumerate(texts)
            for pos in range(len(text) - length + 1)
        ]
        runs_by_substring = defaultdict(list)
        bucket_sizes = Counter(run["bucket"] for run in runs)
        for run in runs:
            for pos in range(run["start"], run["stop"]):
                runs_by_substring[texts[run["row"]][pos : pos + length]].append(run)
        for first, *others in runs_by_substring.values():
            assert all(other["bucket"] == first["bucket"] for other in others)
            assert not others or bucket_sizes[first["bucket"]] > 1 or first["recurs"]

    check()


@pytest.mark.parametrize("limit", [8192, 3], ids=["in tasks", "by grouping"])
def test_spans_match_brute_force_reference(spark, limit):
    passage = "".join(Random(1).choices("abcdefgh ", k=201))
    original = generate_text("original", 1500)
    texts = [
        *(f"{n}{passage[:199]}{n}" for n in range(2)),
        *(f"{n}{passage[::-1][:200]}{n}" for n in range(2)),
        passage[:120],
        passage[120:],
        f"{generate_text('twice', 50)} between {generate_text('twice', 50)}",
        *("z" * 200, "y" * 201, "éa" * 5000, "xyz" * 68),
        *(replace_random_words(original, n, 12) for n in range(6)),
        *(
            f"{generate_text(n, 20)} {generate_text('boilerplate', 60)} {generate_text(-n, n % 30)}"
            for n in range(1, 200)
        ),
        *[generate_text("copied", 70)] * 100,
    ]
    assert_spans_match_reference(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], 200, bucket_runs_limit=limit
    )


def test_finds_short_repeats_in_highly_repetitive_text(spark):
    rng = Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert_spans_match_reference(
        spark, list(enumerate(texts)), 13, bucket_runs_limit=20
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    # "é" and "è" share their first UTF-8 byte, so the repeat ends inside a character.
    passage = "".join(
        letter for letter, _ in groupby(Random(2).choices("abcdefgh", k=300))
    )
    docs_df = create_documents_df(
        spark, [(1, f"1{passage}é1"), (2, f"2{passage}è2"), *EDGE_CASE_ROWS]
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    unchanged_rows = [row for row in EDGE_CASE_ROWS if row[0] != 903]
    assert to_multiset(
        collect_checking_passthrough(cleaned_df, "doc_id", "text")
    ) == to_multiset([(1, "11"), (2, "22"), *unchanged_rows])


def test_empty_table_has_no_repeats(spark):
    assert_spans_match_reference(spark, [], 200)


@pytest.mark.parametrize("limit", [8192, 1], ids=["in tasks", "by grouping"])
def test_distinguishes_texts_with_colliding_hashes(spark, limit):
    # These prefixes were crafted to collide under Spark's xxhash64 for any shared suffix.
    base_prefix = "made up words with the same hash as some other words, for a test"
    colliding_prefix = (
        "yxpkruh words with the same hashIuAKF79e other words, for a test"
    )
    endings = ["".join(Random(n).choices("abcdefgh ", k=150)) for n in range(12)]
    texts = [
        prefix + ending
        for ending in endings
        for prefix in (base_prefix, colliding_prefix)
    ]
    assert len(
        to_multiset(
            create_documents_df(spark, enumerate(texts))
            .selectExpr("xxhash64(text)")
            .distinct()
        )
    ) == len(endings)
    excerpts = [text[n % 7 : 200 + n % 15] for n, text in enumerate(texts[:12])]
    assert_spans_match_reference(
        spark, list(enumerate(texts + excerpts)), 200, bucket_runs_limit=limit
    )
