"""Validate the built-in jobs on a sample corpus against reference SQL and values computed without Spark."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from tests.llm.test_repeats import reference_spans
from tests.llm.test_tokens import library
from tests.support.rows import to_multiset, collect_tuples
from wardhouse.llm import definitions, jobs


@pytest.fixture(scope="module")
def corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def query(corpus):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def texts(query) -> dict[int, str]:
    return dict(query("SELECT doc_id, coalesce(text, '') FROM documents"))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.nearest_vectors, definitions.NEAREST_VECTORS_SQL),
        (jobs.url_verdicts, definitions.URL_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, corpus, query, job, sql):
    assert to_multiset(job(spark, corpus)) == to_multiset(query(sql))


def test_benchmark_leaks_match_substring_join(spark, corpus, query):
    leaks_df = (
        jobs.benchmark_leaks(spark, corpus)
        .filter("contaminated")
        .select("doc_id", explode("item_ids"))
    )
    expected = query(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert expected and to_multiset(leaks_df) == to_multiset(expected)


def test_token_counts_match_reference_tokenizer(spark, corpus, texts):
    encode = library(jobs.COUNTING_VOCABULARY)
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    assert to_multiset(jobs.token_counts(spark, corpus)) == to_multiset(
        (*row, row[2] > 2048) for row in expected_counts
    )


def test_quality_model_has_high_per_class_recall_on_held_out_fold(
    spark, corpus, query, texts
):
    scored_rows = jobs.quality_scores(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in scored_rows} == {
        doc_id: crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    labels = dict(query("SELECT doc_id, quality FROM labels"))
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_training_ignores_held_out_labels_language_and_source(spark, corpus):
    docs, labels = (
        jobs.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    baseline_model = jobs.train_quality_model(docs, labels)
    perturbed_model = jobs.train_quality_model(
        docs.drop("lang", "source"), flipped_labels
    )
    assert np.array_equal(
        baseline_model.machine.weights, perturbed_model.machine.weights
    )


def test_shards_are_balanced_by_byte_size(spark, corpus, texts):
    rows = jobs.document_shards(spark, corpus).collect()
    shard_sizes = Counter()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 16, crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) < 1.05 * min(shard_sizes.values())


def test_repeated_passages_match_brute_force_reference(spark, corpus, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), reference_spans(list(texts.values()), 200)
    ):
        original = text.encode()
        deduplicated = bytearray(original)
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(deduplicated),
                len(spans),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert to_multiset(jobs.repeated_passages(spark, corpus)) == to_multiset(expected)


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, corpus, texts
):
    encode = library(jobs.PACKING_VOCABULARY)
    token_ids = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, corpus).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        == row.ids_crc32
        for row in pieces
    )
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) < 1.005 * total_tokens / 2048 + 1


def test_page_texts_match_article_elements(spark, corpus, query):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in query("SELECT page_id, html FROM pages")
    }
    actual = collect_tuples(
        jobs.page_texts(spark, corpus), "page_id", "text", "n_chars"
    )
    assert to_multiset(actual) == to_multiset(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )
