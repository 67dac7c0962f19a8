from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checking_passthrough,
    generate_text,
    table,
)
from tests.support.rows import collect_tuples
from wardhouse.llm.factorisation import FactorisationMachine, SparseFeatures
from wardhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality


def features(matrix: np.ndarray) -> SparseFeatures:
    row_indices, col_indices = np.nonzero(matrix)
    return SparseFeatures(
        len(matrix), row_indices, col_indices, matrix[row_indices, col_indices]
    )


def generate_sample_text(doc_id: int) -> str:
    """Generate prose or, for every third id, one of three kinds of synthetic low-quality text."""
    words = generate_text(doc_id, 40 + doc_id).split()
    low_quality_variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        words[:2] * 30,
    )
    return " ".join(words if doc_id % 3 else low_quality_variants[doc_id // 3 % 3])


def create_labels_df(spark, rows):
    return table(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark,
        [
            *((doc_id, generate_sample_text(doc_id)) for doc_id in range(180)),
            *EDGE_CASE_ROWS,
        ],
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    train_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)]
    edge_case_labels = [(1, 1), (2, None), (None, 0), (904, 1), (904, 0), (10**6, 0)]
    return fit_quality_model(
        docs,
        create_labels_df(spark, train_labels + edge_case_labels),
        metadata=[col("group")],
        sample_rows=100,
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorisationMachine(
        np.array([0.2]), rng.normal(size=6), rng.normal(size=(3, 6)) / 2
    )
    matrix = rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.6)
    interaction_weights = fm.factors.T @ fm.factors
    interactions = sum(
        interaction_weights[i, j] * matrix[:, i] * matrix[:, j]
        for i, j in combinations(range(6), 2)
    )
    logits = 0.2 + matrix @ fm.weights + interactions
    assert fm.probabilities(features(matrix)) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_factorisation_machine_learns_xor():
    xor_features = features(
        np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]], float)
    )
    labels = np.array([0, 1, 1, 0])
    fm = FactorisationMachine.fit([(xor_features, labels)] * 500, width=4, rank=2)
    assert fm.probabilities(xor_features) == pytest.approx(labels, abs=0.1)


def test_drops_only_low_quality_held_out_documents(docs, model):
    filtered_df = drop_low_quality(
        docs.withColumn("score", lit("mine")), model, 0.3
    ).filter("doc_id BETWEEN 120 AND 179")
    assert sorted(collect_checking_passthrough(filtered_df, "doc_id", "score")) == [
        (n, "mine") for n in range(120, 180) if n % 3
    ]


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = collect_checking_passthrough(
        score_quality(create_documents_df(spark, EDGE_CASE_ROWS), model),
        "text",
        "score",
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[None] == dict(scored_rows)[""]
    assert collect_tuples(
        score_quality(create_documents_df(spark, [(1, None)]), model), "score"
    ) == [(dict(scored_rows)[None],)]


def test_low_quality_suffix_lowers_score_of_long_text(spark, model):
    prefix = generate_text("start", 3000)
    input_df = create_documents_df(
        spark, [(1, prefix), (2, f"{prefix} {generate_sample_text(0) * 1000}")]
    )
    scores = dict(collect_tuples(score_quality(input_df, model), "doc_id", "score"))
    assert scores[2] < 0.3 and scores[2] < scores[1]


def test_empty_training_data_yields_neutral_scores(spark, docs):
    for model in (
        fit_quality_model(docs, create_labels_df(spark, [])),
        fit_quality_model(
            create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
        ),
    ):
        assert collect_tuples(
            score_quality(docs, model).select("score").distinct()
        ) == [(0.5,)]
    assert (
        collect_checking_passthrough(
            score_quality(create_documents_df(spark, []), model), "score"
        )
        == []
    )
