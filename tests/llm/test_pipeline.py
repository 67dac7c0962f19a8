from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checking_passthrough,
    generate_text,
    replace_random_words,
    table,
)
from wardhouse.llm import jobs
from wardhouse.llm.frames import materialize_and_clean_shuffle
from wardhouse.llm.tokenization import ID_TYPE, Vocabulary

ITEM = generate_text("item", 25)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60 + 3 * doc_id) for doc_id in range(60)}
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
    for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[50], 201: replace_random_words(CLEAN_DOCS[51], 1, 2)}
SHARED_PASSAGE_DOCS = {
    300: f"{generate_text(300, 90)} a{PASSAGE}a end",
    301: f"{generate_text(301, 90)} o{PASSAGE}o end",
}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 90)} {ITEM}"}
PASSAGE_REMOVED_DOCS = {
    doc_id: text.replace(PASSAGE, "") for doc_id, text in SHARED_PASSAGE_DOCS.items()
}


def write_corpus(spark, corpus_dir: Path, rows: list[tuple]) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
    ]
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": table(spark, "doc_id bigint, quality int", labels),
        "benchmark": table(
            spark, "item_id bigint, text string", [(1, ITEM), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    input_docs = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    corpus = write_corpus(spark, tmp_path, [*input_docs.items(), *EDGE_CASE_ROWS])
    expected = {
        "quality": CLEAN_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | CONTAMINATED_DOCS,
        "near_duplicates": CLEAN_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        "repeated_passages": CLEAN_DOCS | PASSAGE_REMOVED_DOCS | CONTAMINATED_DOCS,
        "decontamination": CLEAN_DOCS | PASSAGE_REMOVED_DOCS,
    }
    docs = source_df = jobs.read_table(spark, corpus, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize_and_clean_shuffle(stage(spark, docs, corpus))
        rows = collect_checking_passthrough(docs, "doc_id", "text", "n_chars")
        assert docs.dtypes == source_df.dtypes and all(
            text is None or len(text) == n_chars for _, text, n_chars in rows
        )
        assert {
            doc_id: text for doc_id, text, _ in rows if doc_id in input_docs
        } == expected[name]

    tokenizer = Tokenizer.from_buffer(Vocabulary.load(jobs.PACKING_VOCABULARY).content)
    pieces = [
        row
        for row in pack_stage(spark, docs, corpus).collect()
        if row.doc_id in input_docs
    ]
    decoded = {
        row.doc_id: tokenizer.decode(
            np.frombuffer(row.token_ids, ID_TYPE)[:-1].tolist()
        )
        for row in pieces
    }
    assert decoded == CLEAN_DOCS | PASSAGE_REMOVED_DOCS


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed_df.collect() == [] and {
        "doc_id",
        "token_ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate_passages, corpus_pipeline.pack_sequences]
)
def test_stage_output_is_unchanged_by_task_retries(spark, tmp_path, stage):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    corpus = write_corpus(
        spark, tmp_path, [*SHARED_PASSAGE_DOCS.items(), *EDGE_CASE_ROWS]
    )
    docs = jobs.read_table(spark, corpus, "documents").select(
        "doc_id", "text", "n_chars"
    )
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    expected_df, retried_df = (stage(spark, df, corpus) for df in (docs, flaky_docs))
    assert sorted(map(str, retried_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
