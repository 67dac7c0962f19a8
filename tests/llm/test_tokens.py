import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checking_passthrough,
    generate_text,
)
from tests.support.rows import to_multiset
from wardhouse.llm import tokenization
from wardhouse.llm.token_cache import count_tokens
from wardhouse.llm.tokenization import ID_TYPE, Vocabulary

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000aZ9.,!')#éΣİ\u0301日😀",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def library(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in encoder(pa.array(texts, pa.string())).to_pylist()
    ]


def count_cache_entries(cache_dir: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in cache_dir.rglob("*.parquet"))


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_token_ids_match_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name)
    encoder = vocabulary.encoder()
    reference_encoder = library(name)
    assert vocabulary.is_wordwise == (name != PIECES)

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            max_size=8,
        )
    )
    def check(texts):
        assert encode_texts(encoder, texts) == [
            reference_encoder(text) for text in texts
        ]

    check()


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 100)
    encoder = Vocabulary.load(BYTES).encoder()
    reference_encoder = library(BYTES)
    for seed in range(3):
        assert encode_texts(encoder, [generate_text(seed, 200)]) == [
            reference_encoder(generate_text(seed, 200))
        ]


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="kinds of tokenizer file"):
        Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_counts_tokens_for_every_row(spark, tmp_path, name):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a  b\n"),
        (2, "a b"),
        (3, "<|ENDOFTEXT|>"),
        (4, "<|endoftext|>"),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), Vocabulary.load(name), str(tmp_path)
    )
    reference_encoder = library(name)
    expected = [(doc_id, len(reference_encoder(text or ""))) for doc_id, text in rows]
    assert to_multiset(
        collect_checking_passthrough(counts_df, "doc_id", "n_tokens")
    ) == to_multiset(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    rows_with_duplicates = [(n, "one two") for n in range(50)] + [
        (7, "one two"),
        (50, " one\n\ttwo "),
        (51, "three"),
    ]
    count_tokens(
        create_documents_df(spark, rows_with_duplicates),
        Vocabulary.load(WORDS),
        str(tmp_path),
    )
    assert count_cache_entries(tmp_path) == 2
    second_run_df = count_tokens(
        create_documents_df(spark, [(1, "three"), (2, "four five")]),
        Vocabulary.load(WORDS),
        str(tmp_path),
    )
    assert count_cache_entries(tmp_path) == 3
    assert to_multiset(second_run_df, "doc_id", "n_tokens") == to_multiset(
        [(1, 1), (2, 2)]
    )
    count_tokens(
        create_documents_df(spark, rows_with_duplicates),
        Vocabulary.load(BYTES),
        str(tmp_path),
    )
    assert count_cache_entries(tmp_path) == 6


def test_empty_table_has_no_token_counts(spark, tmp_path):
    counts_df = count_tokens(
        create_documents_df(spark, []), Vocabulary.load(WORDS), str(tmp_path / "new")
    )
    assert collect_checking_passthrough(counts_df, "n_tokens") == []
