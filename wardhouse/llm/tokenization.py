"""Tokenize text into token IDs using a pretrained vocabulary.

All IDs come from the underlying tokenizer library. Most tokenizers never merge tokens across word boundaries, and
words repeat heavily in a corpus, so for those tokenizers each worker encodes a distinct word once and caches its IDs.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import sha256
from importlib import metadata
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardhouse.llm.arrays import from_byte_buffer, to_byte_buffer

Encoder = Callable[[pa.Array], pa.Array]
"""Maps each non-null text to its token IDs, packed into one binary value of ``ID_TYPE`` integers."""

ID_TYPE = np.dtype("<u4")
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
REMEMBERED_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 2048

# The two published preprocessing pipelines for which word-by-word encoding is known to produce identical IDs.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPLIT_WORDS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_STEPS = (
    [_BYTE_LEVEL],
    [
        {"type": "NFC"},
        _COLLAPSE_SPACES,
        {"type": "Lowercase"},
        _SPLIT_WORDS,
        {**_BYTE_LEVEL, "use_regex": False},
    ],
)

_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"#$%&*'))


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. They are shipped to the executors, so only the driver needs the file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, tokenizer_dir: str | None = None) -> Self:
        """Load a ``.json`` or ``.model`` file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in LIBRARIES:
            raise ValueError(
                f"{name} is none of these kinds of tokenizer file: {', '.join(LIBRARIES)}"
            )
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of everything that determines the token IDs: the file contents and the library version."""
        return sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @property
    def ignores_spacing(self) -> bool:
        """Whether any run of whitespace is known to produce the same IDs as a single space."""
        return self.is_wordwise and _COLLAPSE_SPACES in _get_preprocessing_steps(
            json.loads(self.content)
        )

    @property
    def is_wordwise(self) -> bool:
        """Whether encoding word by word is known to produce the same IDs as encoding the full text."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        return _get_preprocessing_steps(config) in _WORDWISE_STEPS and all(
            map(_is_within_single_word, config["added_tokens"])
        )

    def worker_encoder(self, spark: SparkSession) -> Encoder:
        """Return an encoder for use in tasks. Each Python worker builds it once and reuses its cache across tasks."""
        # Each worker deserializes a broadcast variable once and keeps its copy, so the encoder is cached there.
        vocab_broadcast = spark.sparkContext.broadcast(
            {"file": (self.library, self.content)}
        )

        def encode(texts: pa.Array) -> pa.Array:
            if "encoder" not in (worker_state := vocab_broadcast.value):
                worker_state["encoder"] = Vocabulary(*worker_state["file"]).encoder()
            return worker_state["encoder"](texts)

        return encode

    def encoder(self) -> Encoder:
        """Build an encoder for the current process. It adds no BOS, EOS or padding tokens and does not truncate."""
        encode_batch = self._library_encoder()

        def encode_texts(texts: pa.Array) -> pa.Array:
            strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
            batches = (
                strings[i : i + _ENCODE_BATCH_SIZE].tolist()
                for i in range(0, len(strings), _ENCODE_BATCH_SIZE)
            )
            list_type = pa.large_list(pa.uint32())
            ids = pa.chunked_array(
                [pa.array(encode_batch(batch), list_type) for batch in batches],
                list_type,
            ).combine_chunks()
            id_bytes = ids.values.to_numpy().astype(ID_TYPE).view(np.uint8)
            return from_byte_buffer(id_bytes, ids.offsets.to_numpy() * ID_TYPE.itemsize)

        return _CachingWordEncoder(encode_texts) if self.is_wordwise else encode_texts

    def _library_encoder(self) -> Callable[[list[str]], list[list[int]]]:
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


class _CachingWordEncoder:
    """Word-by-word encoder that caches the first ``REMEMBERED_BYTES`` of words seen, which covers the frequent ones."""

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        text_bytes, text_offsets = to_byte_buffer(texts)
        is_boundary = _find_word_boundaries(text_bytes)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(text_bytes, boundaries).dictionary_encode()
        id_bytes, word_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return from_byte_buffer(
            id_bytes, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the batch, which is smaller than the cache.
        batch_indices = pc.index_in(self._words, value_set=words)
        cached_ids = self._ids.filter(batch_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[batch_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        is_cache_miss = take_indices < 0
        new_words = words.filter(is_cache_miss)
        new_ids = self._encode(new_words)
        take_indices[is_cache_miss] = len(cached_ids) + np.arange(len(new_words))
        if self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)


def _find_word_boundaries(text_bytes: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 byte offsets that no token can span: before a whitespace run or punctuation after a letter."""
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    prev_bytes = text_bytes[:-1]
    next_bytes = text_bytes[1:]
    is_boundary[1:-1] = (prev_bytes > ord(" ")) & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    # The run may have started with non-ASCII whitespace, which always has the lead byte C2, E1, E2 or E3.
    is_boundary[2:] &= prev_bytes != 0xC2
    is_boundary[3:] &= (text_bytes[:-2] < 0xE1) | (text_bytes[:-2] > 0xE3)
    prev_lower = prev_bytes | 0x20
    is_boundary[1:-1] |= (
        (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
        & _IS_TRAILING_PUNCTUATION.take(next_bytes)
    )
    return is_boundary


def _get_preprocessing_steps(config: dict) -> list[dict]:
    stages = [
        (config["normalizer"], "normalizers"),
        (config["pre_tokenizer"], "pretokenizers"),
    ]
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]


def _is_within_single_word(token: dict) -> bool:
    is_context_dependent = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        is_context_dependent
        or _find_word_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
    )
