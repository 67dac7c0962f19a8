"""Token counting with a cache keyed by content digest, to avoid re-encoding the same text within or across runs."""

from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, struct, trim, xxhash64

from wardhouse.llm.arrays import to_byte_buffer
from wardhouse.llm.frames import (
    Batches,
    skew_safe_left_join,
    digest,
    map_batches,
    empty_if_null,
    materialize_and_clean_shuffle,
)
from wardhouse.llm.tokenization import ID_TYPE, Encoder, Vocabulary
from wardhouse.operators.joins import lookup_join
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import create_scratch_folder

_CACHE_SCHEMA = "content binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_path: str,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding BOS, EOS and padding tokens.

    Null and empty texts have zero tokens. Duplicate texts and rows all get their count from the same cache entry.

    Args:
        docs: the documents. Ids are only used to pick one copy of each text to encode, and may be null or duplicated.
        vocabulary: the tokenizer. Counts cached with a different tokenizer file or library version are never reused.
        cache_path: a shared folder, which need not exist. Cache misses are encoded and appended before this function
            returns. Each run writes its own subfolder and each entry depends only on its key, so runs can safely be
            concurrent, interrupted or retried.
    """
    cache_folder = Folder(docs.sparkSession, cache_path).child(
        f"tokenizer={vocabulary.version}"
    )
    raw_digest = digest(empty_if_null(text_column)).alias("spelling")
    id_hash = xxhash64(id_column).alias("row")
    with create_scratch_folder(docs.sparkSession, "misses") as scratch:
        # Normalising costs several times as much as hashing, so later scans join on the digest of the raw text.
        normalised_digest = digest(
            _normalise_text(empty_if_null(text_column), vocabulary)
        ).alias("content")
        keys = materialize_and_clean_shuffle(
            docs.select(normalised_digest, raw_digest, id_hash), scratch
        )
        distinct_keys = keys.groupBy("content").agg(
            F.min(struct("spelling", "row")).alias("first")
        )
        cache_misses = materialize_and_clean_shuffle(
            distinct_keys.join(_stored(cache_folder), "content", "left_anti").select(
                "content", "first.*"
            ),
            scratch,
        )
        if not cache_misses.isEmpty():
            # Including the id hash in the join key spreads duplicate texts across tasks and matches only one copy.
            texts = docs.select(
                raw_digest, id_hash, empty_if_null(text_column).alias("text")
            ).join(cache_misses, ["spelling", "row"])
            count_fn = partial(
                _count_batch_tokens, vocabulary.worker_encoder(docs.sparkSession)
            )
            map_batches(texts, count_fn, _CACHE_SCHEMA).write.parquet(
                cache_folder.child(f"run-{uuid4().hex}").path
            )
        token_counts = lookup_join(
            keys.select("spelling", "content").distinct(),
            _stored(cache_folder).distinct(),
            "content",
        )
        return skew_safe_left_join(
            docs,
            raw_digest,
            materialize_and_clean_shuffle(token_counts.drop("content")),
        )


def _normalise_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Normalise whitespace if the tokenizer ignores it. Case is preserved because special tokens are case-sensitive."""
    return (
        trim(regexp_replace(text, r"[\t-\r ]+", " "))
        if vocabulary.ignores_spacing
        else text
    )


def _stored(folder: Folder) -> DataFrame:
    paths = [folder.path] if folder.names() else []
    return folder.spark.read.schema(_CACHE_SCHEMA).parquet(
        *paths, recursiveFileLookup=True
    )


def _count_batch_tokens(encode: Encoder, batches: Batches) -> Batches:
    for batch in batches:
        # Rows with the same text and id all match the join and arrive consecutively, so deduplicate each batch.
        _, first_indices = np.unique(
            batch["content"].dictionary_encode().indices.to_numpy(), return_index=True
        )
        deduplicated = batch.take(first_indices)
        _, offsets = to_byte_buffer(encode(deduplicated["text"]))
        yield pa.record_batch(
            {
                "content": deduplicated["content"],
                "n_tokens": np.diff(offsets) // ID_TYPE.itemsize,
            }
        )
