"""Score document quality with a factorisation machine over hashed words, structural statistics and metadata.

Pairwise terms capture feature interactions: a low ratio of distinct words is normal in a long text but indicates low
quality in a short one. The model is fitted on a bounded sample; scoring is a single scan with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat_ws,
    lit,
    xxhash64,
)

from wardhouse.llm.arrays import (
    WordBatch,
    changes,
    to_byte_buffer,
    hash_strings,
    to_list_array,
    members,
    split_words,
)
from wardhouse.llm.factorisation import FactorisationMachine, SparseFeatures
from wardhouse.llm.frames import (
    Batches,
    limit_arrow_batch_size,
    map_batches,
    empty_if_null,
    temp_column_name,
)

BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
    " \t",
    "\n",
)
"""Character classes whose ratios in a text are used as structural statistics. Five more statistics are word-based."""

NUM_STATISTICS = len(BYTE_CLASSES) + 5
WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 8
NUM_FEATURES = NUM_STATISTICS + WORD_BUCKETS + METADATA_BUCKETS

_BATCH_ROWS = 64
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (i for i, byte_class in enumerate(BYTE_CLASSES) if chr(byte) in byte_class),
            len(BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its feature scaling parameters and metadata expressions."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: Sequence[Column]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata: Sequence[Column] = (),
    text: str = "text",
    id_column: str = "doc_id",
    sample_rows: int = 10_000,
    rank: int = 4,
    num_steps: int = 500,
) -> QualityModel:
    """Fit a model that predicts a binary (0 or 1) column of ``labels``, joined to ``docs`` on the id.

    Null labels and ids are ignored, and multiple labels for the same id are averaged. With no labelled documents, the
    model scores every text 0.5.

    Args:
        metadata: expressions over ``docs`` used as categorical features. Null is a category of its own.
        sample_rows: maximum number of training documents, sampled by a hash of the id. Only their features are
            collected, at most ``NUM_FEATURES`` per document regardless of text length.
        rank: dimension of each feature's latent vector.
        num_steps: number of mini-batch training steps.
    """
    join_key = col(id_column).alias("id")
    matched_labels = (
        labels.groupBy(join_key)
        .agg(avg(label_column).alias("label"))
        .dropna()
        .join(docs.select(join_key), "id", "left_semi")
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("id"), "id").limit(sample_rows)
    )
    examples = docs.select(
        join_key,
        empty_if_null(text).alias("text"),
        _metadata_tags(metadata).alias("tags"),
    ).join(sampled_labels, "id")
    featurised = map_batches(
        examples.select(xxhash64("id", "text").alias("draw"), "label", "text", "tags"),
        _featurise_examples,
        "draw bigint, label double, index array<int>, value array<float>",
    )
    sample = featurised.orderBy("draw").limit(sample_rows).toArrow()

    # Keep a single copy of the sample in compact Arrow format; unpack each batch only for the step that uses it.
    batches = [batch for batch in sample.to_batches(_BATCH_ROWS) if len(batch)]
    mean = np.zeros(NUM_FEATURES)
    scale = np.ones(NUM_FEATURES)
    if batches:
        statistics = np.concatenate(
            [
                x.value[x.index < NUM_STATISTICS]
                for x in map(_features_from_batch, batches)
            ]
        )
        statistics = statistics.reshape(-1, NUM_STATISTICS)
        mean[:NUM_STATISTICS], scale[:NUM_STATISTICS] = (
            statistics.mean(axis=0),
            statistics.std(axis=0) + 0.05,
        )
    training_batches = (
        (
            _standardise(_features_from_batch(batch), mean, scale),
            batch["label"].to_numpy(),
        )
        for batch in cycle(batches)
    )
    return QualityModel(
        FactorisationMachine.fit(
            islice(training_batches, num_steps), NUM_FEATURES, rank
        ),
        mean,
        scale,
        tuple(metadata),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add the predicted probability of label 1. Empty and null texts are scored with no words and all ratios 0."""
    machine = model.machine
    mean = model.centre
    scale = model.spread

    @arrow_udf("double")
    def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            machine.probabilities(_standardise(describe(texts, tags), mean, scale))
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        output_column, score(empty_if_null(text), _metadata_tags(model.metadata))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with their columns unchanged."""
    score_column = temp_column_name()
    return (
        score_quality(docs, model, text, score_column)
        .filter(col(score_column) >= threshold)
        .drop(score_column)
    )


def describe(texts: pa.Array, tags: pa.Array) -> SparseFeatures:
    """Extract sparse features from non-null texts and their metadata tags: statistics, then words, then metadata."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.spellings))[words.spelling]
    word_row, word_bucket, word_frequency = _hashed_term_frequencies(
        words.row, word_hashes, WORD_BUCKETS
    )
    tag_parent_rows = tags.value_parent_indices().to_numpy()
    tag_row, tag_bucket, tag_frequency = _hashed_term_frequencies(
        tag_parent_rows, hash_strings(tags.flatten()), METADATA_BUCKETS
    )
    statistics = np.column_stack(
        [
            _byte_class_ratios(texts),
            *_word_statistics(len(texts), words, word_row, word_frequency),
        ]
    )
    statistic_row, statistic_index = members(np.full(len(texts), NUM_STATISTICS))
    return SparseFeatures(
        len(texts),
        np.concatenate([statistic_row, word_row, tag_row]),
        np.concatenate(
            [
                statistic_index,
                NUM_STATISTICS + word_bucket,
                NUM_STATISTICS + WORD_BUCKETS + tag_bucket,
            ]
        ),
        # Taking square roots gives each term-frequency vector unit L2 norm, regardless of text length.
        np.sqrt(np.concatenate([statistics.ravel(), word_frequency, tag_frequency])),
    )


def _hashed_term_frequencies(
    term_row: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, bucket, relative frequency) arrays for the non-empty hash buckets of each row."""
    flat_indices, counts = np.unique(
        term_row * num_buckets + (hashes & np.uint64(num_buckets - 1)).astype(np.int64),
        return_counts=True,
    )
    row, bucket = np.divmod(flat_indices, num_buckets)
    return row, bucket, counts / np.bincount(term_row)[row]


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    num_classes = len(BYTE_CLASSES) + 1
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(texts)) * num_classes, sizes)
    flat_indices += _BYTE_CLASS_LOOKUP.astype(np.uint8).take(data)
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts[:, :-1] / np.maximum(sizes, 1)[:, None]


def _word_statistics(
    num_rows: int,
    words: WordBatch,
    bucket_row: np.ndarray,
    bucket_frequency: np.ndarray,
) -> list[np.ndarray]:
    """Return log word count, log mean word length, repeat and consecutive-repeat ratios, and collision probability."""
    word_count = np.bincount(words.row, minlength=num_rows)
    inverse_count = 1 / np.maximum(word_count, 1)
    lengths = pc.binary_length(words.spellings).to_numpy()[words.spelling]
    is_consecutive_repeat = ~(changes(words.spelling) | changes(words.row))
    return [
        np.log1p(word_count),
        np.log1p(np.bincount(words.row, lengths, num_rows) * inverse_count),
        (word_count - np.bincount(bucket_row, minlength=num_rows)) * inverse_count,
        np.bincount(words.row, is_consecutive_repeat, num_rows) * inverse_count,
        np.maximum(
            np.bincount(bucket_row, bucket_frequency**2, num_rows) - inverse_count, 0
        ),
    ]


def _metadata_tags(metadata: Sequence[Column]) -> Column:
    tags = (
        concat_ws("=", lit(str(field_index)), value.cast("string"))
        for field_index, value in enumerate(metadata)
    )
    return array(*tags).cast("array<string>")


def _standardise(
    features: SparseFeatures, mean: np.ndarray, scale: np.ndarray
) -> SparseFeatures:
    return features._replace(
        value=(features.value - mean[features.index]) / scale[features.index]
    )


def _featurise_examples(batches: Batches) -> Batches:
    for batch in batches:
        features = describe(batch["text"], batch["tags"])
        order = np.argsort(features.row, kind="stable")
        sizes = np.bincount(features.row)
        index = to_list_array(features.index[order].astype(np.int32), sizes)
        value = to_list_array(features.value[order].astype(np.float32), sizes)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "index": index,
                "value": value,
            }
        )


def _features_from_batch(batch: pa.RecordBatch) -> SparseFeatures:
    row, _ = members(batch["index"].value_lengths().to_numpy())
    return SparseFeatures(
        len(batch),
        row,
        batch["index"].flatten().to_numpy(),
        batch["value"].flatten().to_numpy(),
    )
