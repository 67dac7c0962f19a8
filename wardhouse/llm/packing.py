"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardhouse.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    members,
    lengths_to_offsets,
)
from wardhouse.llm.frames import Batches, map_batches, empty_if_null
from wardhouse.llm.packing_plan import PackingPattern, plan_sequences
from wardhouse.llm.tokenization import ID_TYPE, Encoder, Vocabulary

_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint, at bigint"


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder; all others are full. A null or empty text yields one piece containing only
    ``end_id``. Every row is processed, even if its id is null or duplicated.

    Returns:
        The id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``, encoded
        as little-endian unsigned 32-bit integers. All other input columns are dropped.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    pieces = map_batches(
        docs.select(col(id_column).alias("id"), empty_if_null(text).alias("text")),
        partial(
            _tokenize_and_split_batches,
            vocabulary.worker_encoder(docs.sparkSession),
            capacity,
            end_id,
        ),
        f"id {id_type}, piece int, start bigint, length bigint, token_ids binary",
    )
    return pieces.withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    num_groups: int = 256,
    small_piece_ratio: float = 0.25,
    num_salt_buckets: int = 1024,
) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` within that sequence to rows with a ``length`` column.

    One packing plan is computed from the table's length histogram, which has at most ``capacity`` rows (see
    ``plan_sequences`` for ``num_groups`` and ``small_piece_ratio``). The plan places the n-th piece of each length, so
    pieces only need to be ranked within their length. Sequence ids and offsets are contiguous from 0.

    Args:
        pieces: scanned three times, so it should be materialized. Rows with duplicate ``keys`` are placed separately.
        keys: columns that order pieces of the same length, making the result deterministic.
        num_salt_buckets: how many tasks can share the ranking of one skewed length, such as that of full pieces.

    Raises:
        ValueError: a length is null, or not between 1 and ``capacity``.
    """
    length = col("length").cast("bigint")
    histogram = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    patterns = plan_sequences(histogram, capacity, num_groups, small_piece_ratio)
    # Safe to broadcast: with a few patterns per length, the capacity bounds this table regardless of corpus size.
    placements = broadcast(
        pieces.sparkSession.createDataFrame(
            list(_iter_placements(patterns)), _PLACEMENT_SCHEMA
        ).coalesce(1)
    )

    salted = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        length.alias("length"),
        pmod(xxhash64(*keys), lit(num_salt_buckets)).alias("lane"),
    )
    placed = (
        _rank_within_length(salted, keys)
        .join(placements, "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "at + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``token_ids`` and the start ``offsets`` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "token_ids"))).alias("parts")
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.offset").alias("offsets"),
    )


def _rank_within_length(salted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, ordered by salt bucket (``lane``) and then by ``keys``."""
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("before"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        *(col("row")[key] for key in keys)
    )
    with_offsets = salted.join(bucket_offsets, ["length", "lane"])
    return with_offsets.withColumn(
        "rank", col("before") + row_number().over(bucket_window) - 1
    )


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * pattern.count, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * pattern.count
            offset += per_sequence * length
        sequence_id += pattern.count


def _tokenize_and_split_batches(
    encode: Encoder, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in batches:
        data, offsets = to_byte_buffer(encode(batch["text"]))
        offsets = offsets // ID_TYPE.itemsize
        token_ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        row, piece = members(-(-token_counts // capacity))
        stop = (token_counts[row] - 1) % capacity + 1 + piece * capacity
        length = np.minimum(stop, capacity)
        yield pa.record_batch(
            {
                "id": batch["id"].take(row),
                "piece": piece.astype(np.int32),
                "start": stop - length,
                "length": length,
                "token_ids": from_byte_buffer(
                    token_ids.view(np.uint8),
                    lengths_to_offsets(length) * ID_TYPE.itemsize,
                ).cast(pa.binary()),
            }
        )
