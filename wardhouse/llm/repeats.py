"""Exact substring deduplication of a corpus using a bucketed suffix array.

1. Assign each suffix to a bucket by q-gram. Only runs of consecutive suffixes are shuffled, without their text, and
   singleton buckets are pruned immediately. This eliminates most of a corpus.
2. Shuffle the text segments of the remaining buckets to tasks, which apply bucket-pointer refinement until equal
   substrings are adjacent (see ``suffixes``).
3. Refine buckets too large for one task with a Spark aggregation instead, grouping by the q-grams at two offsets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from wardhouse.llm.arrays import changes, to_byte_buffer, to_list_array, members
from wardhouse.llm.frames import (
    Batches,
    skew_safe_left_join,
    digest,
    map_batches,
    empty_if_null,
    temp_column_name,
    materialize_and_clean_shuffle,
)
from wardhouse.llm.suffixes import bucket_runs, qgram_length, find_repeated_starts
from wardhouse.operators.joins import lookup_join, union_by_name
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import create_scratch_folder

MIN_REPEAT_BYTES = 200

# Buckets with at most this many runs are co-partitioned when their first members are in the same text block. A
# duplicated passage is then shuffled as one segment instead of many overlapping ones.
_SMALL_BUCKET_THRESHOLD = 128
_BLOCK_BITS = 12
_SORT_BATCH_BYTES = 1 << 18


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    text_column: str = "text",
    output: str = "repeats",
    bucket_runs_limit: int = 8192,
) -> DataFrame:
    """Add the spans of each text covered by substrings of ``length`` bytes that occur more than once in the corpus.

    The other occurrence may be in the same text, even overlapping, or in a duplicate row. Substrings never cross
    document boundaries.

    Args:
        output: name of the output column, a sorted array of ``start`` and ``stop`` UTF-8 byte offsets. Spans are
            neither overlapping nor adjacent. The array is empty if the text is null or shorter than ``length``.
        bucket_runs_limit: maximum number of runs per bucket to process in one task, each with a few hundred bytes of
            text. Bounds memory usage without affecting the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = docs.select(
        empty_if_null(text_column).cast("binary").alias("bytes")
    ).filter(F.length("bytes") >= length)
    with create_scratch_folder(docs.sparkSession, "repeats") as scratch:
        segments = _find_candidate_segments(texts, length, bucket_runs_limit, scratch)
        refined_dfs = [_refine_in_tasks(segments.filter("NOT oversized"), length)]
        if not (oversized := segments.filter("oversized")).isEmpty():
            refined_dfs.append(_refine_by_grouping(oversized, length))
        spans = union_by_name(refined_dfs).select(
            "content", col("start").alias("base"), inline("spans")
        )
        span = expr("named_struct('start', base + start, 'stop', base + stop)")
        repeats = materialize_and_clean_shuffle(_merge_spans(spans, "content", span))
    annotated_docs = skew_safe_left_join(
        docs,
        digest(empty_if_null(text_column)),
        repeats.toDF(temp_column_name(), output),
    )
    return annotated_docs.withColumn(output, coalesce(output, array()))


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, text_column: str = "text"
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, dropping rows whose entire text is removed.

    A character is removed if any of its bytes is in a span. Null and empty texts and all other columns are unchanged.
    """
    spans_column = temp_column_name()
    has_no_repeats = size(spans_column) == 0
    remaining_text = when(has_no_repeats, col(text_column)).otherwise(
        text_outside_spans(empty_if_null(text_column), col(spans_column))
    )
    is_fully_repeated = get(spans_column, 0)["stop"] - get(spans_column, 0)[
        "start"
    ] == octet_length(text_column)
    return (
        find_repeats(docs, length, text_column, spans_column)
        .filter(has_no_repeats | ~is_fully_repeated)
        .withColumn(text_column, remaining_text)
        .drop(spans_column)
    )


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of a non-null text that are outside the spans."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in _slices_outside_spans(texts, removed)],
            pa.binary(),
        )

    return remove_spans(text.cast("binary"), spans)


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the characters of a non-null text that are entirely outside the spans."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
        remaining_texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _slices_outside_spans(texts, removed)
        )
        return pa.array(remaining_texts, pa.string())

    return remove_spans(text.cast("binary"), spans)


def _find_candidate_segments(
    texts: DataFrame, length: int, bucket_runs_limit: int, folder: Folder
) -> DataFrame:
    """Return the text segments of all buckets that may contain repeats.

    Each row holds the ``bytes`` at offset ``start`` of the text with digest ``content``, and the number of ``copies``
    of that text. Suffixes in the same bucket share the partition key ``home``, and each suffix starts a full-length
    substring in only one segment.
    """
    texts = texts.withColumn("source", _truncated_digest(col("bytes")))
    with create_scratch_folder(texts.sparkSession, "runs") as scratch:
        schema = "source binary, start int, stop int, bucket bigint, recurs boolean"
        runs = materialize_and_clean_shuffle(
            map_batches(texts, partial(_compute_bucket_runs, length), schema), scratch
        )
        block_key = xxhash64("source").bitwiseXOR(shiftright("start", _BLOCK_BITS))
        bucket_stats = runs.groupBy("bucket").agg(
            count("*").alias("runs"),
            bool_or("recurs").alias("periodic"),
            F.min(block_key).alias("block"),
        )
        candidate_buckets = bucket_stats.filter("runs > 1 OR periodic").select(
            "bucket",
            when(
                col("runs") <= min(_SMALL_BUCKET_THRESHOLD, bucket_runs_limit),
                col("block"),
            )
            .otherwise(col("bucket"))
            .alias("home"),
            (col("runs") > bucket_runs_limit).alias("oversized"),
        )
        candidate_runs = lookup_join(runs, candidate_buckets, "bucket", "inner")
        candidate_spans = materialize_and_clean_shuffle(
            _merge_spans(
                candidate_runs,
                "source",
                struct("start", "stop", "home", "oversized"),
                "home",
            ),
            folder,
        )
    candidate_texts = lookup_join(texts, candidate_spans, "source", "inner").withColumn(
        "content", digest(col("bytes"))
    )
    schema = "content binary, start int, home bigint, oversized boolean, bytes binary"
    segments = map_batches(
        candidate_texts.drop("source"), partial(_slice_segments, length), schema
    )
    return materialize_and_clean_shuffle(
        segments.groupBy(segments.columns).agg(count("*").alias("copies")), folder
    )


def _refine_in_tasks(segments: DataFrame, length: int) -> DataFrame:
    partitioned = (
        segments.drop("oversized").repartition("home").sortWithinPartitions("home")
    )
    schema = "content binary, start int, spans array<struct<start int, stop int>>"
    return map_batches(partitioned, partial(_refine_batches, length), schema)


def _refine_by_grouping(segments: DataFrame, length: int) -> DataFrame:
    """Refine buckets of any size by grouping on the digests of the two q-grams that cover each substring.

    Identical segments are refined once, and substring counts are partially aggregated before the shuffle.
    """
    q = qgram_length(length)
    segments = segments.withColumn("stretch", digest(col("bytes")))
    distinct_segments = segments.groupBy("stretch", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    suffixes = distinct_segments.withColumn(
        "start", explode(sequence(lit(0), F.length("bytes") - length))
    ).select(
        "stretch",
        "start",
        "copies",
        _truncated_digest(substring("bytes", col("start") + 1, q)).alias("head"),
        _truncated_digest(substring("bytes", col("start") + 1 + length - q, q)).alias(
            "tail"
        ),
    )
    duplicate_keys = (
        suffixes.groupBy("head", "tail")
        .agg(F.sum("copies").alias("places"))
        .filter("places > 1")
    )
    repeated_suffixes = lookup_join(
        suffixes, duplicate_keys, ["head", "tail"], "left_semi"
    )
    spans = _merge_spans(
        repeated_suffixes,
        "stretch",
        struct("start", (col("start") + length).alias("stop")),
    )
    return lookup_join(segments, spans, "stretch", "inner").select(
        "content", "start", "spans"
    )


def _truncated_digest(content: Column) -> Column:
    """Return the first 16 digest bytes. A 64-bit hash would collide on billions of strings or adversarial input."""
    return substring(digest(content), 1, 16)


def _merge_spans(
    df: DataFrame, key: str, span: Column, *match_fields: str
) -> DataFrame:
    """Collect sorted ``spans`` per text, merging overlapping or adjacent spans with equal ``match_fields``.

    Spans must not be nested. A text has at most one distinct span per byte, which bounds the group size.
    """

    def is_boundary(left: Column, right: Column) -> Column:
        can_merge = right["start"] <= left["stop"]
        for field in match_fields:
            can_merge &= left[field] == right[field]
        return ~coalesce(can_merge, lit(False))

    first_spans = F.filter("spans", lambda x, i: is_boundary(get("spans", i - 1), x))
    last_spans = F.filter("spans", lambda x, i: is_boundary(x, get("spans", i + 1)))
    merged_spans = zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )
    return (
        df.groupBy(key)
        .agg(sort_array(collect_set(span)).alias("spans"))
        .select(key, merged_spans.alias("spans"))
    )


def _compute_bucket_runs(length: int, batches: Batches) -> Batches:
    for batch in batches:
        runs = bucket_runs(*to_byte_buffer(batch["bytes"]), length)
        yield pa.record_batch({"source": batch["source"].take(runs.pop("row")), **runs})


def _slice_segments(length: int, batches: Batches) -> Batches:
    """Slice segments from Arrow buffers, since Spark's ``substring`` would copy the entire text for each segment."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["bytes"])
        row_indices, spans = batch[
            "spans"
        ].value_parent_indices(), pa.RecordBatch.from_struct_array(
            batch["spans"].flatten()
        )
        starts, stops = (
            offsets[row_indices.to_numpy()] + spans[field].to_numpy()
            for field in ("start", "stop")
        )
        segments = pa.array(
            (
                data[start:stop].tobytes()
                for start, stop in zip(starts, stops + length - 1)
            ),
            pa.binary(),
        )
        span_columns = {name: spans[name] for name in ("start", "home", "oversized")}
        yield pa.record_batch(
            {
                "content": batch["content"].take(row_indices),
                **span_columns,
                "bytes": segments,
            }
        )


def _refine_batches(length: int, batches: Batches) -> Batches:
    for segments in _rebatch_by_partition_key(batches):
        encoded = segments["bytes"].dictionary_encode()
        data, offsets = to_byte_buffer(encoded.dictionary)
        copy_counts = np.bincount(
            encoded.indices.to_numpy(), segments["copies"].to_numpy()
        )
        weights = np.repeat(
            np.minimum(copy_counts, 2).astype(np.uint8), np.diff(offsets)
        )
        tail_segment_ids, offsets_from_end = members(
            np.full(len(copy_counts), length - 1)
        )
        weights[offsets[tail_segment_ids + 1] - 1 - offsets_from_end] = 0
        repeat_starts = np.flatnonzero(find_repeated_starts(data, weights, length))
        segment_ids = np.searchsorted(offsets, repeat_starts, side="right") - 1
        first_indices = np.flatnonzero(
            changes(repeat_starts - np.arange(len(repeat_starts)))
            | changes(segment_ids)
        )
        span_starts = repeat_starts[first_indices] - offsets[segment_ids[first_indices]]
        span_stops = (
            span_starts + np.diff(first_indices, append=len(repeat_starts)) + length - 1
        )
        spans = pa.StructArray.from_arrays(
            [span_starts.astype(np.int32), span_stops.astype(np.int32)],
            ["start", "stop"],
        )
        spans_by_segment = to_list_array(
            spans, np.bincount(segment_ids[first_indices], minlength=len(copy_counts))
        )
        yield segments.select(["content", "start"]).append_column(
            "spans", spans_by_segment.take(encoded.indices)
        )


def _rebatch_by_partition_key(batches: Batches) -> Batches:
    """Regroup segments sorted by ``home`` into batches of about ``_SORT_BATCH_BYTES`` without splitting a key."""
    pending, pending_bytes, current_key = [], 0, None
    for batch in batches:
        start = 0
        sizes = np.diff(to_byte_buffer(batch["bytes"])[1]).tolist()
        for i, (next_key, next_size) in enumerate(
            zip(batch["home"].to_numpy().tolist(), sizes)
        ):
            if next_key != current_key and pending_bytes >= _SORT_BATCH_BYTES:
                yield pa.concat_batches([*pending, batch[start:i]])
                pending, pending_bytes, start = [], 0, i
            current_key = next_key
            pending_bytes = pending_bytes + next_size
        pending.append(batch[start:])
    if pending_bytes:
        yield pa.concat_batches(pending)


def _slices_outside_spans(texts: pa.Array, removed: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.to_pylist(), removed.to_pylist()):
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(text),
        ]
        yield [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
