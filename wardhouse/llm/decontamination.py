"""Detect documents that contain exact or approximate matches of a benchmark's test items."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_set,
    length,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from wardhouse.llm.edit_matching import EditMatcher, normalise
from wardhouse.llm.frames import (
    Batches,
    skew_safe_left_join,
    digest,
    map_batches,
    empty_if_null,
    temp_column_name,
    materialize_and_clean_shuffle,
)
from wardhouse.operators.joins import union_by_name
from wardhouse.runtime.scratch import create_scratch_folder

ERROR_PERCENT = 10


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    text_col: str = "text",
    output_col: str = "leaks",
    block_chars: int = 500_000,
) -> DataFrame:
    """Add the benchmark items found in each text, as an array of ``item_id`` and edit ``distance``, sorted by id.

    Matching ignores case and the type and amount of whitespace. The array is empty for clean, empty or null text.

    Args:
        items: benchmark items with ``item_id`` and ``text`` columns. Null and blank items match nothing, and duplicate
            rows count once. An item too short to allow one edit must match exactly.
        error_percent: maximum number of insertions, deletions and substitutions, as a percentage of the item length.
        block_chars: approximate number of item characters to collect and send to the tasks at a time. A larger
            benchmark is split into blocks, each of which requires one scan of the documents.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = items.select("item_id", empty_if_null("text").alias("text")).distinct()
    num_blocks = -(
        -(items.agg(F.sum(length("text") + 1)).first()[0] or 1) // block_chars
    )
    item_block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    content_hash = digest(empty_if_null(text_col))
    texts_df = docs.select(
        content_hash.alias("content"), empty_if_null(text_col).alias("text")
    )
    schema = f"content binary, item_id {items.schema['item_id'].dataType.simpleString()}, distance int"
    with create_scratch_folder(docs.sparkSession, "leaks") as scratch:
        match_dfs = []
        for block_id in range(num_blocks):
            match_fn = partial(
                _match_batches,
                items.filter(item_block_id == block_id).toArrow(),
                error_percent,
            )
            match_dfs.append(
                materialize_and_clean_shuffle(
                    map_batches(texts_df, match_fn, schema), scratch
                )
            )
        sorted_matches = array_sort(collect_set(struct("item_id", "distance")))
        contamination_df = materialize_and_clean_shuffle(
            union_by_name(match_dfs)
            .groupBy("content")
            .agg(sorted_matches.alias("leaks"))
        )
    return skew_safe_left_join(
        docs, content_hash, contamination_df.toDF(temp_column_name(), output_col)
    ).withColumn(output_col, coalesce(output_col, array()))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the columns unchanged."""
    matches_col = temp_column_name()
    return (
        find_contamination(docs, items, error_percent, text_col, matches_col)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


def _match_batches(items: pa.Table, error_percent: int, batches: Batches) -> Batches:
    normalised_items = [normalise(item) for item in items["text"].to_pylist()]
    if not any(normalised_items):
        return
    item_ids = (
        items["item_id"]
        .combine_chunks()
        .filter([bool(item) for item in normalised_items])
    )
    matcher = EditMatcher([item for item in normalised_items if item], error_percent)
    for batch in batches:
        if matches := list(
            matcher.search([normalise(text) for text in batch["text"].to_pylist()])
        ):
            row_indices, item_indices, distances = (
                pa.array(column, pa.int32()) for column in zip(*matches)
            )
            content_hashes = batch["content"].take(row_indices)
            yield pa.record_batch(
                {
                    "content": content_hashes,
                    "item_id": item_ids.take(item_indices),
                    "distance": distances,
                }
            )
