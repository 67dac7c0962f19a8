"""Exact top-k inner product search with term-at-a-time scoring.

Rows are partitioned into shards and queries into blocks, both of bounded size, and each task scores one block against
one shard. Neither side is broadcast or collected, and tasks emit at most ``k`` scores per query and shard.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wardhouse.llm.arrays import changes


def quantise_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantise dense vectors for ``top_k``: each component x has its index as term and floor(``scale`` * x) as weight.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall(
        vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return vectors.where(is_finite).select(
        col(id_column).alias("id"),
        transform(vector_column, lambda _, position: position).alias("terms"),
        transform(vector_column, lambda x: floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k(
    queries: DataFrame, rows: DataFrame, k: int, postings_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``k`` rows with the highest inner product for each query, or all rows if there are fewer.

    Both inputs have an integer ``id`` and two arrays of equal length: integer ``terms`` and their ``weights``. Missing
    terms have weight 0, so every row is a candidate, even an empty one. Ties are broken by ascending id. Rows with the
    query's own id are skipped, and rows containing nulls or arrays of unequal length are dropped. Duplicate rows can
    occupy several ranks, while queries are deduplicated. The weights of duplicate terms within a row are summed.
    Other columns are ignored.

    Args:
        postings_per_task: approximate number of weights that one task holds from each input.

    Returns:
        ``query_id``, ``rank`` (1-based), ``id`` and ``score`` (bigint if all weights are integers, otherwise double).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    has_integer_weights = all(
        isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        for df in (queries, rows)
    )
    weight_type = "bigint" if has_integer_weights else "double"
    queries, rows = _filter_valid_vectors(
        queries, weight_type
    ).distinct(), _filter_valid_vectors(rows, weight_type)
    num_blocks = _compute_num_partitions(queries, postings_per_task)
    num_shards = max(
        _compute_num_partitions(rows, postings_per_task),
        rows.sparkSession.sparkContext.defaultParallelism // num_blocks,
    )
    replicated_queries = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    replicated_rows = rows.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    cogrouped = replicated_queries.groupBy("block", "shard").cogroup(
        replicated_rows.groupBy("block", "shard")
    )
    shard_results = cogrouped.applyInArrow(
        partial(_search_shard, k),
        f"query_id bigint, query bigint, id bigint, score {weight_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query").orderBy(desc("score"), "id")
    )
    return shard_results.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, weight_type: str) -> DataFrame:
    has_nulls = col("id").isNull() | exists("terms", isnull) | exists("weights", isnull)
    return vectors.where(
        ~has_nulls & (array_size("terms") == array_size("weights"))
    ).select(
        col("id").cast("bigint").alias("id"),
        col("terms").cast("array<bigint>").alias("terms"),
        col("weights").cast(f"array<{weight_type}>").alias("weights"),
        xxhash64("id", "terms", "weights").alias("fingerprint"),
    )


def _compute_num_partitions(vectors: DataFrame, postings_per_task: int) -> int:
    num_postings = vectors.agg(F.sum(size("terms") + 1)).first()[0] or 1
    return -(-num_postings // postings_per_task)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod("fingerprint", lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    postings = _build_inverted_index(rows)
    score_dtype = rows.schema.field("weights").type.value_type.to_pandas_dtype()
    query_indices = []
    result_ids = []
    result_scores = []
    for query_index, (terms, weights) in enumerate(
        zip(queries["terms"], queries["weights"])
    ):
        scores = np.zeros(len(ids), score_dtype)
        for term, weight in zip(
            terms.values.to_numpy().tolist(), weights.values.to_numpy()
        ):
            if weight and term in postings:
                row_indices, row_weights = postings[term]
                scores[row_indices] += weight * row_weights
        candidate_indices = np.flatnonzero(ids != queries["id"][query_index].as_py())
        top_indices = candidate_indices[_top_k_indices(scores[candidate_indices], k)]
        query_indices += [query_index] * len(top_indices)
        result_ids += ids[top_indices].tolist()
        result_scores += scores[top_indices].tolist()
    query_keys = queries.select(["id", "fingerprint"]).take(
        np.array(query_indices, np.int64)
    )
    columns = [
        *query_keys.columns,
        np.array(result_ids, np.int64),
        np.array(result_scores, score_dtype),
    ]
    return pa.table(columns, names=["query_id", "query", "id", "score"])


def _build_inverted_index(
    rows: pa.Table,
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Map each term to its row indices and weights. Duplicate terms within a row are summed into one posting."""
    term_lists = rows["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    terms, row_indices = (
        terms[order],
        term_lists.value_parent_indices().to_numpy()[order],
    )
    posting_starts = np.flatnonzero(changes(terms) | changes(row_indices))
    weights = np.add.reduceat(
        rows["weights"].combine_chunks().flatten().to_numpy()[order], posting_starts
    )
    terms, row_indices = terms[posting_starts], row_indices[posting_starts]
    term_ranges = pairwise([*np.flatnonzero(changes(terms)).tolist(), len(terms)])
    return {
        int(terms[start]): (
            _to_slice_if_contiguous(row_indices[start:stop]),
            weights[start:stop],
        )
        for start, stop in term_ranges
    }


def _to_slice_if_contiguous(indices: np.ndarray) -> np.ndarray | slice:
    """Convert ascending row indices to a slice if contiguous, so that a scatter-add becomes one vector addition."""
    return (
        slice(indices[0], indices[-1] + 1)
        if indices[-1] - indices[0] == len(indices) - 1
        else indices
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without a full sort. Ties are broken by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
