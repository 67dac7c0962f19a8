"""Exact and near-duplicate document detection using the Jaccard similarity of word n-grams.

Two documents match if their n-gram sets are at least ``percent`` percent similar (see ``build_shingle_sets``). A text
that is null or has no words matches nothing. Each row counts as a document, even if its id is null or duplicated.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from wardhouse.llm.frames import (
    skew_safe_left_join,
    digest,
    empty_if_null,
    temp_column_name,
    materialize_and_clean_shuffle,
)
from wardhouse.llm.set_join import similarity_self_join, find_similarity_components
from wardhouse.llm.shingles import NUM_FRAGMENTS, build_shingle_sets
from wardhouse.operators.joins import lookup_join
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import create_scratch_folder

SHINGLE_SIZE = 5
JACCARD_THRESHOLD_PERCENT = 80


def group_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    ``component_id`` is null only if every id in the component is null. All other input columns are dropped.
    """
    groups = _assign_groups(docs, n, percent, text, id_column)
    return groups.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, with its columns unchanged.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    key_column = temp_column_name()
    row_number_column = temp_column_name()
    duplicate_key_column = temp_column_name()
    duplicate_keys = (
        _assign_groups(docs, n, percent, text, id_column)
        .filter("row != first_row")
        .select("row")
        .distinct()
    )
    # Spark keeps only the first row per key within each task, before the shuffle.
    keyed = docs.withColumn(
        key_column, _row_key(digest(empty_if_null(text)), id_column)
    )
    deduplicated = keyed.withColumn(
        row_number_column,
        row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    ).filter(col(row_number_column) == 1)
    return deduplicated.join(
        duplicate_keys.toDF(duplicate_key_column),
        col(key_column) == col(duplicate_key_column),
        "left_anti",
    ).drop(key_column, row_number_column)


def find_similar_pairs(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    text: str = "text",
    id_column: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, excluding exact duplicates. A large near-duplicate group produces a large result.

    Returns:
        Two DataFrames. The first holds pairs of distinct texts, each identified by its lowest id: ``left_id``,
        ``right_id``, ``overlap`` and ``union``. The second maps each document's id to its ``representative_id``:
        the lowest id with the same text, or its own id if the text has no words.
    """
    with create_scratch_folder(docs.sparkSession, "pairs") as scratch:
        doc_keys, texts = _deduplicate_and_shingle(
            docs, n, percent, text, id_column, scratch
        )
        edges = skew_safe_left_join(
            similarity_self_join(texts, percent, scratch),
            col("node"),
            texts.selectExpr("node", "id AS one"),
        )
        edges = skew_safe_left_join(
            edges, col("other"), texts.selectExpr("node", "id AS two")
        )
        sorted_ids = sort_array(array("one", "two"))
        pairs = edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "overlap",
            "union",
        )
        with_representative = lookup_join(
            doc_keys,
            texts.filter("size > 0").selectExpr("content", "id AS lowest"),
            "content",
        )
        membership = with_representative.select(
            col("id").alias(id_column),
            coalesce("lowest", "id").alias("representative_id"),
        )
        return materialize_and_clean_shuffle(pairs), materialize_and_clean_shuffle(
            membership
        )


def _assign_groups(
    docs: DataFrame, n: int, percent: int, text: str, id_column: str
) -> DataFrame:
    """Return each document's ``id``, ``row`` and ``size``, with the ``first_id`` and ``first_row`` of its group."""
    with create_scratch_folder(docs.sparkSession, "groups") as scratch:
        doc_keys, texts = _deduplicate_and_shingle(
            docs, n, percent, text, id_column, scratch
        )
        components = lookup_join(
            texts, find_similarity_components(texts, percent, scratch), "node"
        )
        grouped = lookup_join(
            doc_keys,
            components.selectExpr("content", "size", "coalesce(group, node) AS group"),
            "content",
        )
        representative = F.min(
            struct(isnull("id").alias("unnamed"), "id", "row")
        ).alias("first")
        with_representative = lookup_join(
            grouped,
            grouped.filter("size > 0").groupBy("group").agg(representative),
            "group",
        )
        representative_exprs = (
            f"if(size > 0, first.{name}, {name}) AS first_{name}"
            for name in ("id", "row")
        )
        return materialize_and_clean_shuffle(
            with_representative.selectExpr("id", "row", "size", *representative_exprs)
        )


def _deduplicate_and_shingle(
    docs: DataFrame, n: int, percent: int, text: str, id_column: str, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return each document's keys (``id``, ``row``, ``content`` digest) and each distinct text's shingle set.

    Exact duplicates are removed before shingling, starting with a map-side aggregation. A set that cannot match any
    other keeps its true ``size`` but has empty ``segments``.
    """
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be at least 1, and percent from 1 to 100")
    keyed = docs.select(col(id_column).alias("id"), empty_if_null(text).alias("text"))
    keyed = keyed.withColumn("content", digest(col("text")))
    doc_keys = materialize_and_clean_shuffle(
        keyed.select("id", "content", _row_key(col("content"), "id").alias("row")),
        folder,
    )
    # The texts are shuffled once: the search for isolated texts and the join below reuse the same exchange.
    distinct_texts = keyed.groupBy("content").agg(
        F.min("id").alias("id"), first("text").alias("text")
    )
    flagged = distinct_texts.join(
        _find_isolated_texts(distinct_texts, doc_keys, n, percent), "content", "left"
    )
    shingle_sets = build_shingle_sets(
        flagged.withColumn("text", expr("if(lone_size IS NULL, text, '')")), n
    )
    # Node ids only need to be unique: they are materialized before use and never appear in the final output.
    node_id = monotonically_increasing_id().alias("node")
    size = coalesce("lone_size", "size").alias("size")
    return doc_keys, materialize_and_clean_shuffle(
        shingle_sets.select(node_id, "content", "id", size, "segments"), folder
    )


def _find_isolated_texts(
    texts: DataFrame, doc_keys: DataFrame, n: int, percent: int
) -> DataFrame:
    """Return the ``content`` and ``lone_size`` of texts with too many unshared n-grams to match any other text.

    Unshared n-grams contribute to no overlap. A typical text has enough of them in the first few fragments, so its
    other fragments are never shuffled. The n-grams are shuffled with the compact id rather than the digest, so texts
    that share an id are not pruned here.
    """
    num_prefix_fragments = min(
        NUM_FRAGMENTS, ceil(1.5 * NUM_FRAGMENTS * (100 - percent) / 100) or 1
    )
    shingle_sets = build_shingle_sets(
        texts.select("id", "text"), n, num_prefix_fragments
    )
    by_ngram = shingle_sets.select(
        "id", "size", explode(flatten("segments")).alias("gram")
    ).groupBy("gram")
    doc_frequencies = by_ngram.agg(
        count("*").alias("owners"),
        F.min("id").alias("id"),
        F.min("size").alias("lone_size"),
    )
    unshared_counts = (
        doc_frequencies.filter("owners = 1").groupBy("id", "lone_size").count()
    )
    digests_by_id = doc_keys.groupBy("id").agg(
        F.min("content").alias("content"), F.max("content").alias("last")
    )
    is_isolated = 100 * col("count") > (100 - percent) * col("lone_size")
    return (
        unshared_counts.filter(is_isolated)
        .join(digests_by_id.filter("content = last"), "id")
        .select("content", "lone_size")
    )


def _row_key(content_digest: Column, id_column: str) -> Column:
    return concat(
        content_digest, coalesce(col(id_column).cast("string"), lit("")).cast("binary")
    )
