"""Exact Jaccard similarity self-join using vertical partitioning (Rong et al., 2017).

Each set is split into segments, one per fragment of a global ordering. A pair's overlap is counted per fragment and
then summed. Candidates are generated by prefix and positional filters (Xiao et al., 2008), with no false negatives.

``sets`` is a materialized table with a unique ``node``, its ``size`` and its ``segments``. Two sets match if they
overlap and 100 * intersection >= ``percent`` * union.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    row_number,
    size,
    struct,
)

from wardhouse.llm.frames import materialize_and_clean_shuffle
from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import lookup_join, union_by_name
from wardhouse.runtime.files import Folder


def similarity_self_join(sets: DataFrame, percent: int, folder: Folder) -> DataFrame:
    """Return each matching pair once: ``node``, ``other``, and the sizes of their ``overlap`` and ``union``."""
    postings = materialize_and_clean_shuffle(
        _build_prefix_postings(sets, percent), folder
    )
    candidates = _generate_candidate_pairs(
        postings, postings, col("node") < col("partner.node")
    )
    return _linked(candidates, sets, percent)


def find_similarity_components(
    sets: DataFrame, percent: int, folder: Folder
) -> DataFrame:
    """Return the similarity graph's connected components as ``node`` and ``group``, omitting each group's lowest node.

    A cluster of near-duplicates has quadratically many edges, but few are needed to connect it. Each set is therefore
    first compared with a single hub, which merges most of a cluster, and this repeats while it is cost-effective. A
    final pass compares all candidates that are still in different groups, so no connection is missed.
    """
    postings = materialize_and_clean_shuffle(
        _build_prefix_postings(sets, percent), folder
    )
    pair_budget = postings.count()
    # Each set starts in its own group, so the first pass needs no per-group aggregation.
    postings = _filter_cross_group_postings(
        postings,
        postings.select(
            "gram", lit(1).alias("members"), "size", _member_struct().alias("hub")
        ),
    )
    groups = postings.select("node", "group").limit(0)
    previous_estimate = None
    while True:
        merges = _find_group_merges(_hub_candidates(postings), sets, percent, folder)
        groups = _update_group_assignments(merges, groups)
        regrouped = _apply_merges(postings.drop("hub", "total"), merges)
        group_stats = regrouped.groupBy("gram", "group").agg(
            count("*").alias("members"),
            F.min("size").alias("size"),
            F.max(_member_struct()).alias("hub"),
        )
        postings = materialize_and_clean_shuffle(
            _filter_cross_group_postings(regrouped, group_stats), folder
        )
        outside_hub_group = postings.filter("group != hub.group")
        estimated_pairs = (
            outside_hub_group.agg(F.sum(col("total").cast("double"))).first()[0] or 0
        )
        if estimated_pairs <= pair_budget or (
            previous_estimate and 2 * estimated_pairs > previous_estimate
        ):
            break
        previous_estimate = estimated_pairs
    if estimated_pairs:
        is_cross_group = col("group") != col("partner.group")
        is_canonical_pair = (col("partner.group") == col("hub.group")) | (
            col("node") < col("partner.node")
        )
        groups = _update_group_assignments(
            _find_group_merges(
                _generate_candidate_pairs(
                    outside_hub_group, postings, is_cross_group & is_canonical_pair
                ),
                sets,
                percent,
                folder,
            ),
            groups,
        )
    return groups


def _linked(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter distinct candidate pairs (``node``, ``other``) to those that meet the Jaccard threshold."""
    left_segments = sets.select(
        "node", "size", posexplode("segments").alias("fragment", "grams")
    ).filter("size(grams) > 0")
    right_segments = left_segments.toDF(
        "other", "other_size", "fragment", "other_grams"
    )
    segment_pairs = lookup_join(
        lookup_join(candidates, left_segments, "node", "inner"),
        right_segments,
        ["other", "fragment"],
        "inner",
    )
    partial_overlap = size(array_intersect("grams", "other_grams"))
    pairs = segment_pairs.groupBy(*candidates.columns, "size", "other_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    pair_stats = pairs.select(
        *candidates.columns,
        "overlap",
        expr("size + other_size - overlap").alias("union"),
    )
    return pair_stats.filter(100 * col("overlap") >= percent * col("union"))


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build postings for each set's prefix: its rare n-grams, which include the rarest one shared with any match.

    If ``gram`` is the rarest shared n-gram, only it and more frequent n-grams can overlap, so a matching set can be no
    larger than ``reach``. ``central`` is a centrality score that increases with the frequency of the set's n-grams.
    """
    ngrams = sets.select("node", "size", explode(flatten("segments")).alias("gram"))
    shared_ngrams = lookup_join(
        ngrams, ngrams.groupBy("gram").count().filter("count > 1"), "gram", "inner"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "gram")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared_ngrams.withColumns(
        {
            "rest": row_number().over(frequency_window).cast("bigint"),
            "central": F.sum(1 - 1 / col("count")).over(unbounded_window) / col("size"),
        }
    )
    return ranked.filter(100 * col("rest") >= percent * col("size")).selectExpr(
        "gram",
        "node",
        "size",
        "central",
        f"rest * {100 + percent} DIV {percent} - size AS reach",
        "node AS group",
    )


def _member_struct() -> Column:
    return struct("central", "node", "size", "reach", "group")


def _passes_positional_filter(partner_column: str) -> Column:
    return (col("size") <= col(f"{partner_column}.reach")) & (
        col(f"{partner_column}.size") <= col("reach")
    )


def _filter_cross_group_postings(
    postings: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Keep postings that could still merge two groups, adding their n-gram's ``total`` posting count and ``hub``.

    ``group_stats`` has one row per n-gram and group. The hub is the most central member of the group with the most
    postings for that n-gram.
    """
    ngram_stats = group_stats.groupBy("gram").agg(
        count("*").alias("groups"),
        F.sum("members").alias("total"),
        F.min("size").alias("smallest"),
        F.max(struct("members", "hub"))["hub"].alias("hub"),
    )
    cross_group_postings = lookup_join(
        postings,
        ngram_stats.filter("groups > 1"),
        "gram",
        "inner",
        col("smallest") <= col("reach"),
    )
    return cross_group_postings.drop("groups", "smallest")


def _hub_candidates(postings: DataFrame) -> DataFrame:
    """Pair each set with the most central hub that is in another group and passes the positional filter."""
    eligible_postings = postings.filter(
        (col("group") != col("hub.group")) & _passes_positional_filter("hub")
    )
    best_hubs = eligible_postings.groupBy("node", "group").agg(
        F.max("hub").alias("hub")
    )
    return best_hubs.selectExpr(
        "node", "group", "hub.node AS other", "hub.group AS other_group"
    )


def _generate_candidate_pairs(
    probe_postings: DataFrame, postings: DataFrame, join_condition: Column
) -> DataFrame:
    """Return distinct pairs of sets that share a prefix n-gram and pass the join condition and positional filter."""
    partners = postings.select("gram", _member_struct().alias("partner"))
    pairs = lookup_join(
        probe_postings,
        partners,
        "gram",
        "inner",
        join_condition & _passes_positional_filter("partner"),
    )
    return pairs.selectExpr(
        "node", "group", "partner.node AS other", "partner.group AS other_group"
    ).distinct()


def _find_group_merges(
    candidates: DataFrame, sets: DataFrame, percent: int, folder: Folder
) -> DataFrame:
    """Verify the candidates and map each ``group`` they connect to a lower group id to its new id, ``merged``."""
    edges = materialize_and_clean_shuffle(
        _linked(
            materialize_and_clean_shuffle(candidates, folder), sets, percent
        ).select("group", "other_group"),
        folder,
    )
    return connected_components(edges, folder).toDF("group", "merged")


def _apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        lookup_join(df, merges, "group")
        .withColumn("group", coalesce("merged", "group"))
        .drop("merged")
    )


def _update_group_assignments(merges: DataFrame, groups: DataFrame) -> DataFrame:
    return union_by_name([_apply_merges(groups, merges), merges.toDF("node", "group")])
