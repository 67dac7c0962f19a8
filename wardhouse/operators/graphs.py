"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared scratch storage, which truncates the query plan and tolerates executor loss.
Only the final result is retained, in ``output_folder`` if one is given.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from wardhouse.operators.joins import lookup_join, union_by_name
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import materialize, create_scratch_folder

_JUMPS_PER_PASS = 3


def find_roots(parents: DataFrame, output_folder: Folder | None = None) -> DataFrame:
    """Find the root of each node in a forest using pointer jumping.

    In each iteration, unresolved nodes follow the previous iteration's pointers, which quadruples the distance
    covered. Resolved nodes are not rewritten.

    Args:
        parents: one (``node``, ``parent``) row for each node that has a parent. Must be acyclic.

    Returns:
        ``node``, ``root`` and ``depth`` (the number of edges between them) for each input node.
    """
    with create_scratch_folder(parents.sparkSession, "roots") as scratch:
        return materialize(_resolve_roots(parents, scratch), output_folder)


def _resolve_roots(parents: DataFrame, scratch: Folder) -> DataFrame:
    initial = parents.select(
        "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
    )
    current = materialize(initial.withColumn("done", lit(False)), scratch)
    resolved_dfs = []
    while not (unresolved := current.filter(~col("done"))).isEmpty():
        resolved_dfs.append(current.filter("done"))
        pointers = union_by_name([*resolved_dfs, unresolved])
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _advance_pointers(unresolved, pointers)
        current = materialize(unresolved, scratch)
    return union_by_name([*resolved_dfs, current]).drop("done")


def _advance_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each node's pointer with its target's pointer. A target without a pointer is a root."""
    next_hops = pointers.select(
        struct("root", "depth", "done").alias("onward"), col("node").alias("root")
    )
    return lookup_join(nodes, next_hops, "root").select(
        "node",
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.done", lit(True)).alias("done"),
    )


def connected_components(
    edges: DataFrame, output_folder: Folder | None = None
) -> DataFrame:
    """Compute the connected components of an undirected graph.

    Each iteration links every node to its smallest neighbor with a lower ID, contracts the resulting trees to their
    roots, and keeps the edges between different trees. The number of trees at least halves every two iterations.

    Args:
        edges: two columns of non-null node IDs, in either order. Duplicate edges and self-loops are allowed.

    Returns:
        ``node`` and ``component`` (the minimum node ID in its component). Each component's minimum node is omitted.
    """
    with create_scratch_folder(edges.sparkSession, "components") as scratch:
        edges = materialize(_normalize_edges(edges, *edges.columns), scratch)
        components = edges.toDF("node", "component").limit(0)
        while not edges.isEmpty():
            parents = edges.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("parent")
            )
            roots = _resolve_roots(parents, scratch).select("node", "root")
            components = union_by_name(
                [
                    _replace_with_root(components, "component", roots),
                    roots.toDF("node", "component"),
                ]
            )
            contracted_edges = _replace_with_root(
                _replace_with_root(edges, "high", roots), "low", roots
            )
            edges = materialize(
                _normalize_edges(contracted_edges, "high", "low"), scratch
            )
        return materialize(components, output_folder)


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).distinct()


def _replace_with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF(node_col, "root"), node_col)
    return joined.withColumn(node_col, coalesce("root", node_col)).drop("root")
