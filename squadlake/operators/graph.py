"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is checkpointed to shared storage, which truncates the lineage and means a lost
executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.operators.frames import with_group_totals
from squadlake.session import checkpointed_with_totals, written_out


def _materialize_iteration(df: DataFrame, is_active: Column) -> tuple[DataFrame, int]:
    checkpoint_df, metrics = checkpointed_with_totals(
        df, written_out, unsettled=F.count_if(is_active)
    )
    return checkpoint_df, metrics["unsettled"]


def _symmetric_edges_sql(src: str, dst: str) -> str:
    template = "named_struct('node', {}, 'other', {})"
    return f"inline(array({template.format(src, dst)}, {template.format(dst, src)}))"


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.selectExpr(_symmetric_edges_sql("node", "root"))
    return (
        with_group_totals(neighbours, ["node"], least=F.min("other"))
        .filter("other > node")
        .selectExpr(
            "other AS node", "least(least, node) AS root", "least < node AS moved"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_totals(edges, ["node"], least=F.min("root"))
        .selectExpr(
            "IF(root = least, node, root) AS child",
            "least",
            "moved OR root <> least AS moved",
        )
        .groupBy(F.col("child").alias("node"), F.col("least").alias("root"))
        .agg(F.bool_or("moved").alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, as ``root``.

    ``edges`` must have two columns. The roots themselves are omitted from the result. Uses the
    alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), in which the number of edges never grows.
    """
    edges = edges.toDF("a", "b").filter("a <> b")
    edges, n_active = _materialize_iteration(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root"), F.lit(True)
    )
    while n_active:
        edges, n_active = _materialize_iteration(
            _small_star(_large_star(edges)), F.col("moved")
        )
    return edges.select("node", "root")


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve chains of ``(node, target)`` pointers, at most one per node, by pointer jumping.

    Returns each ``node`` with its final ``target`` and the number of ``hops``, both null if its
    path leads into a cycle. Each iteration doubles the distance covered. An acyclic path resolves
    within one iteration of the paths half its length, so once an iteration resolves no paths, all
    remaining ones lead into cycles.
    """
    paths, n_active = _materialize_iteration(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS ended"),
        ~F.col("ended"),
    )
    prev_n_active = None
    while n_active not in (0, prev_n_active):
        next_hops = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended_paths = paths.join(next_hops, "target", "left").selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        prev_n_active = n_active
        paths, n_active = _materialize_iteration(extended_paths, ~F.col("ended"))
    return paths.selectExpr(
        "node", "IF(ended, target, NULL) AS target", "IF(ended, hops, NULL) AS hops"
    )
