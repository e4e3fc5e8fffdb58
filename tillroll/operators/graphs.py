"""Root resolution and connected components in a logarithmic number of passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize, materialized

_JUMPS_PER_PASS = 3


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Follow ``node`` -> ``target`` pointers to each node's root, a node with no outgoing edge.

    Takes one row per node and returns ``node``, ``root`` and ``hops``; the last two are null if the path
    leads into a cycle. Each jump reuses the path already resolved for its target (pointer jumping), so the
    distance covered grows exponentially with each pass. The unresolved node nearest to a root always
    resolves, so a pass that resolves none means that all remaining paths lead into cycles.
    """
    paths = pointers.selectExpr("node", "target", "1L AS hops", "false AS finished")
    n_unresolved, prev_n_unresolved = -1, None
    while n_unresolved not in (0, prev_n_unresolved):
        target_paths = paths.selectExpr(
            "node AS target", "struct(target, hops, finished) AS onward"
        )
        active_paths = paths.filter("NOT finished")
        for _ in range(_JUMPS_PER_PASS):
            active_paths = lookup(
                active_paths, target_paths, "target", "left"
            ).selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.finished, true) AS finished",
            )
        paths = materialize(paths.filter("finished").unionByName(active_paths))
        n_unresolved, prev_n_unresolved = (
            paths.filter("NOT finished").count(),
            n_unresolved,
        )
    return paths.selectExpr(
        "node", "if(finished, target, NULL) AS root", "if(finished, hops, NULL) AS hops"
    )


@materialized
def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with the minimum node in its component, given undirected edges ``a``-``b``.

    Returns ``node`` and ``component`` for every node except each component's minimum, which is its own label.
    In each iteration every node points to its minimum neighbour, the resulting trees are contracted to their
    roots, and only edges between different trees remain. Two iterations at least halve the number of nodes
    that still have edges.
    """
    links = _normalize_edges(links)
    labels = links.selectExpr("a AS node", "b AS component").limit(0)
    while not links.isEmpty():
        pointers = links.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
        roots = resolve_roots(pointers).select("node", "root")
        labels = _relabel(labels, "component", roots).unionByName(
            roots.toDF("node", "component")
        )
        links = _normalize_edges(_relabel(_relabel(links, "a", roots), "b", roots))
    return labels.select("node", "component")


def build_group_edges(
    members: DataFrame, group_column: str, node_column: str
) -> DataFrame:
    """Connect the nodes of each group with one edge from every member to the group's minimum node."""
    min_nodes = members.groupBy(group_column).agg(F.min(node_column).alias("b"))
    return lookup(members, min_nodes, group_column).select(
        col(node_column).alias("a"), "b"
    )


def _normalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    oriented = links.filter("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize(oriented.distinct())


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")
