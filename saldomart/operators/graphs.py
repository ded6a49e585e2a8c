"""Graph algorithms that handle arbitrary depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor recomputes at most one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.operators.joins import lookup
from saldomart.storage.scratch import materialize

_JUMPS_PER_PASS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for every node of a forest given as ``(node, parent)``.

    Roots have no row of their own. Each iteration applies pointer jumping several times, advancing
    a node to its current ancestor's farthest known ancestor. Resolved nodes are not rewritten.
    """
    pending = materialize(parents.selectExpr("node", "parent as root", "1 as depth"))
    pending = pending.withColumn("settled", F.lit(False))
    resolved = pending.limit(0)
    while not pending.isEmpty():
        ancestors = pending.unionByName(resolved).toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = lookup(pending, ancestors, "root").selectExpr(
                "node",
                "coalesce(next_root, root) as root",
                "depth + coalesce(next_depth, 0) as depth",
                "coalesce(next_settled, true) as settled",
            )
        updated = materialize(pending)
        resolved = resolved.unionByName(updated.filter("settled"))
        pending = updated.filter("not settled")
    return resolved.drop("settled")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected ``(one, other)`` edges.

    A component is identified by its smallest node; self-loops are ignored. Each iteration hooks
    nodes to their smallest neighbour and contracts the resulting trees into their roots.
    Any two iterations eliminate at least half of the nodes that still have edges.
    """
    edges = materialize(_canonicalize_edges(input_edges))
    components = edges.limit(0).toDF("node", "root")
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("one").alias("node")).agg(
            F.min("other").alias("parent")
        )
        roots = find_roots(parents).drop("depth")
        components = _replace_with_root(components, "root", roots).unionByName(roots)
        contracted = _replace_with_root(
            _replace_with_root(edges, "one", roots), "other", roots
        )
        edges = materialize(_canonicalize_edges(contracted))
    return components.selectExpr(
        "explode(array(node, root)) as node", "root as component"
    ).distinct()


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``(start, end)`` pair connected by one or more edges; cycles are allowed.

    Each iteration doubles the maximum path length covered.
    """
    paths = materialize(edges.select("start", "end").distinct())
    previous_count, current_count = 0, paths.count()
    while current_count > previous_count:
        extended = (
            paths.toDF("start", "via").join(paths.toDF("via", "end"), "via").drop("via")
        )
        paths = materialize(paths.unionByName(extended).distinct())
        previous_count = current_count
        current_count = paths.count()
    return paths


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.filter("one != other")
    return without_loops.selectExpr(
        "greatest(one, other) as one", "least(one, other) as other"
    ).distinct()


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.toDF(column, "_root"), column)
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
