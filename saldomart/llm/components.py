"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only the minimum neighbour of each node, which is aggregated before the shuffle and
joined back with a salted join. This handles skewed graphs where one component holds most nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.llm.groups import with_group_aggregates
from saldomart.storage.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of ``one, other`` edges.

    Each output row maps a node (``one``) to the minimum node of its component (``other``), which
    has no row of its own. The number of steps is logarithmic in practice, and each step is
    materialized to shared storage.
    """
    edges_df = _materialize_edges(
        pairs_df.selectExpr("greatest(one, other)", "least(one, other)")
    )
    while not _is_star_forest(edges_df):
        # Large-star: link each node's larger neighbours to the minimum of it and its neighbours.
        larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
            "other > one"
        )
        edges_df = _materialize_edges(
            larger_neighbours_df.selectExpr("other", "least(one, smallest)")
        )
        # Small-star: link each node and its smaller neighbours to its minimum neighbour.
        source_expr = "if(other = smallest, one, other)"
        edges_df = _materialize_edges(
            _with_min_neighbour(edges_df).selectExpr(source_expr, "smallest")
        )
    return edges_df


def _materialize_edges(pairs_df: DataFrame) -> DataFrame:
    return materialize(pairs_df.toDF("one", "other").filter("one != other").distinct())


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, one, other, other, one) as (one, other)")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(edges_df, "one", "other", smallest=F.min("other"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    is_intermediate = F.expr("min(other) < one and count(*) > 1 as in_between")
    return (
        _symmetrize_edges(edges_df)
        .groupBy("one")
        .agg(is_intermediate)
        .filter("in_between")
        .isEmpty()
    )
