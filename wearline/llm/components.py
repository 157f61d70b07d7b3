"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum with map-side aggregation, followed by a join that Spark can split on skew. A node's
neighbours are never collected in one place, and the number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame

from wearline.llm.execution import Materializer
from wearline.operators.joins import join_skewed
from wearline.operators.relational import aggregate


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return join_skewed(
        edges_df,
        aggregate(edges_df, ["node"], "min(least(node, other)) AS smallest"),
        ["node"],
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "other > node"
    )
    return larger_neighbours_df.selectExpr("other AS node", "smallest AS other")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired_df = _with_min_neighbour(edges_df).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return rewired_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    neighbour_bounds_df = aggregate(
        _symmetrize_edges(edges_df),
        ["node"],
        "min(other) AS smallest",
        "max(other) AS largest",
    )
    return neighbour_bounds_df.filter(
        "smallest < node AND smallest < largest"
    ).isEmpty()


def connected_components(
    input_edges_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Map each node (``doc_id``) to the smallest id in its component (``component_id``), omitting that root node.

    Each input edge has a ``node`` and a smaller ``other``.
    """
    edges_df = materializer(input_edges_df)
    while not _is_star_forest(edges_df):
        edges_df = materializer(_small_star(materializer(_large_star(edges_df))))
    return edges_df.selectExpr("node AS doc_id", "other AS component_id").distinct()
