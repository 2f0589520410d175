"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The algorithm converges in a logarithmic number of iterations regardless of graph diameter. It uses only `min`
aggregates and joins, so the edges of a high-degree node are never collected in one task.
"""

from pyspark.sql import DataFrame

from farelens.functions.columns import aliased_columns
from farelens.operators.joins import skew_join
from farelens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each `node` to the minimum node of its component, `root`. Roots get no row."""
    directed_edges = edges.filter("a != b").select(
        *aliased_columns(node="greatest(a, b)", root="least(a, b)")
    )
    while True:
        directed_edges = materialize(directed_edges.distinct(), "links")
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = edges.groupBy(*aliased_columns(root="node")).agg(
        *aliased_columns(least="min(root)")
    )
    return skew_join(edges, min_neighbours, ["root"], "left").select(
        "node", *aliased_columns(root="coalesce(least, root)")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(*aliased_columns(least="min(root)"))
    return skew_join(edges, min_neighbours, ["node"]).select(
        *aliased_columns(node="if(root = least, node, root)", root="least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    violation_flags = endpoints.groupBy("end").agg(
        *aliased_columns(tangled="bool_or(points) AND count(*) > 1")
    )
    return violation_flags.filter("tangled").isEmpty()
