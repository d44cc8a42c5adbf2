"""Connected components via alternating large-star/small-star (Kiveris et al., 2014), in logarithmically many rounds."""

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, project
from halfspace.operators.skew import prepare_skew_join
from halfspace.sources.scratch import materialize_iteration


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``least``) and an ``is_leaf`` flag for each node that has a smaller neighbour."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
    return aggregate(
        endpoints, ["node"], least="min(smaller)", is_leaf="count(*) = 1"
    ).filter("least IS NOT NULL")


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = prepare_skew_join(
        project(neighbourhoods, "least", low="node"), "low"
    )
    return project(
        edges.join(min_neighbours, "low", "left"), "high", low="coalesce(least, low)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = prepare_skew_join(
        aggregate(edges, ["high"], least="min(low)"), "high"
    )
    return project(
        edges.join(min_neighbours, "high"),
        high="if(low = least, high, low)",
        low="least",
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node id reachable from it. Component roots are omitted.

    ``edges`` has two columns of node ids. Edges of high-degree nodes are aggregated map-side and their skewed joins
    can be split, so no task holds an entire component.
    """
    edges = edges.toDF("one", "other").filter("one != other")
    edges = project(
        edges, high="greatest(one, other)", low="least(one, other)"
    ).distinct()
    while True:
        edges = materialize_iteration(edges)
        neighbourhoods = materialize_iteration(_neighbourhoods(edges))
        if neighbourhoods.filter("NOT is_leaf").count() == 0:
            return project(neighbourhoods, "node", component="least")
        edges = _small_star(_large_star(edges, neighbourhoods))
