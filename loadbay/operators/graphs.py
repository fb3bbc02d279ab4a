"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame

from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import skew_join
from loadbay.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the lowest node in its component.

    Edges must be distinct, with `high` > `low`. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and a path of length n converges in O(log n) iterations.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return aggregate_by_key(edges, ["high"], "min(low) AS lowest").withColumnRenamed(
        "high", key_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), ["low"], ["high"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other lower neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), ["high"], ["low"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf attached directly to a root."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (hangs, node)")
    nodes = aggregate_by_key(
        endpoints, ["node"], "max(hangs) AS hangs", "count(*) AS degree"
    )
    return nodes.where("hangs = 1 AND degree > 1").isEmpty()
