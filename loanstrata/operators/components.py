"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from loanstrata.operators.lookup import LookupTable, fits_broadcast
from loanstrata.sources.scratch import materialize, materialized


@materialized
def least_connected(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its connected component.

    Root nodes are omitted from the output. Edges are rewired by alternating large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until every component is a star.
    The edge count never grows, paths shrink geometrically, and adjacency lists are never collected.
    """
    src_col, dst_col = links.columns
    oriented_edges = links.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(oriented_edges.where(col("high") > col("low")).distinct())
    can_broadcast = fits_broadcast(edges)
    while True:
        edges = materialize(
            _small_star(_large_star(edges, can_broadcast), can_broadcast)
        )
        if edges.where("moved").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, can_broadcast: bool
) -> DataFrame:
    """Add a ``least`` column with the minimum lower neighbour of each edge's ``endpoint_col``, or null if none."""
    return LookupTable(
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "least"),
        endpoint_col,
        can_broadcast,
    ).join(edges)


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if it has one."""
    return _with_min_neighbour(edges, "low", can_broadcast).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Keep each node's edge to its minimum lower neighbour and reconnect its other lower neighbours to that minimum."""
    rewired = _with_min_neighbour(edges, "high", can_broadcast).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
