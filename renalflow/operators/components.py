"""Connected components of members that share links, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from renalflow.operators.joins import skew_join
from renalflow.session import checkpointed


def connected_components(memberships: DataFrame) -> DataFrame:
    """Given (`member`, `link`) rows, assign each member its component's minimum as `group_id`.

    Null links create no edges. Members sharing a link are connected to their minimum rather than
    pairwise, so edges never outnumber memberships. The graph is then reduced to stars with the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which takes O(log n) iterations for a chain of length n.
    """
    memberships = checkpointed(memberships.filter("member IS NOT NULL").distinct())
    linked_df = memberships.filter("link IS NOT NULL")
    min_members = linked_df.groupBy("link").agg(F.min("member").alias("low"))
    edges = skew_join(linked_df, min_members, ["link"]).selectExpr(
        "member AS high", "low"
    )
    edges = checkpointed(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    members = memberships.selectExpr("member AS high").distinct()
    components = members.join(edges, "high", "left")
    return components.selectExpr("high AS member", "coalesce(low, high) AS group_id")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = skew_join(edges, min_neighbours, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its lower neighbours to the smallest of them."""
    joined_df = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a lower neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (member, hangs)")
    degrees = endpoints.groupBy("member").agg(
        expr("bool_or(hangs) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
