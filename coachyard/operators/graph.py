"""Graph algorithms. Each iteration doubles the hop range and is materialized to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from coachyard.operators.joins import lookup
from coachyard.operators.mutations import union_all
from coachyard.scratch import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node, given one ``target`` and edge ``cost`` per node.

    Returns ``node``, the final ``target``, the number of ``hops``, the total ``cost`` and ``ends``.
    If ``ends`` is false, the path enters a cycle and its target, hops and cost are undefined.

    Uses pointer jumping: each iteration extends every unresolved path by its target's full path.
    If an iteration resolves nothing, only paths into cycles remain, because any longer terminating
    chain would contain one of the length just tried.
    """
    unresolved = materialize(
        edges.selectExpr(
            "node",
            "target",
            "1L AS hops",
            "CAST(cost AS decimal(30,2)) AS cost",
            "FALSE AS ends",
        )
    )
    resolved: list[DataFrame] = []
    while True:
        target_paths = union_all([unresolved, *resolved]).selectExpr(
            "node AS target", "struct(target, hops, cost, ends) AS onward"
        )
        extended_paths = materialize(
            lookup(unresolved, target_paths, "target").selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "CAST(cost + coalesce(onward.cost, 0) AS decimal(30,2)) AS cost",
                "coalesce(onward.ends, TRUE) AS ends",
            )
        )
        unresolved = extended_paths.where("NOT ends")
        newly_resolved = extended_paths.where("ends")
        if newly_resolved.isEmpty():
            return union_all([unresolved, *resolved])
        resolved.append(newly_resolved)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the lowest node ID in its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count or collects adjacency
    lists: the minimum neighbour is computed by aggregation and joined back.
    """
    edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while True:
        large_star_edges = materialize(
            lookup(
                edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low"
            ).selectExpr(
                "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
            )
        )
        small_star_edges = materialize(
            lookup(large_star_edges, _min_neighbours(large_star_edges), "high")
            .selectExpr(
                "IF(low = lowest, high, low) AS high",
                "lowest AS low",
                "moved OR low <> lowest AS moved",
            )
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        edges = small_star_edges.drop("moved")
        if small_star_edges.where("moved").isEmpty():
            roots = edges.selectExpr("low AS high", "low").distinct()
            return edges.unionByName(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to every other reachable ``destination``.

    Once all distances up to ``max_hops`` are known, any longer shortest path has a prefix of
    exactly that length. Only those frontier paths are extended, by joining them to all known paths.
    """
    distinct_edges = (
        edges.select("origin", "destination").where("origin <> destination").distinct()
    )
    distances = materialize(distinct_edges.withColumn("hops", lit(1)))
    max_hops = 1
    while not (frontier := distances.where(col("hops") == max_hops)).isEmpty():
        extended_paths = lookup(
            frontier.selectExpr("origin", "destination AS via"),
            distances.withColumnRenamed("origin", "via"),
            "via",
            "inner",
        ).selectExpr("origin", "destination", f"hops + {max_hops} AS hops")
        distances = materialize(
            distances.unionByName(extended_paths.where("origin <> destination"))
            .groupBy("origin", "destination")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
    return distances
