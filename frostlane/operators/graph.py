"""Connected components and shortest paths using iterative joins.

Each iteration is checkpointed to the shared scratch directory, so query plans stay short and a
lost executor costs at most one iteration. Both algorithms run to convergence, with no limit on
the number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.operators.keyed import join_aggregate
from frostlane.sources.scratch import Scratch


def connected_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Label each node with its connected `component` and that component's `size`.

    The graph consists of `nodes_df(node)` and the undirected edges `links_df(a, b)`. A component's
    id is its lowest node. Uses the alternating large-star and small-star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): edges are redirected towards lower
    nodes until every component is a star. This takes few iterations even for a long chain, and
    the number of edges never grows.
    """
    scratch = Scratch(nodes_df.sparkSession, "components")
    edges_df = links_df.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    edges_df = scratch.save(edges_df.distinct())
    while True:
        # Converged when all components are stars: any node with a lower neighbour has degree 1.
        neighbours_df, unconverged_count = scratch.save_counting(
            _summarize_neighbours(edges_df), "degree > 1"
        )
        if not unconverged_count:
            break
        edges_df = scratch.save(_small_star(_large_star(edges_df, neighbours_df)))
    components_df = edges_df.withColumnRenamed("lower", "component")
    sizes_df = components_df.groupBy("component").agg((F.count("*") + 1).alias("size"))
    labelled_df = nodes_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return join_aggregate(labelled_df, sizes_df, "component", "left").select(
        "node", "component", F.coalesce("size", F.lit(1)).alias("size")
    )


def _summarize_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the `lowest` neighbour and the `degree` of every node that has a lower neighbour."""
    adjacency_df = edges_df.selectExpr(
        "stack(2, node, lower, lower, node) AS (node, neighbour)"
    )
    return (
        adjacency_df.groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
        .where("lowest < node")
    )


def _large_star(edges_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if it is lower."""
    joined_df = edges_df.join(
        neighbours_df.withColumnRenamed("node", "lower"), "lower", "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, lower) AS lower")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect every node and its lower neighbours to the lowest of those neighbours."""
    joined_df = join_aggregate(
        edges_df, edges_df.groupBy("node").agg(F.min("lower").alias("lowest")), "node"
    )
    redirected_df = joined_df.selectExpr(
        "if(lower = lowest, node, lower) AS node", "lowest AS lower"
    )
    return redirected_df.distinct()


def shortest_paths(sources_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Compute the minimum `cost` from each of `sources_df(source)` to every reachable `node`.

    `edges_df(tail, head, weight)` holds directed edges with positive integer weights. `hops` is
    the fewest edges among the minimum-cost paths. Each iteration extends only the paths that the
    previous one improved.
    """
    scratch = Scratch(sources_df.sparkSession, "paths")
    initial_df = sources_df.selectExpr(
        "source", "source AS node", "0L AS cost", "0 AS hops", "true AS new"
    )
    paths_df, improved_count = scratch.save_counting(initial_df, "new")
    while improved_count:
        frontier_edges_df = paths_df.where("new").join(
            edges_df, F.col("node") == F.col("tail")
        )
        extended_df = frontier_edges_df.selectExpr(
            "source", "head AS node", "cost + weight AS cost", "hops + 1 AS hops", "new"
        )
        # False sorts first, so a path that ties with the existing one is not marked as new.
        candidates_df = paths_df.withColumn("new", F.lit(False)).unionByName(
            extended_df
        )
        shortest_df = candidates_df.groupBy("source", "node").agg(
            F.min(F.struct("cost", "hops", "new")).alias("path")
        )
        paths_df, improved_count = scratch.save_counting(
            shortest_df.select("source", "node", "path.*"), "new"
        )
    return paths_df.drop("new")
