"""Graph algorithms implemented as iterative joins. Each takes O(log n) iterations for a graph of size n.

Every iteration is staged, which truncates lineage, survives executor loss and lets Spark choose join
strategies from actual sizes and split skewed keys. Adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.workspace import stage


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` for each pair of distinct nodes connected by directed `source`, `target` edges.

    Only nodes with incoming edges can be intermediate nodes, so the transitive closure is built for those alone.
    Each iteration extends the paths of exactly n hops by all known paths of up to n hops, reaching 2n.
    """
    direct_paths = stage(_keep_shortest_paths(edges.withColumn("hops", F.lit(1))))
    inner_edges = direct_paths.join(
        direct_paths.selectExpr("target AS source").distinct(), "source", "left_semi"
    )
    paths, max_hops = stage(inner_edges), 1
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        paths = stage(
            _keep_shortest_paths(paths.unionByName(_extend_paths(frontier, paths)))
        )
        max_hops = 2 * max_hops
    return _keep_shortest_paths(
        direct_paths.unionByName(_extend_paths(direct_paths, paths))
    )


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    joined = prefixes.toDF("source", "via", "head").join(
        suffixes.toDF("via", "target", "tail"), "via"
    )
    return joined.selectExpr("source", "target", "head + tail AS hops")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.min("hops").alias("hops"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of undirected `source`, `target` edges with a `component`, identified by one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its lowest-ranked
    neighbour until no edges remain. Each node ordering is used for two iterations, enough to contract a star of
    any size. A new random ordering is then drawn, which keeps long chains shrinking by a constant factor.
    """
    edges = stage(edges.select("source", "target").distinct())
    mappings = [stage(_find_merge_targets(edges, draw=0))]
    while not (edges := stage(_contract_edges(edges, mappings[-1]))).isEmpty():
        mappings.append(stage(_find_merge_targets(edges, draw=len(mappings) // 2)))

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _find_merge_targets(edges: DataFrame, draw: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, itself included. `draw` seeds the ranks; 0 uses natural order."""
    ranks = [
        F.xxhash64(F.lit(draw), name) if draw else F.lit(0) for name in edges.columns
    ]
    endpoints = [
        F.struct(rank.alias("rank"), F.col(name).alias("end"))
        for rank, name in zip(ranks, edges.columns)
    ]
    candidates = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("source", "a"), "source").join(
        mapping.toDF("target", "b"), "target"
    )
    return (
        remapped.filter("a <> b")
        .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
        .distinct()
    )


def find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes marked `reached` and all nodes reachable from them.

    `nodes` must be acyclic and have the columns `node`, `successor` (one node or null) and `reached`. Uses
    pointer jumping: each iteration marks the successors of reached nodes, then doubles the span of every link.
    """
    nodes = stage(nodes.select("node", "successor", "reached"))
    while True:
        successors = nodes.filter("reached").selectExpr("successor AS node")
        newly_reached = nodes.filter("NOT reached").join(
            successors, "node", "left_semi"
        )
        if newly_reached.isEmpty():
            return nodes.filter("reached").select("node")
        nodes = stage(
            nodes.join(
                newly_reached.selectExpr("node", "true AS found"), "node", "left"
            )
            .join(
                nodes.selectExpr("node AS successor", "successor AS beyond"),
                "successor",
                "left",
            )
            .selectExpr(
                "node", "beyond AS successor", "reached OR found IS NOT NULL AS reached"
            )
        )
