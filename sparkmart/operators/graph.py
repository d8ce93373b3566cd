"""Graph algorithms implemented as iterative joins.

Each runs to convergence, with no limit on path length. Every iteration is materialized to shared storage,
which keeps query plans small and limits recomputation after an executor failure to part of one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.partitioning import hint_no_broadcast, spread
from sparkmart.workspace import materialize, materialize_and_count


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve (``node``, ``parent``, ``hops``) edges to (``node``, ``root``, ``hops`` summed along the path).

    Every parent must also appear as a node, and roots have a null parent. Nodes that lead into a cycle get a null root
    and null hops. Pointer jumping doubles the jump length each iteration, so a chain of n nodes takes log2(n) of them.
    """
    is_root = F.col("parent").isNull()
    pointers, unresolved_count = materialize_and_count(
        edges.select(
            "node",
            F.coalesce("parent", "node").alias("ahead"),
            F.when(is_root, 0).otherwise(F.col("hops")).cast("long").alias("hops"),
            is_root.alias("arrived"),
        ),
        ~F.col("arrived"),
    )
    resolved = pointers.filter("arrived")
    while unresolved_count:
        unresolved = pointers.filter(~F.col("arrived"))
        ancestors = resolved.unionByName(unresolved).select(
            F.col("node").alias("ahead"),
            F.struct("ahead", "hops", "arrived").alias("onward"),
        )
        next_pointers = unresolved.join(ancestors, "ahead").select(
            "node",
            "onward.ahead",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
            "onward.arrived",
        )
        pointers, remaining_count = materialize_and_count(
            next_pointers, ~F.col("arrived")
        )
        resolved = resolved.unionByName(pointers.filter("arrived"))
        if remaining_count == unresolved_count:
            break
        unresolved_count = remaining_count

    node_roots = resolved.select("node", F.col("ahead").alias("root"), "hops")
    return node_roots.unionByName(
        pointers.filter(~F.col("arrived")).select("node"), allowMissingColumns=True
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) labels for undirected edges (``a``, ``b``) between distinct nodes.

    Each iteration merges every node into the neighbour with the smallest hash, itself included. Reseeding the hash
    contracts any graph, even a long chain, by a constant fraction per iteration (Boegeholz et al., "In-database
    connected component analysis", 2020). Each component is labelled with the ID of one of its nodes.
    """
    merge_maps = []
    while True:
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        edges, edge_count = materialize_and_count(
            non_loop_edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if merge_maps and not edge_count:
            break
        merge_map = materialize(_select_merge_targets(edges, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(merge_map.toDF(endpoint, "into"), endpoint)
                .withColumn(endpoint, F.col("into"))
                .drop("into")
            )

    labels = merge_maps.pop().toDF("node", "component")
    for merge_map in reversed(merge_maps):
        joined = merge_map.join(labels.toDF("into", "component"), "into", "left")
        labels = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("into"),
        F.least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("into", "rank").alias("into"))


def compute_hop_distances(memberships: DataFrame) -> DataFrame:
    """Return the shortest path length between all pairs of connected nodes, as (``source``, ``node``, ``hops``).

    ``memberships`` holds distinct (``node``, ``hub``) rows, and nodes are adjacent if they share a hub. The
    breadth-first search alternates between nodes and hubs, so a hub is expanded once per source rather than once
    per edge. The output is inherently quadratic in component size.
    """
    memberships = materialize(_drop_redundant_hubs(memberships))

    frontier = memberships.select(F.col("node").alias("source"), "node").distinct()
    prev_frontier, levels = frontier.limit(0), []
    for hops in count(1):
        hubs = spread(
            frontier.join(memberships, "node").select("source", "hub"), "source"
        ).distinct()
        reached = hubs.join(memberships, "hub").select("source", "node").distinct()
        # In an undirected graph, a visited neighbour can only be in the current or previous frontier.
        unvisited = reached.join(
            hint_no_broadcast(frontier.unionByName(prev_frontier)),
            ["source", "node"],
            "left_anti",
        )
        prev_frontier = frontier
        frontier, frontier_size = materialize_and_count(unvisited)
        levels.append(frontier.withColumn("hops", F.lit(hops)))
        if not frontier_size:
            return reduce(DataFrame.unionByName, levels)


def _drop_redundant_hubs(memberships: DataFrame) -> DataFrame:
    """Drop single-node hubs and deduplicate two-node hubs that connect the same pair, as they add no edges."""
    hubs = (
        memberships.groupBy("hub")
        .agg(F.count("*"), F.min("node"), F.max("node"))
        .toDF("hub", "size", "a", "b")
    )
    dedup_key = ("a", "b", F.when(F.col("size") > 2, F.col("hub")).alias("larger_hub"))
    unique_hubs = (
        hubs.filter(F.col("size") > 1)
        .groupBy(*dedup_key)
        .agg(F.min("hub").alias("hub"))
    )
    return memberships.join(unique_hubs, "hub", "left_semi")
