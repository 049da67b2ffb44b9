"""Connected components and nearest-source search, implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, which keeps query plans short and limits the cost of
a lost executor to one iteration. Both algorithms run until convergence, with no iteration limit.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tradewind.operators.joins import skew_join
from tradewind.session import Materializer, materialize, scratch


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges ``(node, neighbor)`` in both directions, excluding self-loops."""
    reversed_edge = struct(col("neighbor").alias("node"), col("node").alias("neighbor"))
    non_loop_edges = edges.filter(col("node") != col("neighbor"))
    return non_loop_edges.select(
        inline(array(struct("node", "neighbor"), reversed_edge))
    ).distinct()


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Assign a ``component`` label to each node connected by the undirected edges ``(node, neighbor)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each iteration, every node
    merges into the node with the lowest hash among itself and its neighbors. The graph shrinks by a constant
    fraction per iteration in expectation, so even long chains need a logarithmic number of iterations.

    If given, ``small_graph_solver`` replaces the final iterations: it labels the remaining graph once an
    iteration leaves at most ``max_solver_edges`` edges.
    """
    with scratch(edges.sparkSession) as checkpoint:
        remaining_edges = checkpoint(symmetrize_edges(edges))
        merge_mappings: list[DataFrame] = []
        while (edge_count := remaining_edges.count()) > (
            max_solver_edges if small_graph_solver and merge_mappings else 0
        ):
            merge_mappings.append(
                _choose_merge_targets(remaining_edges, pass_no=len(merge_mappings))
            )
            remaining_edges = checkpoint(
                _contract_edges(remaining_edges, merge_mappings[-1])
            )

        labels = (
            small_graph_solver(remaining_edges)
            if edge_count
            else remaining_edges.select(
                "node", col("neighbor").alias("component")
            ).limit(0)
        )
        for merge_mapping in reversed(merge_mappings):
            resolved = skew_join(
                merge_mapping,
                labels.withColumnRenamed("node", "target"),
                ["target"],
                "left",
            )
            labels = resolved.select(
                "node", coalesce("component", "target").alias("component")
            )
        return materialize(labels)


def find_nearest_sources(
    sources: DataFrame,
    edges: DataFrame,
    hub_members: DataFrame,
    propagate_via_hubs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` (smallest on ties) for each reachable node.

    ``edges`` must be materialized and symmetric. ``hub_members`` have additional implicit edges, across
    which ``propagate_via_hubs`` propagates distances. Chains are first compressed by pointer doubling, so the
    search takes one iteration per junction rather than per edge. Edges into settled nodes are pruned periodically.
    """
    hops = col("hops")
    with scratch(edges.sparkSession) as checkpoint:
        distances = checkpoint(
            sources.select(
                "node", lit(0).alias("hops"), col("node").alias("source")
            ).distinct()
        )
        walks = _walks_to_junctions(
            edges,
            distances.select("node").union(hub_members.select("node")),
            checkpoint,
        )
        junction_walks, frontier = walks.filter(~col("in_chain")), distances
        for pass_no in count(1):
            if (min_hops := frontier.agg(F.min(hops)).first()[0]) is None:
                break
            if pass_no >= 4 and pass_no.bit_count() == 1:
                junction_walks = checkpoint(
                    skew_join(
                        junction_walks,
                        distances.filter(hops <= min_hops),
                        ["node"],
                        "left_anti",
                    )
                )
            candidates = (
                _propagate_distances(junction_walks, frontier)
                .unionByName(propagate_via_hubs(frontier))
                .withColumn("is_news", lit(True))
            )
            nearest = checkpoint(
                _select_nearest_source(
                    candidates.unionByName(distances.withColumn("is_news", lit(False)))
                )
            )
            distances, frontier = nearest.drop("is_news"), nearest.filter(
                "is_news"
            ).drop("is_news")
        return materialize(
            distances.unionByName(
                _select_nearest_source(
                    _propagate_distances(walks.filter("in_chain"), distances)
                )
            )
        )


def _propagate_distances(walks: DataFrame, distances: DataFrame) -> DataFrame:
    """Compute candidate distances by adding each walk's length to the distance of its end node."""
    joined = skew_join(walks, distances.withColumnRenamed("node", "end"), ["end"])
    return joined.select("node", (col("hops") + col("length")).alias("hops"), "source")


def _select_nearest_source(candidates: DataFrame) -> DataFrame:
    nearest = F.min(struct(*candidates.drop("node").columns)).alias("best")
    return candidates.groupBy("node").agg(nearest).select("node", "best.*")


def _walks_to_junctions(
    edges: DataFrame, junctions: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Follow each edge of a ``node`` to the first junction, and return that walk's ``end`` and ``length``.

    A node is ``in_chain`` unless its degree exceeds two or it is in ``junctions``. Each iteration
    doubles the length of the active walks. Walks into a dead end or a cycle without junctions are dropped.
    """
    neighbor_bounds = array(F.min("neighbor"), F.max("neighbor")).alias("both")
    node_stats = edges.groupBy("node").agg(neighbor_bounds, F.count("*").alias("n"))
    chain_nodes = checkpoint(
        node_stats.filter(col("n") <= 2)
        .join(junctions.distinct(), "node", "left_anti")
        .select("node", "both")
    )
    neighbors = col("both")
    start_edges = skew_join(edges, chain_nodes, ["node"], "left").select(
        "node", "neighbor", neighbors.isNotNull().alias("in_chain")
    )
    first_hops = skew_join(
        start_edges,
        chain_nodes.withColumnRenamed("node", "neighbor"),
        ["neighbor"],
        "left",
    )
    walks = first_hops.filter(
        neighbors.isNull() | (neighbors[0] != neighbors[1])
    ).select(
        *start_edges.columns,
        col("neighbor").alias("end"),
        get(array_remove(neighbors, col("node")), 0).alias("onward"),
        lit(1).alias("length"),
    )

    walks, previous_count = checkpoint(walks), None
    while (
        active_count := (
            active_walks := walks.filter(col("onward").isNotNull())
        ).count()
    ) not in (0, previous_count):
        suffix = struct("end", "onward", "length").alias("rest")
        continuations = walks.select(
            col("node").alias("end"), col("neighbor").alias("onward"), suffix
        )
        length = (col("length") + col("rest.length")).alias("length")
        extended_walks = active_walks.join(continuations, ["end", "onward"]).select(
            *start_edges.columns, "rest.end", "rest.onward", length
        )
        walks = checkpoint(walks.filter(col("onward").isNull()).union(extended_walks))
        previous_count = active_count
    return walks.filter(col("onward").isNull()).select(
        "node", "end", "length", "in_chain"
    )


def _choose_merge_targets(edges: DataFrame, pass_no: int) -> DataFrame:
    node_rank, neighbor_rank = (
        struct(
            xxhash64(lit(pass_no), endpoint).alias("rank"), col(endpoint).alias("name")
        )
        for endpoint in ("node", "neighbor")
    )
    return edges.groupBy("node").agg(
        F.min(least(node_rank, neighbor_rank))["name"].alias("target")
    )


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their merge targets by relabeling one endpoint and reversing the edge, twice."""
    for _ in range(2):
        joined = skew_join(edges, merge_mapping, ["node"])
        edges = joined.select(
            col("neighbor").alias("node"), col("target").alias("neighbor")
        )
    return edges.filter(col("node") != col("neighbor")).distinct()
