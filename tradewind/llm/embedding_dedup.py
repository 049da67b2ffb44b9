"""Near-duplicate embedding detection using the connected components and node degrees of a neighbor graph."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tradewind.llm.components import (
    label_components,
    map_block_pairs,
    reduce_to_star_edges,
)
from tradewind.llm.nn_descent import NNDescentConfig, NeighborGraph, run_nn_descent
from tradewind.llm.tasks import Columns, to_list_array, map_columns
from tradewind.llm.vectors import normalize_vectors, to_padded_matrix, prepare_vectors
from tradewind.operators.graph import symmetrize_edges
from tradewind.operators.joins import skew_join, union_all
from tradewind.session import Materializer, materialize, scratch

_TILE_ROWS = 1024
# Tolerance for angle bounds, since arccos amplifies the rounding error of a cosine near 1.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateResult:
    """``rows`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept``; ``recall`` is the estimated recall."""

    rows: DataFrame
    recall: float


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    descent: NNDescentConfig = NNDescentConfig(),
) -> NearDuplicateResult:
    """Group vectors by an approximate search for pairs with cosine similarity of at least ``threshold``.

    Returns one row per id. Each connected component is labeled with its smallest id, and that vector is
    marked as kept. Similarity is computed in double precision. Identical vectors share one graph node and
    count as neighbors of each other. Vectors without a direction have no edges, and shorter vectors are
    zero-padded; see ``prepare_vectors`` for how id edge cases are handled.
    """
    with scratch(embeddings.sparkSession) as persist:
        vectors = persist(prepare_vectors(embeddings))
        valid_vectors = vectors.filter(col("vector").isNotNull())
        nodes = persist(
            valid_vectors.groupBy("vector").agg(
                F.min("vec_id").alias("node"), count("*").alias("copies")
            )
        )
        dimensions = nodes.agg(F.max(size("vector"))).first()[0]
        if dimensions is None:
            labeled_nodes, recall = (
                nodes.withColumns({"name": col("node"), "links": lit(0)}),
                1.0,
            )
        else:
            for graph in run_nn_descent(nodes, dimensions, threshold, descent, persist):
                labeled_nodes = _compute_components_and_degrees(
                    graph, dimensions, threshold, persist
                )
                if (recall := _estimate_recall(graph, labeled_nodes)) >= descent.recall:
                    break

        component_id = coalesce("name", "node", "vec_id")
        result = skew_join(vectors, labeled_nodes, ["vector"], "left").select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
        return NearDuplicateResult(materialize(result), recall)


def _compute_components_and_degrees(
    graph: NeighborGraph, dimensions: int, threshold: float, persist: Materializer
) -> DataFrame:
    """Add each node's component id (``name``) and degree (``links``).

    An edge with an unsaturated endpoint is read from that endpoint's neighbor list, so only edges between
    saturated nodes need separate counting. Saturated nodes already connected by NN-Descent form a cluster,
    and edges between clusters merge their components.
    """
    labels = label_components(graph.bridges)
    known_edges = symmetrize_edges(
        graph.nodes.filter(~col("saturated")).select(
            "node", explode("links").alias("neighbor")
        )
    )
    weights = graph.nodes.select(
        col("node").alias("neighbor"), col("copies").alias("links")
    )
    edge_counts = skew_join(known_edges, weights, ["neighbor"]).select("node", "links")
    if not (saturated_nodes := graph.nodes.filter("saturated")).isEmpty():
        members, clusters = _crowds(
            saturated_nodes.join(labels, "node"), dimensions, persist
        )
        edge_counts = edge_counts.union(
            _count_intra_cluster_edges(members, dimensions, threshold)
        )
        candidates = persist(
            _find_candidate_clusters(clusters, clusters, dimensions, threshold, persist)
            .select("component")
            .distinct()
        )
        if not candidates.isEmpty():
            members, clusters = (
                skew_join(df, candidates, ["component"]) for df in (members, clusters)
            )
            inter_cluster_edges = persist(
                _count_inter_cluster_edges(
                    members, clusters, dimensions, threshold, persist
                )
            )
            edge_counts = edge_counts.union(inter_cluster_edges.select("node", "links"))
            labels = label_components(
                graph.bridges.union(inter_cluster_edges.select("node", "neighbor"))
            )

    component_ids = labels.groupBy("component").agg(F.min("node").alias("name"))
    labeled_nodes = graph.nodes.drop("links").join(
        skew_join(labels, component_ids, ["component"]), "node", "left"
    )
    return persist(
        labeled_nodes.join(
            edge_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
    )


def _estimate_recall(graph: NeighborGraph, labeled_nodes: DataFrame) -> float:
    """Return the lower of the neighbor list recall and the recall of the saturated nodes' edge counts."""
    audited = labeled_nodes.filter(col("saturated") & col("true_copies").isNotNull())
    saturated_recall = avg(
        least(coalesce("links", lit(0)) / col("true_copies"), lit(1.0))
    )
    return audited.agg(least(saturated_recall, lit(graph.recall))).first()[0]


def _crowds(
    saturated_nodes: DataFrame, dimensions: int, persist: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return cluster members with their ``angle`` to the centroid, and centroids with their cluster's ``radius``."""
    unit_vector = map_columns(
        partial(_to_unit_vectors, dimensions), "array<double>", "vector"
    ).alias("vector")
    members = persist(
        saturated_nodes.select("component", "node", "copies", unit_vector)
    )
    coordinates = members.select("component", posexplode("vector"))
    sums = coordinates.groupBy("component", "pos").agg(F.sum("col").alias("sum"))
    sum_vector = array_sort(collect_list(struct("pos", "sum")))["sum"]
    # If the members sum to zero, any direction works as the centroid.
    centroid = when(F.max(F.abs("sum")) > 0, sum_vector).otherwise(array(lit(1.0)))
    centroids = persist(sums.groupBy("component").agg(centroid.alias("center")))
    angle = map_columns(
        partial(_compute_angles, dimensions), "double", "vector", "center"
    )
    members = persist(
        skew_join(members, centroids, ["component"])
        .withColumn("angle", angle)
        .drop("center")
    )
    radii = members.groupBy("component").agg(
        F.min("node").alias("node"), F.max("angle").alias("radius")
    )
    return members, persist(
        radii.join(centroids.withColumnRenamed("center", "vector"), "component")
    )


def _count_intra_cluster_edges(
    members: DataFrame, dimensions: int, threshold: float
) -> DataFrame:
    """Compute exact edge counts within each cluster without materializing the edges.

    Vectors within half the threshold angle of the centroid form a clique, so a tight cluster needs only
    one sum. Only vectors outside that core are used as probes in blockwise comparisons.
    """
    members = members.withColumn(
        "probe", col("angle") >= math.acos(threshold) / 2 - _ANGLE_TOLERANCE
    )
    core = members.filter(~col("probe"))
    core_sizes = core.groupBy("component").agg(F.sum("copies").alias("size"))
    core_degrees = skew_join(core, core_sizes, ["component"]).select(
        "node", col("size") - col("copies")
    )
    compare = partial(_count_intra_cluster_block_edges, dimensions, threshold)
    return map_block_pairs(
        members, "component", compare, "node bigint, links bigint", _TILE_ROWS
    ).union(core_degrees)


def _count_inter_cluster_edges(
    members: DataFrame,
    crowds: DataFrame,
    dimensions: int,
    threshold: float,
    persist: Materializer,
) -> DataFrame:
    """Return exact inter-cluster edge counts (``links``) and ``(node, neighbor)`` pairs that preserve connectivity.

    Each endpoint of such an edge is within range of the other's cluster, so the two are compared in the
    cluster with the larger label.
    """
    candidates = persist(
        _find_candidate_clusters(
            members.withColumn("radius", lit(0.0)),
            crowds,
            dimensions,
            threshold,
            persist,
        )
    )
    is_probe = col("component") < col("other")
    assignments = candidates.select(
        "node", greatest("component", "other").alias("host"), is_probe.alias("probe")
    ).distinct()
    assigned_members = skew_join(
        assignments, members.select("node", "copies", "vector"), ["node"]
    )
    compare = partial(_count_inter_cluster_block_edges, dimensions, threshold)
    schema = "node bigint, neighbor bigint, links bigint"
    return map_block_pairs(
        assigned_members, "host", compare, schema, _TILE_ROWS, among_probes=False
    )


def _find_candidate_clusters(
    balls: DataFrame,
    crowds: DataFrame,
    dimensions: int,
    threshold: float,
    persist: Materializer,
) -> DataFrame:
    """Pair each bounding ball (``vector``, ``radius``) with every ``other`` cluster it could share an edge with."""
    combined = union_all(
        [balls.withColumn("probe", lit(True)), crowds.withColumn("probe", lit(False))]
    )
    combined = combined.select(
        "component", "node", "vector", "radius", "probe", lit(0).alias("everything")
    )
    compare = partial(_find_candidate_clusters_in_block, dimensions, threshold)
    schema = "node bigint, component bigint, other bigint"
    return map_block_pairs(
        persist(combined), "everything", compare, schema, _TILE_ROWS, among_probes=False
    )


def _to_unit_vectors(dimensions: int, vectors: pa.Array) -> pa.Array:
    return to_list_array(
        normalize_vectors(vectors, dimensions).ravel(),
        np.arange(len(vectors) + 1) * dimensions,
    )


def _compute_angles(dimensions: int, vectors: pa.Array, centers: pa.Array) -> pa.Array:
    cosines = (
        to_padded_matrix(vectors, dimensions) * normalize_vectors(centers, dimensions)
    ).sum(axis=1)
    return pa.array(np.arccos(cosines.clip(-1, 1)))


def _find_candidate_clusters_in_block(
    dimensions: int, threshold: float, balls: pa.RecordBatch, crowds: pa.RecordBatch
) -> Columns:
    """Return ball-cluster pairs whose gap is within the threshold angle; the triangle inequality excludes the rest."""
    cosines = (
        normalize_vectors(balls["vector"], dimensions)
        @ normalize_vectors(crowds["vector"], dimensions).T
    )
    gaps = (
        np.arccos(cosines.clip(-1, 1))
        - balls["radius"].to_numpy()[:, None]
        - crowds["radius"].to_numpy()
    )
    ball_labels = balls["component"].to_numpy()
    cluster_labels = crowds["component"].to_numpy()
    left, right = np.nonzero(
        (gaps <= math.acos(threshold) + _ANGLE_TOLERANCE)
        & (ball_labels[:, None] != cluster_labels)
    )
    return balls["node"].to_numpy()[left], ball_labels[left], cluster_labels[right]


def _count_inter_cluster_block_edges(
    dimensions: int, threshold: float, visitors: pa.RecordBatch, hosts: pa.RecordBatch
) -> Columns:
    """Return each matched node's edge count as a self-loop, plus connecting star edges with a count of zero."""
    left = visitors["node"].to_numpy()
    right = hosts["node"].to_numpy()
    adjacency = (
        to_padded_matrix(visitors["vector"], dimensions)
        @ to_padded_matrix(hosts["vector"], dimensions).T
        >= threshold
    )
    counts = np.append(
        adjacency @ hosts["copies"].to_numpy(),
        visitors["copies"].to_numpy() @ adjacency,
    )
    matched_nodes = np.append(left, right)[counts > 0]
    rows, columns = np.nonzero(adjacency)
    nodes, roots = reduce_to_star_edges(left[rows], right[columns])
    return (
        np.append(matched_nodes, nodes),
        np.append(matched_nodes, roots),
        np.append(counts[counts > 0], np.zeros_like(nodes)),
    )


def _count_intra_cluster_block_edges(
    dimensions: int, threshold: float, probes: pa.RecordBatch, members: pa.RecordBatch
) -> Columns:
    """Count each probe's edges to all members, and each core member's edges to the probes."""
    left = probes["node"].to_numpy()
    right = members["node"].to_numpy()
    cosines = (
        to_padded_matrix(probes["vector"], dimensions)
        @ to_padded_matrix(members["vector"], dimensions).T
    )
    adjacency = (cosines >= threshold) & (left[:, None] != right)
    in_core = ~members["probe"].to_numpy(zero_copy_only=False)
    probe_degrees = adjacency @ members["copies"].to_numpy()
    core_degrees = probes["copies"].to_numpy() @ adjacency[:, in_core]
    return np.append(left, right[in_core]), np.append(probe_degrees, core_degrees)
