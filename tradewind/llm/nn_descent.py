"""Approximate cosine k-NN graph built with NN-descent (Dong, Charikar and Li, 2011) and refined to a target recall.

Each iteration compares vectors within two kinds of small candidate groups: the neighbors and reverse neighbors
of each vector, and blocks of adjacent vectors after sorting by a new random-hyperplane hash. The first kind
completes clusters; the second initializes the graph and finds pairs that have no common neighbor.

Such isolated pairs get harder to find as the table grows, so the minimum number of sort orders is derived from
the row count and the threshold. Synthetic neighbors, generated exactly at the threshold for a sample of vectors,
verify that this number was sufficient.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tradewind.llm.components import reduce_to_star_edges
from tradewind.llm.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    map_columns,
    concat_ranges,
    slice_by_rows,
    find_run_starts,
)
from tradewind.llm.vectors import normalize_vectors
from tradewind.operators.joins import skew_join, union_all
from tradewind.session import Materializer, scratch

_HYPERPLANES = 64
_MAX_TREES = 32
# Spread the minimum number of sort orders over the iterations that the neighbor lists need to grow and converge.
_PLANNED_PASSES = 4
_ROWS_PER_BATCH = 4096
_MIN_RANGE_ROWS = 128
# The ground truth excludes edges so close to the threshold that they depend on floating-point summation order.
_FLOAT_TOLERANCE = 1e-12
# Synthetic neighbors are stored as float32 so that the union never upcasts the input vectors.
_SYNTHETIC_NEIGHBOR_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters and stopping criteria for NN-descent.

    Attributes:
        neighbors: initial capacity of a neighbor list. It doubles when the list is saturated, that is, full of
            neighbors that meet the threshold.
        max_neighbors: maximum capacity. Edges between vectors that remain saturated are counted, not listed.
        trees: minimum number of random sort orders per iteration. It doubles while recall is below the target.
        group_rows: maximum number of vectors compared in one group.
        audit_rows: sample size for the brute-force ground truth and for synthetic neighbor generation.
        recall: target edge recall on the sample, for its saturated and unsaturated vectors separately.
        settled: convergence tolerance. An iteration may be the last if the edge count grows by less than this
            fraction, both overall and in the unsaturated lists.
        seed: random seed for the hyperplanes and the sample.
        pair_recall: minimum probability that an isolated pair exactly at the threshold is compared.
    """

    neighbors: int = 8
    max_neighbors: int = 32
    trees: int = 4
    group_rows: int = 512
    audit_rows: int = 2000
    recall: float = 0.98
    settled: float = 0.01
    seed: int = 0
    pair_recall: float = 0.999


@dataclass(frozen=True)
class NeighborGraph:
    """The neighbor graph produced by NN-descent.

    Attributes:
        nodes: each point with its ``links``, nearest first, and whether that list is ``saturated``.
            Sampled points with at least one edge have ``true_copies``, the total copies of their true neighbors.
        bridges: edges ``(node, neighbor)`` that preserve the connectivity of all edges found, listed or not.
        recall: the lower of the mean edge recall of the sampled vectors and the recall of the synthetic neighbors.
            Saturated lists are excluded, since one large cluster of near-duplicates would otherwise outweigh
            any number of missed pairs. None if all lists are saturated.
    """

    nodes: DataFrame
    bridges: DataFrame
    recall: float | None


def estimate_min_sort_orders(
    num_rows: int, threshold: float, config: NNDescentConfig
) -> int:
    """Return the number of sort orders needed to compare a pair at the threshold with probability ``pair_recall``.

    Assumes uniformly distributed vectors. If a pair's sort keys share the first ``depth`` bits and differ in the
    next, half of the rows with that prefix are expected to sort between the two. The pair is compared unless a
    group boundary falls between them.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = bit_match_prob**_HYPERPLANES + sum(
        bit_match_prob**depth
        * (1 - bit_match_prob)
        * max(0, 1 - num_rows / 2 ** (depth + 1) / config.group_rows)
        for depth in range(_HYPERPLANES)
    )
    return (
        math.ceil(math.log1p(-config.pair_recall) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def run_nn_descent(
    points: DataFrame,
    dimensions: int,
    threshold: float,
    config: NNDescentConfig,
    materialize: Materializer,
) -> Iterator[NeighborGraph]:
    """Build the neighbor graph of materialized points with ``node``, ``vector`` and ``copies`` columns.

    An edge requires a cosine similarity of at least ``threshold``. The graph is yielded once it converges;
    advancing the iterator refines it further with more sort orders.
    """
    nodes = points.join(
        broadcast(
            _compute_ground_truth(points, dimensions, threshold, config, materialize)
        ),
        "node",
        "left",
    )
    empty_neighbors = array().cast("array<struct<cosine double, neighbor bigint>>")
    nodes = nodes.withColumns(
        {"neighbors": empty_neighbors, "capacity": lit(config.neighbors)}
    )
    nodes = nodes.withColumn("saturated", lit(False))
    links = F.filter("neighbors", lambda entry: entry["cosine"] >= threshold)[
        "neighbor"
    ]
    is_saturated = F.size(links) == col("capacity")
    next_capacity = least(
        col("capacity") * when(is_saturated, 2).otherwise(1), lit(config.max_neighbors)
    )
    is_unsaturated = ~col("saturated")
    node_recall = least(F.size(links) / col("true_links"), lit(1.0))
    sample_recall = avg(
        when(is_unsaturated & col("true_links").isNotNull(), node_recall)
    )
    edge_count_exprs = [
        F.sum(F.size(links)),
        F.sum(when(is_unsaturated, F.size(links)).otherwise(0)),
    ]
    compare_groups = partial(_compare_groups, dimensions, threshold, config.group_rows)

    num_rows = points.count()
    remaining_orders = estimate_min_sort_orders(num_rows, threshold, config)
    trees = max(
        config.trees, min(math.ceil(remaining_orders / _PLANNED_PASSES), _MAX_TREES)
    )
    bridges, prev_edge_counts, synthetic_hits = [], [-1, -1], set()
    for iteration in count():
        with scratch(points.sparkSession) as materialize_temp:
            synthetic = _generate_synthetic_neighbors(
                *_sample_points(nodes.filter(is_unsaturated), dimensions, config),
                threshold,
                config.seed,
            )
            sort_key_fn = partial(
                _compute_sort_keys, dimensions, trees, [config.seed, iteration]
            )
            groups = _build_candidate_groups(
                nodes,
                points.sparkSession.createDataFrame(synthetic),
                sort_key_fn,
                num_rows * trees,
            )
            candidates = materialize_temp(
                map_batches(
                    groups,
                    compare_groups,
                    "node bigint, neighbor bigint, cosine double",
                )
            )
            bridges.append(
                materialize(
                    candidates.filter(col("cosine").isNull())
                    .select("node", "neighbor")
                    .distinct()
                )
            )
            merged = _merge_neighbor_candidates(
                nodes,
                candidates.filter(col("cosine").isNotNull()),
                config.max_neighbors,
            )
            nodes = materialize(
                merged.withColumns(
                    {"capacity": next_capacity, "saturated": is_saturated}
                )
            )

        synthetic_hits.update(
            self_loop.node
            for self_loop in bridges[-1]
            .filter(col("node") == col("neighbor"))
            .collect()
        )
        num_hits = len(synthetic_hits.intersection(synthetic["node"].to_pylist()))
        synthetic_recall = lit(num_hits / len(synthetic) if len(synthetic) else None)
        recall, *edge_counts = nodes.agg(
            least(sample_recall, synthetic_recall), *edge_count_exprs
        ).first()
        converged = all(
            current <= previous * (1 + config.settled)
            for current, previous in zip(edge_counts, prev_edge_counts)
        )
        prev_edge_counts, remaining_orders = edge_counts, remaining_orders - trees
        if remaining_orders > 0:
            continue
        if recall is not None and recall < config.recall:
            trees = min(2 * trees, _MAX_TREES)
        elif converged and num_hits >= config.pair_recall * len(synthetic):
            neighbor_lists = nodes.select(
                *points.columns, links.alias("links"), "saturated", "true_copies"
            )
            yield NeighborGraph(neighbor_lists, union_all(bridges), recall)
            trees = min(2 * trees, _MAX_TREES)


def _sample_points(
    points: DataFrame, dimensions: int, config: NNDescentConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids and unit vectors of a bounded sample. Sampling by hash keeps it stable across calls."""
    sample = (
        points.select("node", "vector")
        .orderBy(xxhash64(lit(config.seed), "node"))
        .limit(config.audit_rows)
    )
    table = sample.toArrow()
    return table["node"].to_numpy(), normalize_vectors(
        table["vector"].combine_chunks(), dimensions
    )


def _generate_synthetic_neighbors(
    nodes: np.ndarray, vectors: np.ndarray, threshold: float, seed: int
) -> pa.Table:
    """Rotate each vector by the threshold angle in a random direction seeded by its node id.

    One-dimensional vectors have no orthogonal direction and are not rotated.
    """
    neighbors = vectors.astype(np.float32)
    dimensions = vectors.shape[1]
    if dimensions > 1:
        for neighbor, node, vector in zip(
            neighbors, nodes.view(np.uint64).tolist(), vectors
        ):
            direction = np.random.default_rng([seed, node, dimensions]).standard_normal(
                dimensions
            )
            direction -= (direction @ vector) * vector
            neighbor[:] = threshold * vector + math.sqrt(
                1 - threshold**2
            ) * direction / np.linalg.norm(direction)
    return pa.table(
        {
            "node": nodes,
            "vector": to_list_array(
                neighbors.ravel(), np.arange(len(nodes) + 1) * dimensions
            ),
        }
    )


def _compute_ground_truth(
    points: DataFrame,
    dimensions: int,
    threshold: float,
    config: NNDescentConfig,
    materialize: Materializer,
) -> DataFrame:
    """Compute ``true_links`` and ``true_copies`` by brute force for a bounded sample, omitting points with no edges."""
    broadcast_sample = points.sparkSession.sparkContext.broadcast(
        _sample_points(points, dimensions, config)
    )

    def count_edges(batches: Batches) -> Iterator[Columns]:
        nodes, vectors = broadcast_sample.value
        edge_counts, copy_counts = np.zeros((2, len(nodes)), np.int64)
        for batch in slice_by_rows(batches, _ROWS_PER_BATCH // 4):
            adjacency = (
                normalize_vectors(batch["vector"], dimensions) @ vectors.T
                >= threshold + _FLOAT_TOLERANCE
            )
            adjacency &= batch["node"].to_numpy()[:, None] != nodes
            edge_counts += adjacency.sum(axis=0)
            copy_counts += np.einsum("i,ij->j", batch["copies"].to_numpy(), adjacency)
        yield nodes[edge_counts > 0], edge_counts[edge_counts > 0], copy_counts[
            edge_counts > 0
        ]

    partial_counts = map_batches(
        points, count_edges, "node bigint, links bigint, copies bigint"
    )
    return materialize(
        partial_counts.groupBy("node").agg(
            F.sum("links").alias("true_links"), F.sum("copies").alias("true_copies")
        )
    )


def _build_candidate_groups(
    nodes: DataFrame,
    synthetic: DataFrame,
    sort_key_fn: Callable[[pa.Array], pa.Array],
    num_block_rows: int,
) -> DataFrame:
    """Arrange an iteration's candidate groups as contiguous rows.

    Range partitioning spreads even a high-degree node's group over many tasks. Synthetic neighbors appear only
    in the hash-sorted blocks, with zero capacity. ``num_block_rows`` is the total size of those blocks without them.
    """
    is_full = F.size("neighbors") == col("capacity")
    min_cosine = (
        when(is_full, array_min("neighbors.cosine")).otherwise(-2.0).alias("floor")
    )
    members = nodes.select("node", "vector", "capacity", min_cosine)
    sort_keys = posexplode(map_columns(sort_key_fn, "array<bigint>", "vector")).alias(
        "tree", "place"
    )
    all_members = members.unionByName(
        synthetic.withColumns({"capacity": lit(0), "floor": lit(2.0)})
    )
    hash_blocks = all_members.select("*", sort_keys, lit(0).cast("bigint").alias("hub"))

    edges = nodes.select(
        col("node").alias("hub"), explode("neighbors.neighbor").alias("node")
    )
    symmetric_edges = edges.union(edges.select("node", "hub")).distinct()
    neighborhoods = skew_join(symmetric_edges, members, ["node"]).withColumns(
        {"tree": lit(-1), "place": xxhash64("node")}
    )
    sort_cols = ["tree", "hub", "place", "node"]
    # Partition boundaries split blocks, so small tables use fewer partitions than the session default.
    is_small = num_block_rows < _MIN_RANGE_ROWS * int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_args = [math.ceil(num_block_rows / _ROWS_PER_BATCH)] if is_small else []
    return (
        hash_blocks.unionByName(neighborhoods)
        .repartitionByRange(*partition_args, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def _merge_neighbor_candidates(
    nodes: DataFrame, candidates: DataFrame, max_neighbors: int
) -> DataFrame:
    """Merge candidates into the neighbor lists. Spark applies the per-node rank limit map-side, before the shuffle."""
    all_candidates = candidates.unionByName(nodes.select("node", inline("neighbors")))
    pairs = all_candidates.groupBy("node", "neighbor").agg(
        F.max("cosine").alias("cosine")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), desc("neighbor"))
    )
    top_k = (
        pairs.withColumn("rank", rank)
        .filter(col("rank") <= max_neighbors)
        .groupBy("node")
    )
    neighbor_lists = top_k.agg(
        sort_array(collect_list(struct("cosine", "neighbor")), asc=False).alias("best")
    )
    truncated = F.slice(coalesce("best", "neighbors"), 1, col("capacity"))
    return (
        nodes.join(neighbor_lists, "node", "left")
        .withColumn("neighbors", truncated)
        .drop("best")
    )


def _compute_sort_keys(
    dimensions: int, trees: int, seed: list[int], vectors: pa.Array
) -> pa.Array:
    """Return each vector's random-hyperplane hash for every tree, with one sign bit per hyperplane."""
    planes = np.random.default_rng(seed).standard_normal(
        (trees, dimensions, _HYPERPLANES)
    )
    unit_vectors = normalize_vectors(vectors, dimensions)
    keys = np.hstack(
        [
            np.packbits(unit_vectors @ tree_planes > 0, axis=1).view(">i8")
            for tree_planes in planes
        ]
    ).astype(np.int64)
    return to_list_array(keys.ravel(), np.arange(len(unit_vectors) + 1) * trees)


def _compare_groups(
    dimensions: int, threshold: float, group_rows: int, batches: Batches
) -> Iterator[Columns]:
    """Yield each member's top candidates and each group's star edges, which are marked by a null cosine.

    A synthetic neighbor that matches a vector in its group is reported only as a null-cosine self-loop on its node.
    """
    for batch, starts in _align_batches_to_groups(batches, group_rows):
        vectors = normalize_vectors(batch["vector"], dimensions)
        nodes, capacity, min_cosine = (
            batch[column].to_numpy() for column in ("node", "capacity", "floor")
        )
        sizes = np.diff(starts, append=batch.num_rows)
        for size in np.unique(sizes[sizes > 1]):
            rows = starts[sizes == size, None] + np.arange(size)
            group_vectors = vectors[rows]
            cosines = group_vectors @ group_vectors.transpose(0, 2, 1)
            cosines[:, np.arange(size), np.arange(size)] = -np.inf

            is_synthetic = capacity[rows] == 0
            cosines.transpose(0, 2, 1)[is_synthetic] = -np.inf
            synthetic_hits = nodes[rows[is_synthetic]][
                cosines[is_synthetic].max(axis=1)
                >= threshold - _SYNTHETIC_NEIGHBOR_TOLERANCE
            ]
            cosines[is_synthetic] = -np.inf

            group, left, right = np.nonzero(np.triu(cosines >= threshold))
            endpoints = [
                np.append(node_ids, synthetic_hits)
                for node_ids in reduce_to_star_edges(
                    nodes[rows[group, left]], nodes[rows[group, right]]
                )
            ]
            yield *endpoints, pa.nulls(len(endpoints[0]), pa.float64())

            k = min(capacity[rows].max(initial=1), size - 1)
            top_k = np.argpartition(cosines, size - k, axis=2)[:, :, size - k :]
            group, left, position = np.nonzero(
                np.take_along_axis(cosines, top_k, axis=2)
                > min_cosine[rows][:, :, None]
            )
            right = top_k[group, left, position]
            yield nodes[rows[group, left]], nodes[rows[group, right]], cosines[
                group, left, right
            ]


def _align_batches_to_groups(
    batches: Batches, group_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that end on a group boundary, along with the start index of each group.

    Runs longer than ``group_rows`` are split into several groups.
    """
    pending_group = []
    for batch in slice_by_rows(batches, _ROWS_PER_BATCH):
        batch = pa.concat_batches([*pending_group, batch])
        run_starts = find_run_starts(batch["tree"].to_numpy(), batch["hub"].to_numpy())
        starts = np.flatnonzero(
            concat_ranges(
                np.zeros_like(run_starts), np.diff(run_starts, append=batch.num_rows)
            )
            % group_rows
            == 0
        )
        pending_group = [batch.slice(starts[-1])]
        yield batch.slice(0, starts[-1]), starts[:-1]
    for batch in pending_group:
        yield batch, np.zeros(1, int)
