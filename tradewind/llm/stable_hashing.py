"""Locality-sensitive hashing (LSH) for Euclidean distance, with 2-stable projections and multi-probe ordering.

See Datar, Immorlica, Indyk and Mirrokni (2004), and Lv, Josephson, Wang, Charikar and Li (2007).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

import numpy as np

_WIDTHS = (1.5, 2.5, 4.0)
_HASH_COUNTS = (2, 4, 6, 8, 10, 12, 16, 20, 24, 32)
# One bucket lookup costs about as much as computing the distance to this many candidates.
_PROBE_COST = 4


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each quantizing ``hashes`` random projections into slots of size ``width``.

    A query probes up to ``probes`` buckets per table. Buckets across all tables are identified by 64-bit ids.
    """

    dimensions: int
    tables: int
    hashes: int
    width: float
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        projections, multipliers = self._places(vectors)
        return _compute_bucket_ids(projections, multipliers)

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's bucket in each table, followed by the adjacent buckets most likely to contain a neighbor."""
        projections, multipliers = self._places(queries)
        slot_offsets = projections - np.floor(projections)
        boundary_order = np.argsort(np.minimum(slot_offsets, 1 - slot_offsets), axis=2)
        id_deltas = np.take_along_axis(
            np.where(slot_offsets < 0.5, -multipliers, multipliers),
            boundary_order,
            axis=2,
        )
        return (
            _compute_bucket_ids(projections, multipliers)[:, :, None]
            + id_deltas @ perturbations(self.hashes, self.probes).T
        )

    def _places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        directions = rng.standard_normal((self.dimensions, self.tables * self.hashes))
        projections = (vectors @ directions).reshape(
            len(vectors), *shape
        ) / self.width + rng.random(shape)
        return (
            np.clip(np.nan_to_num(projections), -(2.0**61), 2.0**61),
            rng.integers(2**63, size=shape) | 1,
        )


@cache
def perturbations(hashes: int, probes: int) -> np.ndarray:
    """Return the top perturbation vectors, best first: 1 crosses a slot's nearer boundary, -1 its farther one.

    Column j is the projection with the j-th nearest boundary. Vectors are ranked by the expected squared distance
    to the boundaries they cross, derived from order statistics. A lower score is more likely to find a neighbor.
    """
    vectors = np.zeros((1, 0), np.int64)
    scores = np.zeros(1)
    for rank in range(1, hashes + 1):
        near_score = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
        far_score = 1 - rank / (hashes + 1) + near_score
        vectors = np.column_stack(
            [np.tile(vectors, (3, 1)), np.repeat([0, 1, -1], len(vectors))]
        )
        scores = np.concatenate([scores, scores + near_score, scores + far_score])
        top_indices = np.argsort(scores, kind="stable")[:probes]
        vectors = vectors[top_indices]
        scores = scores[top_indices]
    return vectors


def tune_hashing(
    base_lsh: PStableLSH,
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbors: np.ndarray,
    sample: np.ndarray,
    index_size: int,
    target_recall: float,
) -> tuple[PStableLSH, float]:
    """Return the cheapest LSH configuration that reaches ``target_recall`` on known neighbors, and its measured recall.

    ``neighbors[i]`` is a true neighbor of ``queries[query_indices[i]]``. ``sample`` represents the ``index_size``
    indexed vectors and is used to estimate the candidate count. ``base_lsh`` sets the table count, the seed and
    the maximum probe count. If no configuration reaches the target, the slot width is increased until one does.
    """
    distances = np.linalg.norm(queries[query_indices] - neighbors, axis=1)
    scale = np.median(distances[distances > 0]) if distances.any() else 1.0
    options = []
    while not options:
        for width in _WIDTHS:
            for hashes in _HASH_COUNTS:
                lsh = replace(base_lsh, hashes=hashes, width=float(scale * width))
                probed_buckets = lsh.probe_sequence(queries)
                hits = (
                    probed_buckets[query_indices] == lsh.buckets(neighbors)[:, :, None]
                ).any(axis=1)
                cumulative_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
                if cumulative_recall[-1] < target_recall:
                    break
                probes = int(np.searchsorted(cumulative_recall, target_recall)) + 1
                sample_buckets = np.sort(lsh.buckets(sample), axis=None)
                probed_buckets = probed_buckets[:, :, :probes]
                candidate_counts = np.searchsorted(
                    sample_buckets, probed_buckets, side="right"
                ) - np.searchsorted(sample_buckets, probed_buckets)
                cost = (
                    candidate_counts.sum() * index_size / len(sample)
                    + _PROBE_COST * probed_buckets.size
                )
                options.append(
                    (
                        cost,
                        replace(lsh, probes=probes),
                        float(cumulative_recall[probes - 1]),
                    )
                )
        scale *= 4
    return min(options, key=lambda option: option[0])[1:]


def _compute_bucket_ids(projections: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute ids linear in the slot indices, so an adjacent bucket's id takes one addition. Sums wrap on overflow."""
    return ((np.floor(projections).astype(np.int64) + multipliers) * multipliers).sum(
        axis=2
    )
