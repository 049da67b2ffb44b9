"""Test near-duplicate detection and nearest neighbor search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import build_embeddings_table, write_corpus
from tests.llm.groups import reference_component_labels
from tradewind.llm import embedding_dedup, multiprobe, nn_descent
from tradewind.llm.embedding_dedup import find_near_duplicate_vectors
from tradewind.llm.multiprobe import SearchConfig, find_nearest_neighbors
from tradewind.llm.nn_descent import NNDescentConfig
from tradewind.llm.queries import embedding_near_duplicates, embedding_neighbors
from tradewind.llm.stable_hashing import PStableLSH, perturbations

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_duplicate_vectors_and_isolates_invalid_vectors(spark, tmp_path):
    valid_vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300, 4e299],
        [1.0, 0.9],
        [1e-300],
        [-1.0, 0.0],
    ]
    rows = [
        *enumerate([*valid_vectors, *INVALID_VECTORS * 2]),
        (0, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    expected_linked = [
        (0, 3, 0, True),
        (1, 3, 0, False),
        (2, 4, 0, False),
        (3, 1, 0, False),
        (4, 3, 0, False),
    ]
    result_df = embedding_near_duplicates(spark, write_corpus(tmp_path, vectors=rows))
    assert collect_sorted_rows(result_df) == expected_linked + [
        (n, 0, n, True) for n in range(5, 18)
    ]


def test_nn_descent_finds_pairs_and_counts_links_beyond_max_neighbors(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_TILE_ROWS", 50)
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((900, 32)))
    cluster_specs = [
        (base_vectors[:200], 0.07),
        ([base_vectors[200]] * 500, 0.01),
        ([base_vectors[200]] * 150, 0.065),
        ([base_vectors[201]] * 12, 0.02),
    ]
    near_duplicates = [
        centers + rng.standard_normal((len(centers), 32)) * noise
        for centers, noise in cluster_specs
    ]
    vectors = np.vstack([base_vectors, *near_duplicates])
    vectors = np.vstack([vectors, vectors[1100:1110]])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )

    embeddings_df = spark.createDataFrame(
        build_embeddings_table(enumerate(vectors.tolist()))
    )
    result = find_near_duplicate_vectors(
        embeddings_df, descent=NNDescentConfig(group_rows=128, trees=8, audit_rows=600)
    )
    _, n_links, component_ids, _ = np.array(collect_sorted_rows(result.rows)).T
    expected_links = adjacency.sum(axis=1)
    expected_component_ids = reference_component_labels(adjacency)
    assert result.recall >= 0.98
    assert (
        np.all(n_links <= expected_links)
        and n_links.sum() >= 0.999 * expected_links.sum()
    )
    assert (
        np.array_equal(expected_component_ids[component_ids], expected_component_ids)
        and np.mean(component_ids == expected_component_ids) >= 0.99
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(
    spark, tmp_path
):
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [9e9]),
        (4, [1.0]),
        (None, [1.0]),
    ]
    rows += zip(range(100, 700, 100), INVALID_VECTORS)
    result_df = embedding_neighbors(spark, write_corpus(tmp_path, vectors=rows))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 1, 9e9 - 1),
    ]


@pytest.mark.parametrize(("recall", "least_found"), [(0.97, 0.9), (0.01, 0.0)])
def test_queries_outside_tuning_sample_meet_recall_and_return_k_neighbors(
    spark, like_a_cluster, recall, least_found
):
    vectors = np.random.default_rng(1).standard_normal((3000, 24))
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        build_embeddings_table(enumerate(vectors.tolist()))
    )
    config = SearchConfig(recall=recall, tuning_queries=60, cell_rows=400)
    actual = find_nearest_neighbors(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), k=10, search=config
    ).rows.collect()

    distances = {
        query_id: np.linalg.norm(vectors - vectors[query_id], axis=1)
        for query_id in range(0, 3000, 10)
    }
    rankings = {
        query_id: np.argsort(query_distances, kind="stable")
        for query_id, query_distances in distances.items()
    }
    exact_neighbors = {
        query_id: ranking[ranking != query_id][:10]
        for query_id, ranking in rankings.items()
    }
    assert_same_rows(
        [row[:2] for row in actual],
        [(query_id, rank) for query_id in distances for rank in range(1, 11)],
    )
    assert all(
        row.score == pytest.approx(distances[row.query_id][row.vec_id], rel=1e-14)
        for row in actual
    )
    assert all(
        row.vec_id == exact_neighbors[row.query_id][row.rank - 1]
        for row in actual
        if row.query_id % 3 == 0
    )
    assert (
        np.mean(
            [
                row.vec_id in exact_neighbors[row.query_id]
                for row in actual
                if row.query_id % 3
            ]
        )
        >= least_found
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1.0])],
        [(1, [1.0]), (2, [2.0])],
        [(0, None), (1, [1.0]), (None, [1.0])],
    ],
)
def test_returns_no_neighbors_without_queries_or_candidates(spark, tmp_path, rows):
    assert (
        collect_sorted_rows(
            embedding_neighbors(spark, write_corpus(tmp_path, vectors=rows))
        )
        == []
    )


def search_one_cell(vectors, k):
    """Assign each vector to one large and one small bucket, and return the cell search and brute-force results."""
    ids = np.arange(len(vectors))
    bucket_ids = np.column_stack([ids % 3, 3 + ids % 200])
    probes = {
        query_id: [query_id % 3, 3 + query_id % 200, 3 + query_id % 7, -1]
        for query_id in range(0, len(vectors), 10)
    }
    probes[1] = [-1]
    index_columns = {
        "bucket": bucket_ids.ravel(),
        "vec_id": ids.repeat(2),
        "vector": list(vectors.repeat(2, axis=0)),
    }
    query_columns = {
        "vec_id": list(probes),
        "vector": list(vectors[list(probes)]),
        "visits": list(probes.values()),
    }
    cell = pa.record_batch(index_columns).sort_by("bucket")
    results = multiprobe._search_cell(
        cell, [pa.record_batch(query_columns)], vectors.shape[1], k
    )

    expected = []
    for query_id, buckets in probes.items():
        candidate_ids = ids[
            np.isin(bucket_ids, buckets).any(axis=1) & (ids != query_id)
        ]
        distances = np.sqrt(
            np.square(vectors[candidate_ids] - vectors[query_id]).sum(axis=1)
        )
        expected += [
            (query_id, vec_id, distance)
            for distance, vec_id in sorted(zip(distances, candidate_ids))[:k]
        ]
    return [row for result in results for row in zip(*result)], expected


@pytest.mark.parametrize(
    "distort",
    [
        pytest.param(np.round, id="ties and copies"),
        pytest.param(lambda vectors: 1 + 1e-8 * vectors, id="near copies"),
        pytest.param(lambda vectors: 1e6 + vectors, id="far from the origin"),
        pytest.param(lambda vectors: 1e-162 * vectors, id="squares vanish"),
        pytest.param(lambda vectors: 1e154 * vectors, id="squares overflow"),
    ],
)
def test_cell_search_is_exact_within_probed_buckets(distort):
    with np.errstate(over="ignore"):
        actual, expected = search_one_cell(
            distort(np.random.default_rng(0).standard_normal((1500, 6))), k=5
        )
    assert actual == expected


def test_prunes_large_buckets_before_computing_exact_distances(monkeypatch):
    candidate_counts = []
    original_nearest = multiprobe._nearest

    def nearest_spy(query_id, query, ids, vectors, k):
        candidate_counts.append(len(ids))
        return original_nearest(query_id, query, ids, vectors, k)

    monkeypatch.setattr(multiprobe, "_nearest", nearest_spy)
    actual, expected = search_one_cell(
        np.random.default_rng(0).standard_normal((3000, 24)), k=10
    )
    assert actual == expected and max(candidate_counts) < 100


def test_probes_query_bucket_first_then_nearest_adjacent_buckets():
    assert perturbations(3, 4).tolist() == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 0]]
    lsh = PStableLSH(dimensions=8, tables=1, hashes=3, width=4.0, probes=27)
    rng = np.random.default_rng(0)
    queries = rng.standard_normal((5000, 8)) * 10
    neighbors = queries + l2_normalize(rng.standard_normal((5000, 8)))
    hits = lsh.probe_sequence(queries)[:, 0] == lsh.buckets(neighbors)
    hit_rates = hits.mean(axis=0)
    assert (
        hit_rates.sum() > 0.99
        and hit_rates[0] > hit_rates[1] > hit_rates[2] > hit_rates[10:].max()
    )


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    rng = np.random.default_rng(0)
    dense_cluster = rng.standard_normal(64) + 0.01 * rng.standard_normal((2000, 64))
    basis = np.linalg.qr(rng.standard_normal((64, 40)))[0].T
    pairs = [basis[:20], 0.91 * basis[:20] + np.sqrt(1 - 0.91**2) * basis[20:]]
    vectors = np.vstack([*pairs, dense_cluster, rng.standard_normal((4000, 64))])
    embeddings_df = spark.createDataFrame(
        build_embeddings_table(enumerate(vectors.tolist()))
    )
    # Very small groups make an isolated pair as hard to find as it would be in a very large table.
    config = NNDescentConfig(
        neighbors=2, max_neighbors=2, trees=2, group_rows=8, audit_rows=len(vectors)
    )
    result_df = find_near_duplicate_vectors(embeddings_df, 0.9, config).rows.filter(
        "vec_id < 40"
    )
    assert result_df.filter("n_links = 1").count() == 40
    assert collect_sorted_rows(result_df.select("vec_id", "component_id")) == [
        (n, n % 20) for n in range(40)
    ]


def test_clusters_connected_by_single_edge_form_one_component(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE_ROWS", 200)
    # Place three clusters on a circle, with a single pair close enough to connect the first two.
    angles = np.repeat([0.0, 0.55, 2.5], 400)
    angles[[399, 799]] = 0.055, 0.495
    noise = 0.002 * np.random.default_rng(0).standard_normal((len(angles), 30))
    vectors = np.column_stack([np.cos(angles), np.sin(angles), noise])
    vectors = np.vstack([vectors, vectors[[399, 399, 799]]])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    assert adjacency[:400, 400:1200].sum() == 1

    embeddings_df = spark.createDataFrame(
        build_embeddings_table(enumerate(vectors.tolist()))
    )
    result = find_near_duplicate_vectors(
        embeddings_df,
        descent=NNDescentConfig(neighbors=4, max_neighbors=4, trees=1, group_rows=16),
    )
    _, n_links, component_ids, is_representative = np.array(
        collect_sorted_rows(result.rows)
    ).T
    assert np.flatnonzero(is_representative).tolist() == [0, 800]
    assert np.array_equal(
        component_ids, reference_component_labels(adjacency)
    ) and np.array_equal(n_links, adjacency.sum(axis=1))
    assert result.recall == 1.0


def test_finds_isolated_pairs_when_audit_sample_has_no_links(spark):
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.standard_normal((64, 40)))[0].T
    pairs = [basis[:20], 0.901 * basis[:20] + np.sqrt(1 - 0.901**2) * basis[20:]]
    vectors = np.vstack([*pairs, rng.standard_normal((2000, 64))])
    embeddings_df = spark.createDataFrame(
        build_embeddings_table(enumerate(vectors.tolist()))
    )
    # Force the neighbor lists to converge early, as they do when most links are between obvious duplicates.
    config = NNDescentConfig(
        neighbors=2, max_neighbors=2, trees=1, group_rows=8, audit_rows=10, settled=10.0
    )
    result_df = find_near_duplicate_vectors(embeddings_df, 0.9, config).rows.filter(
        "n_links > 0"
    )
    assert collect_sorted_rows(result_df) == [(n, 1, n % 20, n < 20) for n in range(40)]


def test_larger_tables_and_lower_thresholds_require_more_sort_orders():
    sort_order_counts = [
        nn_descent.estimate_min_sort_orders(10**power, 0.9, NNDescentConfig())
        for power in range(2, 13)
    ]
    assert sort_order_counts == sorted(set(sort_order_counts))
    assert (
        nn_descent.estimate_min_sort_orders(100, 0.8, NNDescentConfig())
        > sort_order_counts[0]
        > nn_descent.estimate_min_sort_orders(100, 1.0, NNDescentConfig())
    )
