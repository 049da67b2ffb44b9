"""Approximate nearest neighbor search using multi-probe LSH, with candidates ranked by exact Euclidean distance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tradewind.llm.stable_hashing import PStableLSH, tune_hashing
from tradewind.llm.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    map_columns,
    concat_ranges,
    slice_by_rows,
    iter_run_bounds,
)
from tradewind.llm.vectors import to_padded_matrix, prepare_vectors
from tradewind.operators.joins import broadcast_if_small, skew_join, union_all
from tradewind.session import Materializer, materialize, scratch

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROWS_PER_BATCH = 2048
_QUERIES_PER_BATCH = 128
_QUERIES_PER_MATMUL = 16
# Setting up a matrix multiplication costs about as much as computing this many exact distances.
_MIN_PAIRS_PRUNED = 128


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and tuning the LSH index.

    Attributes:
        tables: number of hash tables, each of which indexes every vector.
        max_probes: maximum number of buckets a query probes per table.
        recall: target recall on the tuning queries.
        tuning_queries: number of queries searched by brute force to measure recall.
        tuning_rows: number of vectors sampled to estimate bucket sizes.
        cell_rows: approximate number of vectors a task holds in memory at a time. Larger buckets are split.
        seed: random seed for the projections and both samples.
    """

    tables: int = 8
    max_probes: int = 128
    recall: float = 0.97
    tuning_queries: int = 128
    tuning_rows: int = 2000
    cell_rows: int = 16384
    seed: int = 0


@dataclass(frozen=True)
class NeighborSearchResult:
    """``rows`` has ``query_id``, ``rank``, ``vec_id`` and ``score``; ``recall`` is measured on the tuning queries."""

    rows: DataFrame
    hashing: PStableLSH
    recall: float


def find_nearest_neighbors(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> NeighborSearchResult:
    """Find each query's ``k`` nearest embeddings, excluding its own ``vec_id`` and breaking ties by smaller id.

    Both inputs have ``vec_id`` and ``embedding``. They are co-partitioned by bucket rather than broadcast.
    A query with fewer than ``k`` candidates falls back to brute force, so it gets fewer results only if no
    more exist. Vectors without a direction are excluded, and shorter ones are zero-padded; see ``prepare_vectors``.
    """
    with scratch(embeddings.sparkSession) as persist:
        corpus_df, query_df = (
            prepare_vectors(df).filter(col("vector").isNotNull())
            for df in (embeddings, queries)
        )
        # Among identical vectors, only the first k can be returned, plus one in case the query is among them.
        duplicate_rank = row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        corpus_df = persist(
            corpus_df.withColumn("place", duplicate_rank)
            .filter(col("place") <= k + 1)
            .drop("place")
        )
        query_df = persist(query_df)
        num_rows = corpus_df.count()
        dimensions = (
            corpus_df.union(query_df).agg(F.max(size("vector"))).first()[0] or 1
        )

        lsh, recall = _tune_index(corpus_df, query_df, num_rows, dimensions, k, search)
        num_cells = max(
            2 * corpus_df.sparkSession.sparkContext.defaultParallelism,
            num_rows * search.tables // search.cell_rows,
        )
        partitioned = _partition_by_bucket(
            corpus_df, query_df, lsh, num_cells, max(search.cell_rows // 4, 1), persist
        )
        neighbors = persist(
            _merge_top_k(
                map_batches(
                    partitioned,
                    partial(_search_cells, dimensions, k),
                    _CANDIDATE_SCHEMA,
                ),
                k,
            )
        )

        complete_queries = neighbors.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        incomplete_queries = persist(
            query_df.join(complete_queries, "vec_id", "left_anti")
        )
        if not incomplete_queries.isEmpty():
            partitioned = _partition_for_brute_force(
                corpus_df, incomplete_queries, blocks=num_rows // search.cell_rows + 1
            )
            fallback_candidates = map_batches(
                partitioned, partial(_search_cells, dimensions, k), _CANDIDATE_SCHEMA
            )
            neighbors = _merge_top_k(
                neighbors.drop("rank").union(fallback_candidates), k
            )
        return NeighborSearchResult(materialize(neighbors), lsh, recall)


def _tune_index(
    corpus_df: DataFrame,
    query_df: DataFrame,
    num_rows: int,
    dimensions: int,
    k: int,
    search: SearchConfig,
) -> tuple[PStableLSH, float]:
    """Tune the LSH parameters against brute-force ground truth for a bounded sample of the queries."""
    base_lsh = PStableLSH(
        dimensions,
        search.tables,
        hashes=1,
        width=1.0,
        probes=search.max_probes,
        seed=search.seed,
    )
    sample_hash = xxhash64(lit(search.seed), "vec_id")

    def to_matrix(table: pa.Table) -> np.ndarray:
        return to_padded_matrix(table["vector"].combine_chunks(), dimensions)

    query_sample = (
        query_df.orderBy(sample_hash)
        .limit(search.tuning_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    query_ids = query_sample["vec_id"].to_numpy()
    queries = to_matrix(query_sample)
    broadcast_queries = corpus_df.sparkSession.sparkContext.broadcast(
        (query_ids, queries)
    )

    def find_exact_neighbors(batches: Batches) -> Iterator[Columns]:
        sample_ids, sample_vectors = broadcast_queries.value
        for batch in slice_by_rows(batches, _ROWS_PER_BATCH):
            ids, vectors = batch["vec_id"].to_numpy(), to_padded_matrix(
                batch["vector"], dimensions
            )
            candidates = zip(
                sample_ids,
                sample_vectors,
                map(np.flatnonzero, ~_compute_prune_mask(sample_vectors, vectors, k)),
            )
            results = [
                _nearest(query_id, query, ids[indices], vectors[indices], k)
                for query_id, query, indices in candidates
            ]
            yield from _concat_results(results)

    ground_truth = corpus_df.join(
        broadcast(
            _merge_top_k(
                map_batches(corpus_df, find_exact_neighbors, _CANDIDATE_SCHEMA), k
            )
        ),
        "vec_id",
    ).toArrow()
    if not ground_truth.num_rows:
        return base_lsh, 1.0
    query_indices = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
    corpus_sample = to_matrix(
        corpus_df.orderBy(sample_hash.desc()).limit(search.tuning_rows).toArrow()
    )
    return tune_hashing(
        base_lsh,
        queries,
        query_indices,
        to_matrix(ground_truth),
        corpus_sample,
        num_rows,
        search.recall,
    )


def _partition_by_bucket(
    corpus_df: DataFrame,
    query_df: DataFrame,
    lsh: PStableLSH,
    num_cells: int,
    slice_rows: int,
    persist: Materializer,
) -> DataFrame:
    """Hash-partition buckets into cells, salting skewed ones, and replicate each query once per cell it probes."""

    def explode_buckets(
        vectors: DataFrame, hash_rows: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def compute_bucket_ids(column: pa.Array) -> pa.Array:
            bucket_ids = hash_rows(to_padded_matrix(column, lsh.dimensions))
            return to_list_array(
                bucket_ids.ravel(),
                np.arange(len(bucket_ids) + 1) * np.prod(bucket_ids.shape[1:]),
            )

        return vectors.withColumn(
            "bucket",
            explode(map_columns(compute_bucket_ids, "array<bigint>", "vector")),
        )

    entries = explode_buckets(corpus_df, lsh.buckets)
    probes = explode_buckets(query_df, lsh.probe_sequence).drop("vector")
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    skewed_buckets = broadcast_if_small(persist(slice_counts.filter(col("slices") > 1)))
    num_slices = coalesce("slices", lit(1))
    cell = pmod(xxhash64("bucket", "slice"), lit(num_cells)).alias("cell")

    entries = skew_join(entries, skewed_buckets, ["bucket"], "left").withColumn(
        "slice", pmod(xxhash64("vec_id"), num_slices)
    )
    all_slices = explode(sequence(lit(0), num_slices - 1))
    probes = skew_join(probes, skewed_buckets, ["bucket"], "left").withColumn(
        "slice", all_slices
    )
    cell_probes = probes.groupBy("vec_id", cell).agg(
        collect_set("bucket").alias("visits")
    )
    return _colocate_entries_and_queries(
        entries.select(cell, "vec_id", "vector", "bucket"),
        skew_join(cell_probes, query_df, ["vec_id"]),
    )


def _partition_for_brute_force(
    corpus_df: DataFrame, query_df: DataFrame, blocks: int
) -> DataFrame:
    """Hash-partition the vectors into single-bucket blocks and replicate the queries to every block."""
    bucket = lit(0).cast("bigint")
    entries = corpus_df.withColumns(
        {"cell": pmod(xxhash64("vec_id"), lit(blocks)), "bucket": bucket}
    )
    replicated_queries = query_df.withColumn(
        "cell", explode(sequence(bucket, bucket + blocks - 1))
    )
    return _colocate_entries_and_queries(
        entries, replicated_queries.withColumn("visits", array(bucket))
    )


def _colocate_entries_and_queries(entries: DataFrame, visits: DataFrame) -> DataFrame:
    """Partition by cell and sort entries by bucket, with queries last so they can be streamed rather than buffered."""
    combined = union_all([entries, visits]).withColumn(
        "is_query", col("bucket").isNull()
    )
    return combined.repartition("cell").sortWithinPartitions(
        "cell", "is_query", "bucket"
    )


def _search_cells(dimensions: int, k: int, batches: Batches) -> Iterator[Columns]:
    for _, cell_batches in groupby(
        _split_by_cell_and_row_type(batches), key=lambda batch: batch["cell"][0].as_py()
    ):
        entries = None
        for is_query, group in groupby(
            cell_batches, key=lambda batch: batch["is_query"][0].as_py()
        ):
            if not is_query:
                entries = pa.concat_batches(list(group))
            elif entries is not None:
                yield from _search_cell(entries, group, dimensions, k)


def _split_by_cell_and_row_type(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_rows(batches, _ROWS_PER_BATCH):
        for start, end in iter_run_bounds(
            batch["cell"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
        ):
            yield batch.slice(start, end - start)


def _search_cell(
    entries: pa.RecordBatch, queries: Batches, dimensions: int, k: int
) -> Iterator[Columns]:
    buckets = entries["bucket"].to_numpy()
    ids = entries["vec_id"].to_numpy()
    vectors = to_padded_matrix(entries["vector"], dimensions)
    for batch in slice_by_rows(queries, _QUERIES_PER_BATCH):
        yield from _concat_results(_search_buckets(buckets, ids, vectors, batch, k))


def _search_buckets(
    buckets: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_batch: pa.RecordBatch,
    k: int,
) -> list[Columns]:
    """Prune each bucket for all its queries at once, then rank each query's remaining candidates by exact distance."""
    query_ids = query_batch["vec_id"].to_numpy()
    queries = to_padded_matrix(query_batch["vector"], vectors.shape[1])
    probes = query_batch["visits"].flatten().to_numpy()
    query_indices = query_batch["visits"].value_parent_indices().to_numpy()
    starts, ends = (
        np.searchsorted(buckets, probes, side) for side in ("left", "right")
    )
    sizes = ends - starts

    prune_mask = np.zeros((len(queries), len(vectors)), bool)
    probe_order = np.argsort(probes)
    probe_order = probe_order[sizes[probe_order] > k + 1]
    for start, end in iter_run_bounds(probes[probe_order]):
        probe_idx = probe_order[start]
        bucket_queries = query_indices[probe_order[start:end]]
        if len(bucket_queries) * (sizes[probe_idx] - k - 1) >= _MIN_PAIRS_PRUNED:
            members = slice(starts[probe_idx], ends[probe_idx])
            prune_mask[bucket_queries, members] = _compute_prune_mask(
                queries[bucket_queries], vectors[members], k
            )

    results = []
    for start, end in iter_run_bounds(query_indices):
        query_idx = query_indices[start]
        probed_rows = concat_ranges(starts[start:end], sizes[start:end])
        candidates = probed_rows[~prune_mask[query_idx][probed_rows]]
        candidate_ids, first_indices = np.unique(ids[candidates], return_index=True)
        results.append(
            _nearest(
                query_ids[query_idx],
                queries[query_idx],
                candidate_ids,
                vectors[candidates[first_indices]],
                k,
            )
        )
    return results


@np.errstate(over="ignore", invalid="ignore")
def _compute_prune_mask(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Flag the vectors that cannot be among each query's ``k + 1`` nearest; the extra one allows for a self-match.

    A matrix product gives the squared distances minus the query's squared norm. This is fast but imprecise, so
    a vector is pruned only if its margin exceeds the rounding error here and in ``_nearest``. Overflow prunes nothing.
    """
    prune_mask = np.zeros((len(queries), len(vectors)), bool)
    if len(vectors) <= k + 1:
        return prune_mask
    squared_norms = np.vecdot(vectors, vectors)
    float_info = np.finfo(vectors.dtype)
    error_bound = (
        8
        * (vectors.shape[1] + 2)
        * (squared_norms.max() + np.vecdot(queries, queries))
        * float_info.eps
        + float_info.tiny
    )
    for start in range(0, len(queries), _QUERIES_PER_MATMUL):
        chunk = slice(start, start + _QUERIES_PER_MATMUL)
        estimates = squared_norms - 2 * queries[chunk] @ vectors.T
        cutoff = np.partition(estimates, k, axis=1)[:, k] + error_bound[chunk]
        prune_mask[chunk] = estimates > cutoff[:, None]
    return prune_mask


def _nearest(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Columns:
    diffs = vectors - query
    distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
    candidates = np.flatnonzero(ids != query_id)
    if len(candidates) > k:
        candidates = candidates[
            distances[candidates] <= np.partition(distances[candidates], k - 1)[k - 1]
        ]
    top_k = candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]
    return np.full(len(top_k), query_id), ids[top_k], distances[top_k]


def _concat_results(results: list[Columns]) -> Iterator[Columns]:
    if results:
        yield [np.concatenate(chunks) for chunks in zip(*results)]


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates across hash tables and cells, and return the top ``k`` per query."""
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return deduplicated.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )
