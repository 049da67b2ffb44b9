"""Near-duplicate paragraph detection: MinHash LSH generates candidates and exact Jaccard similarity verifies them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from tradewind.llm.components import (
    label_components,
    map_block_pairs,
    reduce_to_star_edges,
)
from tradewind.llm.spans import (
    DOCUMENT_KEY,
    SPAN_FIELDS,
    get_global_span_bounds,
    with_span_fields,
    group_spans_by_text,
)
from tradewind.llm.tasks import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_run_bounds,
)
from tradewind.llm.words import HashedWords
from tradewind.operators.joins import broadcast_if_small, skew_join
from tradewind.session import Materializer

PARAGRAPHS_TYPE = f"array<struct<{SPAN_FIELDS}, digest binary, bands array<bigint>>>"
SHINGLE_SETS_TYPE = "array<struct<node bigint, shingles array<bigint>>>"

_TILE_ROWS = 512
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class Banding:
    """LSH parameters for a signature of ``bands * rows`` hashes. Paragraphs collide if all rows of any band match."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding whose collision probability at the threshold is at least ``recall``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def find_paragraph_bounds(words: HashedWords, min_words: int) -> np.ndarray:
    """Return the start and end of each paragraph as global word offsets across all texts.

    A line with at least ``min_words`` words is a paragraph. Consecutive shorter lines are merged until they reach
    that length. Any remainder before a long line or the end of the text is appended to the last merged paragraph.
    """
    nonempty_lines = np.flatnonzero(np.diff(words.line_offsets))
    starts = words.line_offsets[nonempty_lines]
    ends = words.line_offsets[nonempty_lines + 1]
    bounds = []
    for start_line, end_line in iter_run_bounds(
        words.text_of(starts), ends - starts >= min_words
    ):
        start = int(starts[start_line])
        run_end = int(ends[end_line - 1])
        for end in ends[start_line:end_line].tolist():
            if end - start >= min_words and not 0 < run_end - end < min_words:
                bounds.append((start, end))
                start = end
    return np.array(bounds, np.int64).reshape(-1, 2).T


def sketch_paragraphs(
    words: HashedWords, min_words: int, shingle_words: int, banding: Banding
) -> pa.Array:
    """Return the span, digest and band hashes of each paragraph, grouped by text."""
    starts, ends = find_paragraph_bounds(words, min_words)
    shingle_counts = ends - starts - shingle_words + 1
    shingles = words.shingles(shingle_words)[
        concat_ranges(starts, shingle_counts)
    ].view(np.uint64)
    offsets = lengths_to_offsets(shingle_counts)[:-1]

    # Multiplying by an odd number permutes the hashes.
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(banding.bands, banding.rows), dtype=np.uint64
        )
        | 1
    )
    band_hashes = np.zeros((len(starts), banding.bands), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        band_hashes[:, band] += np.minimum.reduceat(shingles * multiplier, offsets)

    digests = pa.array(
        [xxh3_128_digest(words.hashes[start:end]) for start, end in zip(starts, ends)],
        pa.binary(),
    )
    band_lists = to_list_array(
        band_hashes.view(np.int64).ravel(), np.arange(len(starts) + 1) * banding.bands
    )
    return group_spans_by_text(words, starts, ends, digest=digests, bands=band_lists)


def build_shingle_sets(
    words: HashedWords, paragraphs: pa.Array, shingle_words: int
) -> pa.Array:
    """Return the distinct shingles of each paragraph."""
    shingles = words.shingles(shingle_words)
    shingle_sets = [
        np.unique(shingles[start : end - shingle_words + 1])
        for start, end in zip(*get_global_span_bounds(paragraphs, words))
    ]
    return with_span_fields(
        paragraphs, "node", shingles=pa.array(shingle_sets, pa.list_(pa.int64()))
    )


class LSHBuckets:
    """Paragraph sketches bucketed by band hash. Exact duplicates share a single node."""

    def __init__(self, paragraphs: DataFrame, materialize: Materializer):
        self._paragraphs = paragraphs
        self._keep = materialize
        first_occurrence = F.min(struct(*DOCUMENT_KEY, "start", "end", "bands")).alias(
            "first"
        )
        unique_paragraphs = paragraphs.groupBy("digest").agg(
            first_occurrence, count("*").alias("copies")
        )
        node_id = monotonically_increasing_id().alias("node")
        self._nodes = materialize(
            unique_paragraphs.select("digest", "copies", "first.*", node_id)
        )

        node_bands = self._nodes.select(
            "node", "copies", explode("bands").alias("band")
        )
        buckets = node_bands.groupBy("band").agg(
            max_by("node", "copies").alias("pivot"), count("*").alias("members")
        )
        collisions = materialize(buckets.filter(col("members") > 1))
        self._members = materialize(
            skew_join(
                node_bands.drop("copies"), broadcast_if_small(collisions), ["band"]
            )
        )

    def colliding(self) -> DataFrame:
        """Return one ``paragraph`` and its document key for each node that shares a bucket."""
        nodes = self._nodes.join(
            broadcast_if_small(self._members.select("node")), "node", "left_semi"
        )
        return nodes.select(
            *DOCUMENT_KEY, struct("start", "end", "node").alias("paragraph")
        )

    def repeated(self, shingle_sets: DataFrame, threshold: float) -> DataFrame:
        """Return the spans of paragraphs whose near-duplicate cluster also occurs in an earlier document."""
        clustered_nodes = (
            self._nodes.join(
                broadcast_if_small(
                    label_components(self._links(shingle_sets, threshold))
                ),
                "node",
                "left",
            )
            .filter(col("component").isNotNull() | (col("copies") > 1))
            .select(
                "digest", "doc_id", coalesce("component", "node").alias("component")
            )
        )
        owners = clustered_nodes.groupBy("component").agg(
            F.min("doc_id").alias("owner")
        )
        digest_owners = broadcast_if_small(
            self._keep(
                skew_join(clustered_nodes, owners, ["component"]).select(
                    "digest", "owner"
                )
            )
        )
        duplicates = skew_join(self._paragraphs, digest_owners, ["digest"]).filter(
            col("doc_id") > col("owner")
        )
        return duplicates.select(*DOCUMENT_KEY, "start", "end")

    def _links(self, shingle_sets: DataFrame, threshold: float) -> DataFrame:
        """Return edges that put every candidate pair meeting the threshold in the same connected component.

        Each bucket member is first compared with the pivot, the member with the most copies. This resolves a large
        cluster of near-duplicates with one comparison per member. Members that do not match the pivot and are not
        pruned are then compared with all other members.
        """
        members = self._members.filter(col("node") != col("pivot"))
        pairs = members.select("node", "pivot").distinct().join(shingle_sets, "node")
        pair_shingles = skew_join(
            pairs, shingle_sets.toDF("pivot", "others"), ["pivot"]
        )
        overlaps = pair_shingles.withColumn(
            "common", F.size(array_intersect("shingles", "others"))
        )
        similarity = col("common") / (
            F.size("shingles") + F.size("others") - col("common")
        )
        pivot_results = self._keep(
            overlaps.select("node", "pivot", (similarity < threshold).alias("probe"))
        )
        pivot_edges = pivot_results.filter(~col("probe")).select(
            "node", col("pivot").alias("neighbor")
        )

        compared_members = members.filter(col("members") > 2).join(
            broadcast_if_small(pivot_results), ["node", "pivot"]
        )
        unresolved_buckets = compared_members.filter("probe").select("band").distinct()
        bucket_members = self._keep(
            skew_join(compared_members, unresolved_buckets, ["band"]).select(
                "band", "node", "probe"
            )
        )
        candidates = self._keep(
            _prune_candidates(bucket_members, shingle_sets, threshold)
        )
        compare_block = partial(_find_similar_pairs_in_block, threshold)
        return pivot_edges.union(
            map_block_pairs(
                candidates,
                "band",
                compare_block,
                "node bigint, neighbor bigint",
                _TILE_ROWS,
            )
        )


def _prune_candidates(
    bucket_members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Drop bucket members that cannot reach the threshold with any other, and attach ``shingles`` to the rest.

    A shingle unique to one member adds to every union but to no intersection. The resulting Jaccard upper bound
    eliminates large buckets of paragraphs that only quote the same passage or are heavily edited variants of a text.
    """
    shingle_sets = shingle_sets.join(bucket_members, "node", "left_semi")
    shingles = shingle_sets.select("node", explode("shingles").alias("shingle"))
    shingle_frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_counts = (
        shingle_frequencies.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    size = F.size("shingles")
    num_unique = coalesce("own", lit(0))
    members = bucket_members.join(
        shingle_sets.join(unique_counts, "node", "left").filter(
            (size - num_unique) / size >= threshold
        ),
        "node",
    )
    min_sizes = members.groupBy("band").agg(F.min(size).alias("smallest"))
    candidates = skew_join(members, min_sizes, ["band"]).filter(
        (size - num_unique) / (num_unique + col("smallest")) >= threshold
    )
    return candidates.select(*bucket_members.columns, "shingles")


def _find_similar_pairs_in_block(
    threshold: float, probes: pa.RecordBatch, members: pa.RecordBatch
) -> Columns:
    """Return star edges connecting the probe-member pairs whose Jaccard similarity meets the threshold.

    Exact intersection sizes are computed by multiplying indicator matrices over the shingles present on both sides.
    """
    shingle_sets = pa.concat_arrays([probes["shingles"], members["shingles"]])
    shingles = shingle_sets.flatten().to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    shared_shingles = np.intersect1d(
        shingles[row_indices < len(probes)], shingles[row_indices >= len(probes)]
    )
    positions = np.flatnonzero(np.isin(shingles, shared_shingles))
    positions = positions[np.argsort(shingles[positions])]
    blocks, columns = np.divmod(
        np.searchsorted(shared_shingles, shingles[positions]), _SHINGLES_PER_BATCH
    )

    intersection_sizes = np.zeros((len(probes), len(members)))
    for start, end in iter_run_bounds(blocks):
        indicator = np.zeros((len(shingle_sets), columns[end - 1] + 1), np.float32)
        indicator[row_indices[positions[start:end]], columns[start:end]] = 1
        intersection_sizes += indicator[: len(probes)] @ indicator[len(probes) :].T
    left, right = np.nonzero(
        intersection_sizes
        / (sizes[: len(probes), None] + sizes[len(probes) :] - intersection_sizes)
        >= threshold
    )
    return reduce_to_star_edges(
        probes["node"].to_numpy()[left], members["node"].to_numpy()[right]
    )
