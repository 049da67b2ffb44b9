"""Exact duplicate passage detection, independent of paragraph boundaries.

Paragraphs that quote the same passage can still be dissimilar overall, so every sliding window of words also
gets a MinHash: the minimum hash of its long shingles. Identical windows always collide. Consecutive windows
usually share that hash, so one row represents a whole run of them (Schleimer, Wilkerson and Aiken, 2003).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, struct

from tradewind.llm.spans import (
    DOCUMENT_KEY,
    SPAN_FIELDS,
    get_global_span_bounds,
    with_span_fields,
    group_spans_by_text,
)
from tradewind.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from tradewind.llm.words import HashedWords
from tradewind.operators.joins import broadcast_if_small, skew_join
from tradewind.session import Materializer

MINHASH_RUNS_TYPE = f"array<struct<{SPAN_FIELDS}, min_hash bigint>>"
HASHED_WINDOWS_TYPE = "array<struct<min_hash bigint, start array<int>, end array<int>, hash array<bigint>>>"


def sketch_minhash_runs(words: HashedWords, window: int) -> pa.Array:
    """Return the runs of consecutive windows that share a MinHash, grouped by text."""
    positions = concat_ranges(
        words.text_offsets[:-1], np.maximum(np.diff(words.text_offsets) - window + 1, 0)
    )
    min_hashes = _compute_minhashes(words, window)[positions]
    run_starts = find_run_starts(positions - np.arange(len(positions)), min_hashes)
    starts = positions[run_starts]
    window_counts = np.diff(run_starts, append=len(positions))
    return group_spans_by_text(
        words,
        starts,
        starts + window_counts + window - 1,
        min_hash=min_hashes[run_starts],
    )


def colliding_stretches(stretches: DataFrame, keep: Materializer) -> DataFrame:
    """Return each run whose MinHash occurs in multiple documents, as a ``stretch`` with its document key."""
    hash_stats = stretches.groupBy("min_hash").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    collisions = skew_join(
        stretches,
        broadcast_if_small(keep(hash_stats.filter("shared").drop("shared"))),
        ["min_hash"],
    )
    return collisions.select(
        *DOCUMENT_KEY, struct("start", "end", "min_hash").alias("stretch")
    )


def hash_windows(words: HashedWords, stretches: pa.Array, window: int) -> pa.Array:
    """Return the span and hash of every window in the given runs, merging consecutive identical windows."""
    starts, ends = get_global_span_bounds(stretches, words)
    window_counts = ends - starts - window + 1
    hashes = words.shingles(window)[concat_ranges(starts, window_counts)]
    run_starts = find_run_starts(
        np.repeat(np.arange(len(window_counts)), window_counts), hashes
    )
    starts = concat_ranges(
        stretches.flatten().field("start").to_numpy(), window_counts
    )[run_starts]
    ends = starts + np.diff(run_starts, append=len(hashes)) + window - 1
    offsets = np.searchsorted(run_starts, lengths_to_offsets(window_counts))
    fields = {
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
        "hash": hashes[run_starts],
    }
    return with_span_fields(
        stretches,
        "min_hash",
        **{name: to_list_array(values, offsets) for name, values in fields.items()},
    )


def find_duplicate_passages(hashed_windows: DataFrame) -> DataFrame:
    """Return the spans of windows that also occur in an earlier document, matched on 128 bits of hash."""
    join_keys = ["min_hash", "hash"]
    windows = hashed_windows.select(
        *DOCUMENT_KEY, "min_hash", inline(arrays_zip("start", "end", "hash"))
    )
    owners = windows.groupBy(*join_keys).agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    shared_windows = skew_join(
        windows, owners.filter(col("owner") < col("last")).drop("last"), join_keys
    )
    return shared_windows.filter(col("doc_id") > col("owner")).select(
        *DOCUMENT_KEY, "start", "end"
    )


def _compute_minhashes(words: HashedWords, window: int) -> np.ndarray:
    """Return the minimum shingle hash of each sliding window.

    Shingles span two fifths of a window: too long to recur by chance, but short enough for many windows to share.
    """
    shingle_words = max(2 * window // 5, 1)
    min_hashes = words.shingles(shingle_words)
    covered_words = shingle_words
    while step := min(covered_words - shingle_words + 1, window - covered_words):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step
    return min_hashes
