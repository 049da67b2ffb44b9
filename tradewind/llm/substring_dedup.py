"""Substring deduplication: remove long passages duplicated across documents, keeping one copy of each."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tradewind.llm.paragraph_minhash import (
    PARAGRAPHS_TYPE,
    SHINGLE_SETS_TYPE,
    Banding,
    LSHBuckets,
    build_shingle_sets,
    sketch_paragraphs,
    tune_bands,
)
from tradewind.llm.passages import (
    HASHED_WINDOWS_TYPE,
    MINHASH_RUNS_TYPE,
    colliding_stretches,
    hash_windows,
    find_duplicate_passages,
    sketch_minhash_runs,
)
from tradewind.llm.spans import DOCUMENT_KEY, select_texts_with_checksum, join_texts
from tradewind.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_columns,
    slice_by_text_bytes,
)
from tradewind.llm.words import HashedWords, find_word_bounds, word_count
from tradewind.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    skew_join,
    union_all,
)
from tradewind.session import run_in_parallel, materialize, scratch

_SKETCH_SCHEMA = f"doc_id bigint, checksum bigint, digest binary, words int, paragraphs {PARAGRAPHS_TYPE}, stretches {MINHASH_RUNS_TYPE}"
_VERIFICATION_SCHEMA = f"doc_id bigint, checksum bigint, paragraphs {SHINGLE_SETS_TYPE}, stretches {HASHED_WINDOWS_TYPE}"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for detecting duplicate spans.

    Attributes:
        min_words: minimum length of a duplicate span. Shorter lines are merged into paragraphs of this length.
        threshold: minimum Jaccard similarity of shingle sets for two paragraphs to count as duplicates.
        shingle_words: number of words per shingle.
        recall: minimum probability that two paragraphs exactly at the threshold are compared.
        max_hashes: maximum MinHash signature length allowed to reach that recall.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if self.min_words < max(self.shingle_words, 2):
            raise ValueError(
                "a repeat must have at least two words and one whole shingle"
            )


def find_duplicate_spans(
    documents: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``checksum`` and the disjoint word ``spans`` to remove, for documents that have any.

    A paragraph is a line of at least ``min_words`` words, or consecutive shorter lines that together reach that
    length. It is a duplicate if similar paragraphs transitively connect it to a document with a smaller id.
    Any run of ``min_words`` words is a duplicate if it also appears in a document with a smaller id, ignoring
    line breaks. Matching is ASCII case-insensitive. Repetition within a single document and duplicate rows are
    not flagged. Null, empty and short texts have no duplicate spans, and rows with a null id are ignored.
    """
    spark = documents.sparkSession
    texts = select_texts_with_checksum(documents)
    banding = tune_bands(repeats.threshold, repeats.recall, repeats.max_hashes)
    with scratch(spark) as materialize_temp:
        sketches = map_batches(
            texts, partial(_sketch_documents, repeats, banding), _SKETCH_SCHEMA
        )
        sketches = materialize_temp(sketches.filter(col("words") >= repeats.min_words))

        # Flag exact duplicates in full and exclude them from the search: they add no matches beyond the original's.
        originals = sketches.groupBy("digest").agg(F.min("doc_id").alias("owner"))
        exact_duplicates = skew_join(sketches, originals, ["digest"]).filter(
            col("doc_id") > col("owner")
        )
        exact_duplicates = materialize_temp(
            exact_duplicates.select(
                *DOCUMENT_KEY, lit(0).alias("start"), col("words").alias("end")
            )
        )
        remaining = sketches.join(
            broadcast_if_small(exact_duplicates), DOCUMENT_KEY, "left_anti"
        )

        paragraphs, runs = (
            remaining.select(*DOCUMENT_KEY, inline(column))
            for column in ("paragraphs", "stretches")
        )
        searches = [
            partial(LSHBuckets, paragraphs, materialize_temp),
            partial(colliding_stretches, runs, materialize_temp),
        ]
        buckets, runs = run_in_parallel(spark, searches)

        # Fetch each candidate's text once to verify both paragraph and passage collisions.
        collisions = union_all([buckets.colliding(), runs]).groupBy(*DOCUMENT_KEY)
        candidates = materialize_temp(
            collisions.agg(
                *(
                    collect_set(column).alias(column)
                    for column in ("paragraph", "stretch")
                )
            )
        )
        hashes = materialize_temp(
            map_batches(
                join_texts(candidates, texts),
                partial(_compute_verification_hashes, repeats),
                _VERIFICATION_SCHEMA,
            )
        )
        duplicate_paragraphs = buckets.repeated(
            hashes.select(inline("paragraphs")), repeats.threshold
        )
        spans = union_all(
            [
                exact_duplicates,
                duplicate_paragraphs,
                find_duplicate_passages(
                    hashes.select(*DOCUMENT_KEY, inline("stretches"))
                ),
            ]
        )
        spans_by_document = spans.groupBy(*DOCUMENT_KEY).agg(
            collect_set(array("start", "end")).alias("spans")
        )
        merged_spans = map_columns(
            _merge_spans, "array<struct<start int, end int>>", "spans"
        )
        return materialize(spans_by_document.withColumn("spans", merged_spans))


def remove_duplicate_spans(
    documents: DataFrame, duplicate_spans: DataFrame
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans``.

    Returns ``doc_id``, ``text``, ``removed_words`` and the original row as ``document``. The text on either side
    of a removed span is joined with a newline if the removed text contained one, otherwise with a space.
    Other texts, including nulls, are unchanged. If the affected ids can be broadcast, only those documents are shuffled.
    """
    rows = select_texts_with_checksum(documents, struct("*").alias("document"))
    if can_broadcast(doc_ids := duplicate_spans.select("doc_id")):
        affected = rows.join(broadcast(doc_ids), "doc_id", "left_semi")
        parts = [rows.join(broadcast(doc_ids), "doc_id", "left_anti")]
    else:
        affected, parts = rows, []
    remaining_text = map_columns(
        _remove_spans_batch,
        "binary",
        when(col("spans").isNotNull(), col("document.text")),
        "spans",
    )
    parts.append(
        affected.drop("text")
        .join(duplicate_spans, DOCUMENT_KEY, "left")
        .withColumn("remainder", remaining_text)
    )
    removed_words = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return union_all(parts).select(
        "doc_id",
        coalesce(col("remainder").cast("string"), "document.text").alias("text"),
        coalesce(removed_words, lit(0)).alias("removed_words"),
        "document",
    )


def deduplicate_substrings(
    documents: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate spans, update ``n_chars`` if present, and drop documents that lose all their words."""
    deduplicated = remove_duplicate_spans(
        documents, find_duplicate_spans(documents, repeats)
    )
    is_modified = col("removed_words") > 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in documents.columns:
        document = document.withField(
            "n_chars",
            when(is_modified, length("text")).otherwise(col("document.n_chars")),
        )
    retained = deduplicated.filter(
        ~is_modified | (col("removed_words") < word_count("document.text"))
    )
    return retained.select(document.alias("document")).select("document.*")


def _sketch_documents(
    repeats: SubstringDedupConfig, banding: Banding, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_by_text_bytes(batches, 2**19):
        words = HashedWords(batch["text"])
        yield (
            batch["doc_id"],
            batch["checksum"],
            [xxh3_128_digest(text.as_py()) for text in batch["text"]],
            np.diff(words.text_offsets),
            sketch_paragraphs(words, repeats.min_words, repeats.shingle_words, banding),
            sketch_minhash_runs(words, repeats.min_words),
        )


def _compute_verification_hashes(
    repeats: SubstringDedupConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_by_text_bytes(batches):
        words = HashedWords(batch["text"])
        shingle_sets = build_shingle_sets(
            words, batch["paragraph"], repeats.shingle_words
        )
        yield batch["doc_id"], batch["checksum"], shingle_sets, hash_windows(
            words, batch["stretch"], repeats.min_words
        )


def _merge_spans(documents: pa.Array) -> pa.Array:
    """Merge each document's overlapping or adjacent ``(start, end)`` pairs into sorted, disjoint spans."""
    merged = []
    for pairs in documents:
        starts, ends = np.sort(
            pairs.values.flatten().to_numpy().reshape(-1, 2), axis=0
        ).T
        has_gap = starts[1:] > ends[:-1]
        merged.append(
            list(
                zip(
                    starts[np.append(True, has_gap)].tolist(),
                    ends[np.append(has_gap, True)].tolist(),
                )
            )
        )
    return pa.array(
        merged, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.binary()), spans.to_pylist())
    return pa.array(
        [
            _remove_spans(text.as_py(), text_spans) if text_spans else None
            for text, text_spans in pairs
        ],
        pa.binary(),
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    word_bounds = find_word_bounds(text)
    segments = []
    position = 0
    for span in spans:
        # Remove the whitespace on both sides of the span as well.
        start_byte = word_bounds[span["start"] - 1, 1] if span["start"] else 0
        end_byte = (
            word_bounds[span["end"], 0] if span["end"] < len(word_bounds) else len(text)
        )
        segments.append(text[position:start_byte])
        if start_byte > 0 and end_byte < len(text):
            segments.append(b"\n" if b"\n" in text[start_byte:end_byte] else b" ")
        position = end_byte
    return b"".join([*segments, text[position:]])
