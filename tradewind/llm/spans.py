"""Word span helpers. Only spans are passed between the stages of substring deduplication.

A span is a half-open range ``[start, end)`` of word indices. Documents are keyed by id and text
checksum, so rows that share an id never receive each other's spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, crc32

from tradewind.llm.tables import text_bytes, select_texts
from tradewind.llm.tasks import to_list_array, lengths_to_offsets
from tradewind.llm.words import HashedWords
from tradewind.operators.joins import can_broadcast

DOCUMENT_KEY = ["doc_id", "checksum"]
SPAN_FIELDS = "start int, end int"


def select_texts_with_checksum(
    documents: DataFrame, *extra_columns: Column
) -> DataFrame:
    return select_texts(
        documents, crc32(text_bytes()).alias("checksum"), *extra_columns
    )


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialized DataFrame. If its ids can be broadcast, only matching texts are shuffled."""
    if can_broadcast(doc_ids := df.select("doc_id")):
        texts = texts.join(broadcast(doc_ids), "doc_id", "left_semi")
    return df.join(texts.dropDuplicates(DOCUMENT_KEY), DOCUMENT_KEY)


def group_spans_by_text(
    words: HashedWords,
    starts: np.ndarray,
    ends: np.ndarray,
    **fields: pa.Array | np.ndarray,
) -> pa.Array:
    """Group sorted spans into one list per text, converting batch-wide word offsets to text-relative ones."""
    base_offsets = words.text_offsets[words.text_of(starts)]
    columns = {
        "start": (starts - base_offsets).astype(np.int32),
        "end": (ends - base_offsets).astype(np.int32),
        **fields,
    }
    spans = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return to_list_array(spans, np.searchsorted(starts, words.text_offsets))


def get_global_span_bounds(
    spans: pa.Array, words: HashedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text span lists and return their starts and ends as batch-wide word offsets."""
    flat_spans = spans.flatten()
    base_offsets = np.repeat(words.text_offsets[:-1], spans.value_lengths())
    return (
        base_offsets + flat_spans.field("start").to_numpy(),
        base_offsets + flat_spans.field("end").to_numpy(),
    )


def with_span_fields(
    spans: pa.Array, *retained_fields: str, **new_fields: pa.Array
) -> pa.Array:
    """Rebuild the span lists, keeping each span's ``retained_fields`` and adding ``new_fields``."""
    columns = {
        name: spans.flatten().field(name) for name in retained_fields
    } | new_fields
    span_structs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return to_list_array(span_structs, lengths_to_offsets(spans.value_lengths()))
