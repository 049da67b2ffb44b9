"""Near-duplicate detection using the Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, min_by, struct
from xxhash import xxh64_digest

from tradewind.llm.components import label_components
from tradewind.llm.gray_index import find_hamming_edges
from tradewind.llm.tables import drop_null_doc_ids, text_bytes
from tradewind.llm.tasks import map_columns
from tradewind.operators.joins import broadcast_if_small, skew_join
from tradewind.session import materialize, scratch

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of each row's full ``text`` as a signed integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, counting duplicates. A text shorter than
    ``shingle_words`` is a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return map_columns(
        partial(_compute_fingerprints, shingle_words), "bigint", text_bytes()
    )


def find_simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. Each connected
    component is identified by its smallest ``doc_id``. Fingerprints are deduplicated before indexing, so exact
    duplicates add no comparisons. Texts with no words are duplicates of each other. Returns one row per input
    row, including duplicate rows, except that rows with a null id are dropped.
    """
    fingerprints = drop_null_doc_ids(documents).select(
        col("doc_id").cast("bigint"), simhash_fingerprint(shingle_words).alias("node")
    )
    fingerprints = materialize(fingerprints)
    with scratch(documents.sparkSession) as materialize_temp:
        nodes = materialize_temp(
            fingerprints.groupBy("node").agg(
                F.min("doc_id").alias("first"), count("*").alias("holders")
            )
        )
        edges = find_hamming_edges(
            nodes.select(col("node").alias("fingerprint")),
            max_distance,
            materialize_temp,
        )
        duplicate_nodes = (
            nodes.join(label_components(edges), "node", "left")
            .filter(col("component").isNotNull() | (col("holders") > 1))
            .withColumn("component", coalesce("component", "node"))
        )
        component_ids = duplicate_nodes.groupBy("component").agg(
            F.min("first").alias("name")
        )
        node_labels = materialize(
            skew_join(duplicate_nodes, component_ids, ["component"]).select(
                "node", "name"
            )
        )
    return skew_join(
        fingerprints, broadcast_if_small(node_labels), ["node"], "left"
    ).select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("name", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each component from ``find_simhash_components``.

    All columns are preserved. If several rows share that id, only the one whose text sorts first is kept.
    """
    components = find_simhash_components(documents, shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("stays")
    id_stats = components.groupBy("doc_id").agg(is_canonical, count("*").alias("rows"))
    affected_ids = materialize(id_stats.filter(~col("stays") | (col("rows") > 1)))

    rows = drop_null_doc_ids(documents).select(
        col("doc_id").cast("bigint"), text_bytes(), struct("*").alias("document")
    )
    deduplicated = rows.join(
        broadcast_if_small(affected_ids), "doc_id", "left_anti"
    ).select("document")
    if not (tied_ids := affected_ids.filter("stays")).isEmpty():
        candidates = rows.join(
            broadcast_if_small(tied_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            candidates.agg(min_by("document", "text").alias("document")).select(
                "document"
            )
        )
    return deduplicated.select("document.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text.as_py().lower().split(), shingle_words)
        for text in texts
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
