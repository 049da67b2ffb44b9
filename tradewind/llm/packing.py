"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    struct,
)

from tradewind.llm.packing_plan import Pattern, plan_packing, compute_padded_widths
from tradewind.llm.tables import select_texts
from tradewind.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    map_batches,
    concat_ranges,
    slice_by_text_bytes,
)
from tradewind.llm.tokens import SLICE_BYTES, Vocabulary
from tradewind.operators.joins import broadcast_if_small
from tradewind.session import materialize

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, part int, width int, place bigint"
_SLOT_COLUMNS = ("width", "first_rank", "end_rank", "first_sequence", "repeats")
_IDS_PER_TASK = 2**22


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    max_depth: int = 3,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Split documents into pieces and assign each a position in a sequence of at most ``window`` tokens.

    Only documents longer than the window are split. Patterns of up to ``max_depth`` lengths are fitted to the
    histogram of all pieces by non-negative least squares, and the remainder is packed greedily. Each piece's
    sequence id is then computed from its rank among pieces of the same width. This avoids skew: ranking never
    shuffles all pieces of one width to a single task.

    Each piece has ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (contiguous from 0) and ``ids`` (bytes of ``vocabulary.dtype``). Null or empty
    text yields only the end token, duplicate rows are packed separately, and rows with a null id are dropped.

    ``derived`` defines additional columns to compute from a piece's ``ids``. They are evaluated before the
    shuffle by sequence, so no tokens are shuffled if the caller then drops ``ids``.
    """
    derived = dict(derived or {})
    pieces = materialize(
        map_batches(
            select_texts(documents),
            partial(_split_documents, vocabulary, window),
            _PIECE_SCHEMA,
        )
    )
    running_count = F.sum("count").over(Window.partitionBy("width").orderBy("part"))
    partition_counts = materialize(
        pieces.groupBy("width", "part")
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    histogram = dict(partition_counts.groupBy("width").sum("count").collect())
    slots = _build_slot_table(
        documents.sparkSession, plan_packing(histogram, window, max_depth)
    )

    rank = col("earlier") + col("place")
    assigned_pieces = (
        pieces.withColumns(derived)
        .join(broadcast_if_small(partition_counts), ["width", "part"])
        .join(broadcast(slots), "width")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .withColumn(
            "sequence_id",
            col("first_sequence") + (rank - col("first_rank")) % col("repeats"),
        )
        .repartition(
            _estimate_num_partitions(documents.sparkSession, histogram), "sequence_id"
        )
    )
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("width"), rank)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (F.sum("length").over(cumulative_window) - col("length")).alias("offset")
    return assigned_pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
        *derived,
    )


def build_padded_sequences(
    pieces: DataFrame, vocabulary: Vocabulary, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows padded to ``window`` tokens, with ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = np.array([pad_id], vocabulary.dtype).tobytes()
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * len(padding), lit(padding)).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_documents(
    vocabulary: Vocabulary, window: int, batches: Batches
) -> Iterator[Columns]:
    """Tokenize a partition's documents, split them into pieces, and number the pieces of each width."""
    partition_id = TaskContext.get().partitionId()
    running_counts = np.zeros(window + 1, np.int64)
    for batch in slice_by_text_bytes(batches, SLICE_BYTES):
        tokens, offsets = vocabulary.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        pieces_per_doc = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(batch.num_rows), pieces_per_doc)
        starts = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        ids = to_binary_array(
            tokens, np.append(offsets[doc_indices] + starts, len(tokens))
        )

        widths = compute_padded_widths(lengths, window)
        local_ranks = np.empty_like(lengths)
        width_counts = np.bincount(widths, minlength=window + 1)
        local_ranks[np.argsort(widths, kind="stable")] = concat_ranges(
            running_counts, width_counts
        )
        running_counts += width_counts
        partition_ids = np.full(len(widths), partition_id)
        yield batch["doc_id"].take(doc_indices), starts, lengths, doc_tokens[
            doc_indices
        ], ids, partition_ids, widths, local_ranks


def _estimate_num_partitions(spark: SparkSession, histogram: Mapping[int, int]) -> int:
    """Size partitions by token count. Spark's byte-based sizing would put far more narrow pieces into one sort."""
    total_tokens = sum(width * count for width, count in histogram.items())
    target_partitions = max(
        spark.sparkContext.defaultParallelism, total_tokens // _IDS_PER_TASK + 1
    )
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _build_slot_table(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Build the lookup table that assigns each width's rank ranges to sequences round-robin.

    Its size is bounded by the number of distinct widths.
    """
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in plan:
        for width, count in Counter(pattern).items():
            rows.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            width,
                            next_rank[width],
                            next_rank[width] + count * repeats,
                            next_sequence_id,
                            repeats,
                        ),
                    )
                )
            )
            next_rank[width] += count * repeats
        next_sequence_id += repeats
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64())))
    )
