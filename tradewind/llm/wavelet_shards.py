"""Store a tokenized corpus as compressed shards that can be read, counted and searched without full decompression."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tradewind.files import HadoopDirectory
from tradewind.llm.shared_files import open_file, write_file_atomically
from tradewind.llm.tables import select_texts
from tradewind.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    iter_run_bounds,
    slice_by_text_bytes,
)
from tradewind.llm.tokens import SLICE_BYTES, Vocabulary
from tradewind.llm.wavelet_matrix import WaveletMatrix, serialize_shard
from tradewind.session import scratch

_MANIFEST = "manifest"
_SHARDS_PER_TASK = 16
_TOKENS_PER_BATCH = 2**20


class WaveletShards:
    """Reader for a shard directory. Its Parquet ``manifest`` lists each ``file`` with its ``start`` and ``tokens``.

    Positions are zero-based token offsets into the whole corpus. Queries run across the shards in parallel.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.manifest = spark.read.schema(
            "file string, start bigint, tokens bigint"
        ).parquet(f"{folder}/{_MANIFEST}")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` and its ``ids`` as little-endian uint32."""
        return self._ask(
            self.manifest, _read_documents, "doc_id bigint, start bigint, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, reading only the required shards and blocks."""
        overlapping_shards = self.manifest.filter(
            (col("start") < end) & (col("start") + col("tokens") > start)
        )
        return self._ask(
            overlapping_shards,
            partial(_read_token_range, start, end),
            "position bigint, token bigint",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each given ``token``."""
        shard_counts = self._ask(
            self.manifest,
            partial(_count_tokens, sorted(set(tokens))),
            "token bigint, occurrences bigint",
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` in that document."""
        return self._ask(
            self.manifest,
            partial(_find_occurrences, token),
            "position bigint, doc_id bigint, offset bigint",
        )

    def _ask(
        self,
        shards: DataFrame,
        query_fn: Callable[[WaveletMatrix, int], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def query_partition(batches: Batches) -> Iterator[Columns]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                with open_file(f"{folder}/{shard['file']}") as file:
                    yield from query_fn(WaveletMatrix(file), shard["start"])

        num_partitions = max(
            shards.sparkSession.sparkContext.defaultParallelism,
            shards.count() // _SHARDS_PER_TASK,
        )
        return map_batches(shards.repartition(num_partitions), query_partition, schema)


def write_wavelet_shards(
    documents: DataFrame, vocabulary: Vocabulary, folder: str, shard_tokens: int = 2**23
) -> WaveletShards:
    """Tokenize full documents and write them to a new shared directory in ascending ``doc_id`` order.

    A shard is closed once it reaches ``shard_tokens`` tokens; documents never span shards. The manifest is
    written last and lists only files from successful tasks. Null or empty text is encoded as just the
    end-of-document id. Rows with a null id are dropped. Rows with duplicate ids are kept as separate
    documents, ordered by text. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    HadoopDirectory(spark, folder).create()

    def write_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, (tokens, doc_ids, lengths) in enumerate(
            _pack_shards(batches, vocabulary, shard_tokens)
        ):
            content = serialize_shard(tokens, doc_ids, lengths_to_offsets(lengths))
            file_name = write_file_atomically(
                folder, f"{partition_id:06d}-{shard_index:04d}", ".wavelet", content
            )
            yield [file_name], [partition_id], [start], [len(tokens)]
            start += len(tokens)

    sorted_docs = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with scratch(spark) as materialize:
        shards = materialize(
            map_batches(
                sorted_docs,
                write_partition,
                "file string, part int, start bigint, tokens bigint",
            )
        )
        # Only one row per shuffle partition, so the unpartitioned window below is cheap.
        partition_sizes = shards.groupBy("part").agg(F.sum("tokens").alias("size"))
        partition_offsets = partition_sizes.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("earlier"),
        )
        manifest = shards.join(broadcast(partition_offsets), "part").withColumn(
            "start", col("earlier") + col("start")
        )
        manifest.select("file", "start", "tokens").write.parquet(
            f"{folder}/{_MANIFEST}"
        )
    return WaveletShards(spark, folder)


def _pack_shards(
    batches: Batches, vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Yield the tokens, document ids and document lengths for each shard."""
    buffer, remaining_capacity = [], shard_tokens
    for batch in slice_by_text_bytes(batches, SLICE_BYTES):
        (tokens, offsets), doc_ids = (
            vocabulary.encode(batch["text"]),
            batch["doc_id"].to_numpy().copy(),
        )
        start_doc = 0
        while start_doc < len(doc_ids):
            end_doc = min(
                np.searchsorted(offsets, offsets[start_doc] + remaining_capacity),
                len(doc_ids),
            )
            lengths = np.diff(offsets[start_doc : end_doc + 1])
            buffer.append(
                (
                    tokens[offsets[start_doc] : offsets[end_doc]],
                    doc_ids[start_doc:end_doc],
                    lengths,
                )
            )
            remaining_capacity = remaining_capacity - (
                offsets[end_doc] - offsets[start_doc]
            )
            start_doc = end_doc
            if remaining_capacity <= 0:
                shard, buffer, remaining_capacity = (
                    [np.concatenate(chunks) for chunks in zip(*buffer)],
                    [],
                    shard_tokens,
                )
                yield shard
    if buffer:
        yield [np.concatenate(chunks) for chunks in zip(*buffer)]


def _read_documents(shard: WaveletMatrix, start: int) -> Iterator[Columns]:
    tokens = shard.decode()
    offsets = shard.doc_offsets
    for start_doc, end_doc in iter_run_bounds(offsets[:-1] // _TOKENS_PER_BATCH):
        ids = to_binary_array(
            tokens[offsets[start_doc] : offsets[end_doc]],
            offsets[start_doc : end_doc + 1] - offsets[start_doc],
        )
        yield shard.doc_ids[start_doc:end_doc], start + offsets[start_doc:end_doc], ids


def _read_token_range(
    first: int, end: int, shard: WaveletMatrix, start: int
) -> Iterator[Columns]:
    end = min(end - start, shard.length)
    for batch_start in range(max(first - start, 0), end, _TOKENS_PER_BATCH):
        positions = np.arange(batch_start, min(batch_start + _TOKENS_PER_BATCH, end))
        yield start + positions, shard.access(positions)


def _count_tokens(
    tokens: list[int], shard: WaveletMatrix, start: int
) -> Iterator[Columns]:
    yield tokens, [shard.count(token) for token in tokens]


def _find_occurrences(
    token: int, shard: WaveletMatrix, start: int
) -> Iterator[Columns]:
    positions = shard.occurrences(token)
    doc_indices = np.searchsorted(shard.doc_offsets, positions, side="right") - 1
    yield start + positions, shard.doc_ids[doc_indices], positions - shard.doc_offsets[
        doc_indices
    ]
