"""Per-document token counts for flat token files, which have no index and end each document with a separator."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
)

from tradewind.files import HadoopDirectory
from tradewind.llm.shared_files import open_file, write_file_atomically
from tradewind.llm.tables import select_texts
from tradewind.llm.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    slice_by_text_bytes,
)
from tradewind.llm.tokens import SLICE_BYTES, Vocabulary
from tradewind.session import materialize

TOKEN_FILE_SUFFIX = ".tokens"

_BYTES_PER_TASK = 2**28


def write_flat_files(
    documents: DataFrame, vocabulary: Vocabulary, output_dir: str
) -> DataFrame:
    """Write each partition's token ids to one headerless file in a shared directory, without a shuffle.

    Returns a manifest mapping ``file`` and ``ordinal`` to ``doc_id``; document lengths are not recorded.
    Null or empty texts are written as just the separator, duplicate rows are preserved, and rows with a null
    id are dropped. Raises if an encoded text contains the separator, since readers would split it there.
    """
    HadoopDirectory(documents.sparkSession, output_dir).create()

    def write_partition(batches: Batches) -> Iterator[Columns]:
        slices = slice_by_text_bytes(batches, SLICE_BYTES)
        doc_ids = []

        def encode_batch(batch: pa.RecordBatch) -> bytes:
            tokens, _ = vocabulary.encode(batch["text"])
            if np.count_nonzero(tokens == vocabulary.end_id) != batch.num_rows:
                raise ValueError(
                    f"id {vocabulary.end_id} occurs within a text, so it cannot separate documents"
                )
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            return tokens.tobytes()

        if (first_slice := next(slices, None)) is not None:
            stem = f"{TaskContext.get().partitionId():06d}"
            file_name = write_file_atomically(
                output_dir,
                stem,
                TOKEN_FILE_SUFFIX,
                map(encode_batch, chain([first_slice], slices)),
            )
            ordinal = 0
            for batch_ids in doc_ids:
                yield pa.repeat(file_name, len(batch_ids)), ordinal + np.arange(
                    len(batch_ids)
                ), batch_ids
                ordinal += len(batch_ids)

    return materialize(
        map_batches(
            select_texts(documents),
            write_partition,
            "file string, ordinal bigint, doc_id bigint",
        )
    )


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    dtype: np.dtype | str = "<u2",
    pattern: str = f"*{TOKEN_FILE_SUFFIX}",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return the ``path``, ``ordinal``, ``start`` and ``n_tokens`` of every document in a directory of token files.

    Files are split into blocks that tasks scan independently, so one huge file is no slower than many
    small ones. A prefix scan over one row per block then computes the number of preceding documents and
    the end offset of the last one, even if it ended several blocks earlier.

    Counts include the separator. Tokens after a file's last separator form a document with ``terminated``
    set to false. Empty files and directories yield no rows. A file truncated mid-token raises an error.
    """
    block_bytes = block_tokens * np.dtype(dtype).itemsize
    file_listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    files = file_listing.select("path", "length").filter(col("length") > 0)
    block_offsets = sequence(lit(0).cast("bigint"), col("length") - 1, lit(block_bytes))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    blocks = files.withColumn("block", explode(block_offsets)).repartition(
        num_partitions
    )
    scan_blocks = partial(_find_document_ends, separator, np.dtype(dtype), block_bytes)
    document_ends = materialize(
        map_batches(
            blocks,
            scan_blocks,
            "path string, block bigint, ends array<bigint>, cut_off boolean",
        )
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = document_ends.select(
        "path", "block", size("ends").alias("size"), array_max("ends").alias("last")
    ).select(
        "path",
        "block",
        coalesce(F.sum("size").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_blocks), lit(0)).alias("end_before"),
    )
    starts = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    bounds = posexplode(
        arrays_zip(starts.alias("start"), col("ends").alias("end"))
    ).alias("place", "bounds")
    ends_with_stats = document_ends.join(prefix_stats, ["path", "block"]).withColumn(
        "last_place", size("ends") - 1
    )
    return ends_with_stats.select(
        "path", "documents_before", "cut_off", "last_place", bounds
    ).select(
        "path",
        (col("documents_before") + col("place")).alias("ordinal"),
        "bounds.start",
        (col("bounds.end") - col("bounds.start")).alias("n_tokens"),
        (~col("cut_off") | (col("place") < col("last_place"))).alias("terminated"),
    )


def _find_document_ends(
    separator: int, dtype: np.dtype, block_bytes: int, batches: Batches
) -> Iterator[Columns]:
    """Yield each block's document ends as exclusive token offsets within the file, skipping blocks with none."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        path = row["path"]
        block_offset = row["block"]
        remaining_bytes = row["length"] - row["block"]
        if remaining_bytes % dtype.itemsize:
            raise ValueError(f"{path} ends within an id of {dtype.itemsize} bytes")
        with open_file(path) as file:
            is_end = (
                np.frombuffer(
                    file.read_at(min(block_bytes, remaining_bytes), block_offset), dtype
                )
                == separator
            )
        is_unterminated = remaining_bytes <= block_bytes and not is_end[-1]
        is_end[-1] |= is_unterminated
        if len(ends := np.flatnonzero(is_end) + block_offset // dtype.itemsize + 1):
            yield [path], [block_offset], to_list_array(
                ends, np.array([0, len(ends)])
            ), [is_unterminated]
