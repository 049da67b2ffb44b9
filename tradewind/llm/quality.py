"""A text quality classifier based on which of two dictionaries compresses a text better."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tradewind.llm.calibration import Calibration, calibrate, sample_labelled_documents
from tradewind.llm.tables import text_bytes
from tradewind.llm.tasks import map_columns
from tradewind.session import scratch

_COMPRESSION_LEVEL = 3
# Zstandard recommends training on 100 times the dictionary size.
_TRAINING_RATIO = 100
# Compress in chunks of this size; otherwise a long text would mostly reference itself instead of the dictionary.
_CHUNK_BYTES = 1024
# Smooth the features by adding this many neutral bytes to each text's length, so very short texts are weak evidence.
_PRIOR_BYTES = 64
_DEFAULT_CALIBRATION = Calibration(0.0, (0.0, 0.0, 0.0))


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on low-quality and high-quality text."""

    bad: bytes
    good: bytes

    def features(self) -> list[Column]:
        """Return three compression features for the ``text`` column.

        These are the bytes saved by the good dictionary and the larger compressed size, both per input byte, and
        the weight of the prior. The second matters because repetitive text compresses well without either
        dictionary, so the two sizes barely differ. Using the smaller size instead would be biased for the texts
        that a dictionary was trained on.
        """
        sizes = map_columns(
            self._compressed_sizes, "bad bigint, good bigint", text_bytes()
        )
        length = F.length(text_bytes()) + _PRIOR_BYTES
        return [
            (sizes["bad"] - sizes["good"]) / length,
            greatest(sizes["bad"], sizes["good"]) / length,
            1 / length,
        ]

    def _compressed_sizes(self, texts: pa.Array) -> pa.Array:
        sizes = [
            np.fromiter(_compute_compressed_sizes(dictionary, texts), np.int64)
            for dictionary in (self.bad, self.good)
        ]
        return pa.StructArray.from_arrays(sizes, ["bad", "good"])


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def score(self) -> Column:
        """Return the probability that the full ``text`` value is high quality. Nulls are scored as empty text."""
        return self.calibration.probability(self.dictionaries.features())


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 6000,
    dictionary_bytes: int = 110 * 1024,
) -> QualityModel:
    """Fit a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    At most ``max_per_label`` documents are sampled per label, and half are held out for calibration. Each
    dictionary is trained on complete texts from the other half, up to 100 times ``dictionary_bytes``; only
    those texts are collected to the driver. If either label has no examples, every text scores 0.5.
    """
    is_train = col("draw") % 2 == 0
    with scratch(documents.sparkSession) as materialize:
        sample = sample_labelled_documents(
            documents, labels, max_per_label, materialize
        )
        train_examples = sample.filter(
            is_train & (F.length("text") <= 10 * dictionary_bytes)
        )
        chunks_by_label = _select_training_chunks(
            train_examples, _TRAINING_RATIO * dictionary_bytes
        )
        # Use the same size for both dictionaries so that neither compresses better just by being larger.
        size = min(
            dictionary_bytes,
            *(sum(map(len, chunks)) // 2 + _CHUNK_BYTES for chunks in chunks_by_label),
        )
        dictionaries = CompressionDictionaries(
            *(
                _train_dictionary(sorted(chunks, key=zlib.crc32), size)
                for chunks in chunks_by_label
            )
        )
        return QualityModel(
            dictionaries,
            calibrate(sample.filter(~is_train), dictionaries.features())
            or _DEFAULT_CALIBRATION,
        )


def _select_training_chunks(examples: DataFrame, max_bytes: int) -> list[list[bytes]]:
    """Return, for each label, the chunks of as many complete texts as fit in ``max_bytes``."""
    total_bytes, draw_cutoffs = [0, 0], [None, None]
    for draw, label, length in sorted(
        examples.select("draw", "label", F.length("text")).collect()
    ):
        total_bytes[label] += length
        if total_bytes[label] <= max_bytes:
            draw_cutoffs[label] = draw
    rows = (
        examples.filter(col("draw") <= lit(draw_cutoffs)[col("label")])
        .select("label", "text")
        .collect()
    )
    return [
        [
            chunk
            for row in rows
            if row.label == label
            for chunk in _split_into_chunks(bytes(row.text))
        ]
        for label in (0, 1)
    ]


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return (
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    )


def _compute_compressed_sizes(dictionary: bytes, texts: pa.Array) -> Iterator[int]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    frame_overhead = len(compress(b""))
    return (
        sum(
            len(compress(chunk)) - frame_overhead
            for chunk in _split_into_chunks(text.as_py())
        )
        for text in texts
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]
