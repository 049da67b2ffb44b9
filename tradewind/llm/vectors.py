"""Validate embeddings in Spark and convert them to double-precision matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, when


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` with its ``vector``, or null if it has no valid vector.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. Rows with a
    null id are dropped. Duplicate ids keep the lexicographically smallest valid vector.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vector = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), valid_vector.alias("vector")
    )
    return (
        vectors.filter(col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones."""
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * dimensions:
        return values.reshape(len(vectors), dimensions).astype(np.float64)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize non-zero vectors, rescaling them first to avoid overflow or underflow when squaring."""
    matrix = to_padded_matrix(vectors, dimensions)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
