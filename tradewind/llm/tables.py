"""Helpers for reading the corpus tables, stored at ``<data_dir>/<name>.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has 0/1 ``quality``
and ``toxic`` labels for a subset of documents. ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since results cannot reference them."""
    return documents.filter(col("doc_id").isNotNull())


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the input for Python tasks: non-null ``doc_id`` and ``text`` bytes, plus any ``extra_columns``."""
    return drop_null_doc_ids(documents).select(
        col("doc_id").cast("bigint"), text_bytes(), *extra_columns
    )
