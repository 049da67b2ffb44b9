"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus data directory. All stages except
the last preserve the input columns, regardless of their names. Every stage treats null text as empty, drops
rows with a null ``doc_id`` and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.mixing import mix_documents
from tradewind.llm.queries import (
    DECISION_THRESHOLD,
    DEFAULT_MIX,
    pack_with_checksums,
    train_quality_classifier,
)
from tradewind.llm.simhash import drop_near_duplicates
from tradewind.llm.substring_dedup import deduplicate_substrings
from tradewind.llm.tables import drop_null_doc_ids
from tradewind.session import materialize, scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``. Rows are scored independently."""
    return drop_null_doc_ids(docs).filter(
        train_quality_classifier(spark, sf_dir).score() >= DECISION_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each connected component of SimHash near-duplicates (Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long paragraphs and passages seen in an earlier document, and drop documents that become empty."""
    return deduplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the default source mix. Each row appears zero, one or two times."""
    return mix_documents(docs, DEFAULT_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return their pieces with token IDs and sequence positions."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the result to ``output`` or the shared directory.

    Each stage's output is materialized as Parquet and read back by the next stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), output)
