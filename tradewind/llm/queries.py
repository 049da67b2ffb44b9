"""Entry points that run each operator with production settings, given a SparkSession and a corpus directory."""

from __future__ import annotations

import logging
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, substring_index

from tradewind.llm.embedding_dedup import find_near_duplicate_vectors
from tradewind.llm.mixing import MixConfig, plan_mix, round_robin_weights
from tradewind.llm.multiprobe import find_nearest_neighbors
from tradewind.llm.packing import pack_documents
from tradewind.llm.quality import QualityModel, fit_quality_model
from tradewind.llm.separator_scan import count_tokens, write_flat_files
from tradewind.llm.simhash import find_simhash_components
from tradewind.llm.substring_dedup import remove_duplicate_spans, find_duplicate_spans
from tradewind.llm.tables import drop_null_doc_ids, read_corpus_table
from tradewind.llm.tasks import map_columns
from tradewind.llm.tokens import load_vocabulary
from tradewind.llm.toxicity import fit_toxicity_model
from tradewind.llm.wavelet_shards import write_wavelet_shards
from tradewind.session import new_work_dir

log = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
DECISION_THRESHOLD = 0.7
DEFAULT_MIX = MixConfig(round_robin_weights([3, 1, 2]), share=1.5, max_repeats=2)


@dataclass(frozen=True)
class Holdout:
    """A holdout split for ``label``: documents with ``crc32(doc_id) % folds == remainder`` are excluded from training."""

    label: str
    folds: int
    remainder: int

    def is_held_out(self) -> Column:
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
            == self.remainder
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_corpus_table(spark, data_dir, "labels").filter(
            ~self.is_held_out()
        )
        return labels.select("doc_id", col(self.label).alias("label"))

    def report(self, documents: DataFrame, score: Column) -> DataFrame:
        scored = drop_null_doc_ids(documents).select(
            "doc_id", self.is_held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
        )


QUALITY_HOLDOUT = Holdout("quality", folds=4, remainder=2)
TOXICITY_HOLDOUT = Holdout("toxic", folds=3, remainder=1)


def wavelet_token_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer: str = TOKENIZER_FILE,
) -> DataFrame:
    """Write all token ids as wavelet shards, read them back, and return each document's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary(spark, tokenizer, end=1)
    shards = write_wavelet_shards(
        documents, vocabulary, folder or new_work_dir(spark, "wavelet-shards")
    )
    n_tokens = (length("ids") / 4).cast("bigint").alias("n_tokens")
    return shards.documents().select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each chunk's position and checksum."""
    return pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).drop("ids")


def pack_with_checksums(
    documents: DataFrame, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Pack documents and add the CRC-32 of each chunk's token ids, encoded as little-endian uint32."""
    vocabulary = load_vocabulary(documents.sparkSession, tokenizer, end=2)
    dtype = vocabulary.dtype

    def compute_checksums(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(np.frombuffer(ids.as_py(), dtype).astype("<u4"))
                for ids in chunks
            ],
            pa.int64(),
        )

    checksum = map_columns(compute_checksums, "bigint", "ids")
    chunks = pack_documents(
        documents, vocabulary, window=4096, derived={"ids_crc32": checksum}
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        QUALITY_HOLDOUT.training_labels(spark, data_dir),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by how well it compresses with dictionaries of high- and low-quality text."""
    return QUALITY_HOLDOUT.report(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_classifier(spark, data_dir).score(),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1.5 times the corpus word count with source weights 3, 1, 2, and return each document's contribution."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity based on its insulting or threatening clauses."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return TOXICITY_HOLDOUT.report(
        documents,
        fit_toxicity_model(
            documents, TOXICITY_HOLDOUT.training_labels(spark, data_dir)
        ).score(),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every text after removing long paragraphs and passages that also appear in an earlier document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_spans(documents, find_duplicate_spans(documents)).drop(
        "document"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9, and keep the first of each cluster."""
    result = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    log.info(
        "The neighbor graph holds %.1f%% of the audited links.", 100 * result.recall
    )
    return result.rows


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of three-word shingles differ in at most two bits."""
    components = find_simhash_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    result = find_nearest_neighbors(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10
    )
    log.info(
        "%s finds %.1f%% of the tuning queries' true neighbors.",
        result.hashing,
        100 * result.recall,
    )
    return result.rows


def token_counts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer: str = TOKENIZER_FILE,
) -> DataFrame:
    """Write all documents to flat token files, then count each document's tokens by scanning for separators."""
    folder = folder or new_work_dir(spark, "flat-tokens")
    vocabulary = load_vocabulary(
        spark, tokenizer, end="<|endoftext|>", plain_specials=True
    )
    manifest = write_flat_files(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, folder
    )
    counts = count_tokens(spark, folder, vocabulary.end_id, vocabulary.dtype)
    counts_with_file = counts.withColumn("file", substring_index("path", "/", -1))
    return counts_with_file.join(manifest, ["file", "ordinal"]).select(
        "doc_id", "n_tokens"
    )
