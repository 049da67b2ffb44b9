"""Small test corpora. All texts, labels and vectors are synthetic."""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)
LABEL_SCHEMA = pa.schema(dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()))
EMBEDDING_SCHEMA = pa.schema(dict(vec_id=pa.int64(), embedding=pa.list_(pa.float64())))

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "checksum copies document ids label node rank score size spans start stratum vector weight".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  Words",
    "He said: \"#1\" isn't it,it's 3.14,...A.B.",
    "ΟΔΟΣ İstanbul J̌ É ́x ǅ ß ẞ  日本語 🙂\x00\x1c",
    "<|endoftext|> <|ENDOFTEXT|>,x<|startoftext|>.",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma ne pi ro su ta ve".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def build_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        dict(
            zip(["doc_id", "text", "source"], row), n_chars=row[1] and len(row[1]) or 0
        )
        for row in rows
    ]
    return _with_conflicting_columns(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(build_documents_table(rows))


def build_embeddings_table(rows: Iterable[tuple]) -> pa.Table:
    return _with_conflicting_columns(
        pa.Table.from_pylist(
            [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
        )
    )


def write_corpus(
    output_dir: Path,
    texts: Iterable[tuple] = (),
    labels: Iterable[tuple] = (),
    vectors: Iterable[tuple] = (),
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_documents_table(texts), output_dir / "documents.parquet")
    label_records = [dict(zip(LABEL_SCHEMA.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, LABEL_SCHEMA), output_dir / "labels.parquet"
    )
    pq.write_table(build_embeddings_table(vectors), output_dir / "embeddings.parquet")
    return str(output_dir)


@cache
def tokenizer(
    name: str = "word_bpe_49k.json", plain_specials: bool = False
) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    hf_tokenizer.encode_special_tokens = plain_specials
    return hf_tokenizer


def reference_token_ids(text: str | None, end_id: int, *tokenizer_args) -> list[int]:
    return [
        *tokenizer(*tokenizer_args).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def _with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(table), pa.string())
        )
    return table
