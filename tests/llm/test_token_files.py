"""Tests for tokenization, wavelet shards and separator scans against the reference tokenizer and plain arrays."""

import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import substring

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    reference_token_ids,
    generate_text,
    write_corpus,
)
from tradewind.llm import tokens
from tradewind.llm.queries import TOKENIZER_FILE, token_counts, wavelet_token_shards
from tradewind.llm.separator_scan import count_tokens, write_flat_files
from tradewind.llm.shared_files import write_file_atomically
from tradewind.llm.tokens import load_vocabulary
from tradewind.llm.wavelet_matrix import BLOCK_BITS, WaveletMatrix, serialize_shard
from tradewind.llm.wavelet_shards import WaveletShards, write_wavelet_shards

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)], start=-2),
    (4, "a second text"),
    (50, "twice"),
    (50, "twice"),
]
SORTED_ROWS = sorted(ROWS, key=lambda row: (row[0], (row[1] or "").encode()))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, TOKENIZER_FILE, end=1)


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(
        pa.array([(text or "").encode() for text in texts], pa.binary())
    )
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("plain_specials", [False, True])
def test_edge_case_encoding_matches_reference_tokenizer(spark, name, plain_specials):
    vocabulary = load_vocabulary(spark, name, 7, plain_specials)
    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[:-1], []):
        assert encode_texts(vocabulary, texts) == [
            reference_token_ids(text, 7, name, plain_specials) for text in texts
        ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aJIsT'.,1 \n\ť̇é") | st.text()))
def test_word_cache_does_not_change_token_ids(vocabulary, texts):
    assert encode_texts(vocabulary, texts) == [
        reference_token_ids(text, 1) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    for text in (generate_text(seed, 500) for seed in range(4)):
        assert encode_texts(vocabulary, [text]) == [reference_token_ids(text, 1)]


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(1, 1), (9, 2), (BLOCK_BITS, 256), (2 * BLOCK_BITS + 5, 200_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, symbols):
    rng = np.random.default_rng(length)
    ids = np.where(
        rng.random(length) < 0.2, 0, rng.integers(symbols, size=length)
    ).astype("<u4")
    shard = WaveletMatrix(
        pa.BufferReader(
            b"".join(serialize_shard(ids, np.array([5]), np.array([0, length])))
        )
    )
    positions = np.append(rng.integers(length, size=50), length - 1)
    assert np.array_equal(shard.decode(), ids)
    assert np.array_equal(shard.access(positions), ids[positions])
    for token in (0, ids[-1], symbols):
        assert np.array_equal(shard.occurrences(token), np.flatnonzero(ids == token))
        assert shard.count(token) == np.count_nonzero(ids == token)
        assert shard.count(token, length // 3, length - 1) == np.count_nonzero(
            ids[length // 3 : -1] == token
        )


def test_wavelet_matrix_rejects_invalid_shard_file():
    with pytest.raises(ValueError, match="not a wavelet shard"):
        WaveletMatrix(pa.BufferReader(bytes(100)))


def test_shards_round_trip_all_documents_in_id_order(spark, tmp_path, like_a_cluster):
    encoded_docs = [reference_token_ids(text, 1) for _, text in SORTED_ROWS]
    offsets = itertools.accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(SORTED_ROWS, offsets, encoded_docs)
    ]
    assert (
        collect_sorted_rows(
            wavelet_token_shards(
                spark, write_corpus(tmp_path, [*ROWS[::-1], (None, "no id")])
            )
        )
        == expected
    )


def test_shards_are_compressed_and_searchable(spark, vocabulary, home):
    write_wavelet_shards(documents(spark, ROWS), vocabulary, home, shard_tokens=10)
    shards = WaveletShards(spark, home)
    files = list(Path(home).glob("*.wavelet"))
    token_rows = [
        (doc_id, offset, token)
        for doc_id, text in SORTED_ROWS
        for offset, token in enumerate(reference_token_ids(text, 1))
    ]
    assert len(files) == shards.manifest.count() > 3
    assert sum(file.stat().st_size for file in files) < 1.5 * len(token_rows)

    end_tokens = [
        (position, doc_id, offset)
        for position, (doc_id, offset, token) in enumerate(token_rows)
        if token == 1
    ]
    assert collect_sorted_rows(shards.occurrences(1)) == end_tokens
    assert collect_sorted_rows(shards.counts([1, 49_000])) == [
        (1, len(end_tokens)),
        (49_000, 0),
    ]
    assert collect_sorted_rows(shards.tokens_between(3, 200)) == [
        (position, token_rows[position][2]) for position in range(3, 200)
    ]


def test_flat_file_token_counts_match_reference_tokenizer(
    spark, tmp_path, like_a_cluster
):
    expected = [
        (doc_id, len(reference_token_ids(text, 0, TOKENIZER_FILE, True)))
        for doc_id, text in ROWS
    ]
    assert collect_sorted_rows(
        token_counts(spark, write_corpus(tmp_path, [*ROWS, (None, "no id")]))
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u4", 3), ("<u2", 100)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    for name, ids in {
        "a": [9, 9, 1, 1, 1, 1, 1, 1, 1, 9, 1, 9],
        "b": [1, 9, 1, 1, 1],
        "empty": [],
    }.items():
        np.array(ids, dtype).tofile(tmp_path / f"{name}.tokens")
    counts_df = count_tokens(spark, str(tmp_path), 9, dtype, block_tokens=block_tokens)
    assert collect_sorted_rows(
        counts_df.withColumn("path", substring("path", -8, 1))
    ) == [
        ("a", 0, 0, 1, True),
        ("a", 1, 1, 1, True),
        ("a", 2, 2, 8, True),
        ("a", 3, 10, 2, True),
        ("b", 0, 0, 2, True),
        ("b", 1, 2, 3, False),
    ]


def test_write_flat_files_rejects_separator_token_in_text(spark, home):
    vocabulary = load_vocabulary(
        spark, TOKENIZER_FILE, end=reference_token_ids("one", 0)[0]
    )
    with pytest.raises(PythonException, match="cannot separate documents"):
        write_flat_files(documents(spark, [(1, "one")]), vocabulary, home)


def test_task_retries_write_each_document_exactly_once(spark, home, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    real_vocabulary = load_vocabulary(spark, TOKENIZER_FILE, "<|endoftext|>")
    batch_counter = iter(range(100))

    class FailingVocabulary:
        end_id = real_vocabulary.end_id

        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0 and next(batch_counter) == 1:
                raise OSError("the executor is gone")
            return real_vocabulary.encode(texts)

    doc_index_df = write_flat_files(
        documents(spark, [(n, "one two") for n in range(20)]).repartition(2),
        FailingVocabulary(),
        home,
    )
    assert collect_sorted_rows(doc_index_df.select("doc_id")) == [
        (n,) for n in range(20)
    ]
    assert (
        collect_sorted_rows(
            count_tokens(spark, home, real_vocabulary.end_id).select("n_tokens")
        )
        == [(3,)] * 20
    )


def test_atomic_write_is_idempotent_and_preserves_published_files(tmp_path):
    first_name, retry_name, other_name = (
        write_file_atomically(str(tmp_path), "0", ".bin", [content])
        for content in (b"a", b"a", b"b")
    )
    assert first_name == retry_name != other_name
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        first_name: b"a",
        other_name: b"b",
    }
