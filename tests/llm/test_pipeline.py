"""End-to-end test of the pipeline stages, and empty-input tests for every query."""

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    write_corpus,
)
from tests.side_by_side import parametrize_jobs
from tradewind.llm.__main__ import QUERIES
from tradewind.session import materialize

ALL_JOBS = {**QUERIES, "pipeline": corpus_pipeline.run}


def test_each_stage_produces_expected_output(spark, tmp_path):
    # Every fourth labeled document is synthetic spam.
    texts = {
        n: generate_text(n, 120) if n % 4 else f"BUY {n} NOW!!! $$$ " * 30
        for n in range(160)
    }
    texts |= {200: texts[1], 201: f"{generate_text(201, 90)} {texts[2]}"} | dict(
        enumerate(EDGE_CASE_TEXTS, start=300)
    )
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in texts.items()]
    labels = [(n, int(n % 4 > 0), 0) for n in range(160)]
    data_dir = write_corpus(tmp_path, [*rows, rows[5], (None, texts[3], "a")], labels)

    input_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, near_deduped, substring_deduped, mixed, pieces = stage_outputs

    clean_ids = [n for n in range(160) if n % 4]
    assert sorted(row.doc_id for row in filtered if row.doc_id < 300) == sorted(
        [*clean_ids, 5, 200, 201]
    )
    assert sorted(row.doc_id for row in near_deduped if row.doc_id < 300) == [
        *clean_ids,
        201,
    ]
    assert {row[:2] for row in substring_deduped} - {
        row[:2] for row in near_deduped
    } == {(201, generate_text(201, 90))}
    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len((row.text or "").encode().split()) for row in stage_rows)
        for stage_rows in (substring_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) < 180
    packed = sorted(
        (piece.doc_id, np.frombuffer(piece.ids, "<u2").tolist()) for piece in pieces
    )
    assert packed == sorted(
        (row.doc_id, reference_token_ids(row.text, 2)) for row in mixed
    )


@parametrize_jobs(ALL_JOBS)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert ALL_JOBS[name](spark, write_corpus(tmp_path / name)).collect() == []
