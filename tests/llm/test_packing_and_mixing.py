"""Round-trip tests for sequence packing, and source mixing tests checked against exhaustive search."""

import itertools
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    reference_token_ids,
    generate_text,
    write_corpus,
)
from tradewind.llm.knapsack import fit_budget, solve_closest_subset_sum
from tradewind.llm.mixing import MixConfig, fixed_weights, mix_documents, plan_mix
from tradewind.llm.packing import pack_documents, build_padded_sequences
from tradewind.llm.packing_plan import (
    fit_patterns,
    nonnegative_least_squares,
    plan_packing,
    compute_padded_widths,
)
from tradewind.llm.queries import (
    TOKENIZER_FILE,
    pack_with_checksums,
    packed_pieces,
    source_mix,
)
from tradewind.llm.tokens import load_vocabulary


def test_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    patterns = rng.integers(30, size=(40, 3))
    counts = rng.random(30) * 100
    weights = rng.random(30) + 0.1
    selected, repeats = nonnegative_least_squares(patterns, counts, weights)
    design_matrix = np.array(
        [np.bincount(pattern, minlength=30) * weights for pattern in patterns]
    ).T
    neg_gradient = design_matrix.T @ (
        counts * weights - design_matrix[:, selected] @ repeats
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[selected]).max() < 1e-6
    )


def test_least_squares_finds_perfect_packing_that_greedy_misses():
    histogram = {7: 100, 6: 100, 5: 200, 4: 100, 3: 100}
    pattern_counts = {
        pattern: round(repeats)
        for pattern, repeats in fit_patterns(histogram, 15, depth=3).items()
    }
    assert (
        sum(pattern_counts.values())
        == sum(repeats for _, repeats in plan_packing(histogram, 15, depth=3))
        == 200
    )
    assert sum(repeats for _, repeats in plan_packing(histogram, 15, depth=1)) > 200


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.sampled_from([1, 7, 300, 4096]),
    st.dictionaries(st.integers(0, 4095), st.integers(1, 10**11), max_size=20),
)
def test_packing_plan_covers_histogram_exactly(window, counts):
    lengths = np.array(list(counts), np.int64) % window + 1
    widths = compute_padded_widths(lengths, window)
    assert np.all((lengths <= widths) & (widths <= lengths * 17 / 16))
    histogram = dict(zip(widths.tolist(), counts.values()))
    packed_counts = Counter()
    for pattern, repeats in plan_packing(histogram, window, depth=3):
        assert sum(pattern) <= window
        packed_counts.update(
            {width: count * repeats for width, count in Counter(pattern).items()}
        )
    assert packed_counts == histogram


def test_every_token_belongs_to_exactly_one_piece(spark, tmp_path, like_a_cluster):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 30_000), "a " * 4095, "a " * 4096]
        ),
        (3, "one"),
    ]
    pieces = packed_pieces(
        spark, write_corpus(tmp_path, [*rows, (None, "no id")])
    ).collect()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, ids in (
            (doc_id, reference_token_ids(text, 2)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 4096)
    ]
    assert collect_sorted_rows(piece[:5] for piece in pieces) == collect_sorted_rows(
        expected
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 4096
    )


def test_packed_pieces_does_not_shuffle_token_ids(
    spark, tmp_path, like_a_cluster, capsys
):
    packed_pieces(spark, write_corpus(tmp_path, enumerate(EDGE_CASE_TEXTS))).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any("ids#" in columns for columns in exchange_inputs)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, ""), (3, "one"), (3, "one"), (3, "a " * 5000), (None, "no id")],
    ],
)
def test_piece_checksums_match_token_ids(spark, rows):
    pieces_df = pack_with_checksums(documents(spark, rows))
    assert (
        pieces_df.columns
        == "doc_id start length ids_crc32 doc_tokens sequence_id offset ids".split()
    )
    expected = [
        (doc_id, checksum(ids[start : start + 4096]), ids[start : start + 4096])
        for doc_id, ids in (
            (doc_id, reference_token_ids(text, 2))
            for doc_id, text in rows
            if doc_id is not None
        )
        for start in range(0, len(ids), 4096)
    ]
    actual = [
        (piece.doc_id, piece.ids_crc32, np.frombuffer(piece.ids, "<u2").tolist())
        for piece in pieces_df.collect()
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_packing_preserves_documents_with_little_padding_for_skewed_lengths(spark):
    texts = [
        generate_text(0, 9) if doc_id % 3 else generate_text(doc_id, doc_id % 40)
        for doc_id in range(900)
    ]
    vocabulary = load_vocabulary(spark, TOKENIZER_FILE, end=2)
    pieces_df = pack_documents(
        documents(spark, enumerate(texts)), vocabulary, window=128
    )
    sequences = build_padded_sequences(
        pieces_df, vocabulary, window=128, pad_id=3
    ).collect()
    for sequence in sequences:
        ids = [
            token
            for doc_id in sequence.doc_ids
            for token in reference_token_ids(texts[doc_id], 2)
        ]
        assert np.frombuffer(sequence.ids, vocabulary.dtype).tolist() == ids + [3] * (
            128 - len(ids)
        )
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(range(900))
    assert sum(sum(sequence.lengths) for sequence in sequences) > 0.93 * 128 * len(
        sequences
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_closest_subset_sum_matches_exhaustive_search(histogram, budget):
    sizes, counts = np.array(sorted(histogram.items())).T
    selected_counts = solve_closest_subset_sum(sizes, counts, budget, seed=0)
    subset_sums = [
        int(np.dot(choice, sizes))
        for choice in itertools.product(*(range(count + 1) for count in counts))
    ]
    assert np.all(selected_counts <= counts) and selected_counts @ sizes == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_meets_large_budget_exactly_and_preserves_size_distribution():
    sizes = np.arange(3000)
    counts = 10**9 // (sizes + 1)
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget, seed=0)
    assert selected_counts @ sizes == budget and np.allclose(
        selected_counts[1:] / counts[1:], 1 / 3, atol=1e-3
    )


def test_fit_budget_selects_large_document_when_small_ones_are_insufficient():
    assert fit_budget(
        np.array([10, 900_000]), np.array([10_000, 1]), 950_000, seed=0
    ).tolist() == [5000, 1]


def test_targets_are_capped_at_twice_source_size_and_excess_is_redistributed(
    spark, tmp_path, like_a_cluster
):
    # In code point order, the sources B, a, b, c, null have weights 3, 1, 2, 3, 1. The budget is 1.5 * 200 words.
    word_counts = {
        "B": [10],
        "a": [*range(1, 13), 22],
        "b": [20, 25],
        "c": [0],
        None: [9] * 5,
    }
    doc_sizes = [
        (source, size) for source, sizes in word_counts.items() for size in sizes
    ]
    rows = [
        (doc_id, "x x\v" * size or None, source)
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]
    plan_df = source_mix(spark, write_corpus(tmp_path, [*rows, (None, "no id", "a")]))
    assert collect_sorted_rows(
        plan_df.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.max("copies")
        )
    ) == [
        (None, 45, 90.0, 90, 2),
        ("B", 10, 20.0, 20, 2),
        ("a", 100, 100.0, 100, 1),
        ("b", 45, 90.0, 90, 2),
        ("c", 0, 0.0, 0, 0),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    rows = [
        (n, "x " * (3 if n % 2 else n % 11), "hot" if n % 5 else "rare")
        for n in range(400)
    ]
    docs_df = documents(spark, [*rows, rows[1], (400, "x", "unwanted")])
    mix_config = MixConfig(fixed_weights({"hot": 1, "rare": 1}), share=0.6)
    plan = plan_mix(docs_df, mix_config).collect()
    for source in ("hot", "rare", "unwanted"):
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=0.5
        )

    configure({"spark.sql.shuffle.partitions": "3"})
    mixed_df = mix_documents(docs_df.repartition(5), mix_config)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [(row.doc_id, "own size") for row in plan for _ in range(row.copies)]
    assert collect_sorted_rows(
        mixed_df.select("doc_id", "size")
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        plan_mix(docs_df, replace(mix_config, seed=1))
    ) != collect_sorted_rows(plan)


def test_mix_upsamples_subset_of_duplicate_rows_to_meet_budget(spark):
    docs_df = documents(spark, [(1, "x x", "web")] * 10)
    assert (
        mix_documents(docs_df, MixConfig(fixed_weights({"web": 1}), share=1.3)).count()
        == 13
    )
