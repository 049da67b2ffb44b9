"""Tests for both classifiers' held-out accuracy and for clause-level grammar scores. Toxic examples are synthetic."""

import zlib

import pytest
from pyspark.sql.functions import avg

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.side_by_side import parametrize_jobs
from tradewind.llm.queries import quality_scores, toxicity_scores
from tradewind.llm.tables import read_corpus_table
from tradewind.llm.toxicity import ToxicityModel
from tradewind.llm.toxicity_grammar import Lexicon, score_clauses
from tradewind.llm.transducers import Arc, Transducer

# Label column -> (scoring query, held-out fold, number of folds).
CLASSIFIERS = {"quality": (quality_scores, 2, 4), "toxic": (toxicity_scores, 1, 3)}


@parametrize_jobs(CLASSIFIERS)
def test_held_out_accuracy_is_high_for_both_classes(spark, large_sample_dir, name):
    scores_df = CLASSIFIERS[name][0](spark, large_sample_dir).filter("held_out")
    labeled_df = scores_df.join(
        read_corpus_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labeled_df.groupBy(name).agg(avg("predicted")).collect())
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.9


@parametrize_jobs(CLASSIFIERS)
def test_scores_depend_only_on_text_and_training_labels(spark, tmp_path, name):
    query, held_out_fold, num_folds = CLASSIFIERS[name]
    texts = [
        *(
            (
                generate_text(n, 60)
                if n % 4
                else f"{generate_text(n, 30)} gronk! $$$ ".upper() * 2
            )
            for n in range(200)
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (900, generate_text(0, 100_000)),
        (None, "no id"),
    ]
    held_out_ids = {
        n for n, _ in rows if zlib.crc32(str(n).encode()) % num_folds == held_out_fold
    }

    def compute_scores(flipped_ids, source):
        labels = [
            (
                n,
                int(bool(n % 4) != (n in flipped_ids)),
                int(bool(n % 4) == (n in flipped_ids)),
            )
            for n in range(200)
        ]
        labels += [
            labels[0],
            (None, 1, 1),
            (200, None, None),
            (201, 0, 0),
            (201, 1, 1),
            (202, 7, 7),
            (999, 1, 1),
        ]
        data_dir = write_corpus(
            tmp_path / name / str(source), [(*row, source) for row in rows], labels
        )
        return collect_sorted_rows(query(spark, data_dir))

    actual = compute_scores(set(), "web")
    assert actual == compute_scores(held_out_ids, None)
    assert [row[:2] for row in actual] == sorted(
        (n, n in held_out_ids) for n, _ in rows[:-1]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in actual
    )
    assert all(
        predicted == (bool(n % 4) == (name == "quality"))
        for n, _, _, predicted in actual
        if n < 200
    )


def test_unlabeled_corpus_uses_neutral_quality_score_and_default_toxicity_lexicon(
    spark, tmp_path
):
    data_dir = write_corpus(
        tmp_path, [(1, "You idiot."), (2, "A fine day."), (3, None)]
    )
    assert (
        collect_sorted_rows(quality_scores(spark, data_dir).select("score"))
        == [(0.5,)] * 3
    )
    assert collect_sorted_rows(
        toxicity_scores(spark, data_dir).select("doc_id", "predicted")
    ) == [(1, 1), (2, 0), (3, 0)]


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [1]),
        ("You are an IDIOT!", [2]),
        ("Idiot, that is you", [2]),
        ("You read that long book about an idiot", [1]),
        ("idiot and moron. Fine day; loser", [2, 1]),
        ("You aren’t an idiot", [0.2]),
        ("No, you idiot", [2]),
        ("It is not. Idiot", [1]),
        ("She said you are an idiot", [0.3]),
        ('The note: "Go away. Moron." Loser', [0.15, 1]),
        ("I will hurt you", [3]),
        ("We are going to find and kill them", [3]),
        ("I will never hurt you", [0.3]),
        ("Kill yourself", [3]),
        ("This will kill the process", [0.1]),
        ("Weeds kill your roses", []),
        ("They wrote that they will not hurt you", [0.045]),
        ("I told you, I will hurt you", [3]),
        ("We've said you are an idiot", [2]),
        ("I was told you are an idiot", [0.3]),
        ("I never said you are an idiot", [0.3]),
        ("She claims I called you an idiot", [0.3]),
        ("She said hello, but you are an idiot", [2]),
        ('She said "hello, but you are an idiot"', [0.3]),
        ("Not kind but scum", [1]),
    ],
)
def test_clause_weights_reflect_severity_and_context(text, weights):
    assert score_clauses(text.encode(), Lexicon())[0] == pytest.approx(weights)


def test_out_of_vocabulary_words_fall_back_to_stems():
    assert score_clauses(
        b"gronkish. gronker. gron", Lexicon({"gronker": 0.9}, {"gronk": 0.5})
    ) == ([0.5, 0.9], 3)


def test_detects_threat_at_end_of_long_text(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(0, 200_000) + ". I will hurt you"),
            (2, "I will not hurt you"),
        ],
    )
    assert collect_sorted_rows(
        docs_df.select("doc_id", ToxicityModel().score() >= 0.7)
    ) == [(1, True), (2, False)]


def test_composition_sums_over_all_intermediate_strings():
    noisy_channel = Transducer(
        [0],
        lambda state, symbol: [
            Arc(0, symbol, 0.9),
            Arc(0, "b" if symbol == "a" else "a", 0.1),
        ],
    )
    odd_b_acceptor = Transducer(
        [0], lambda parity, symbol: [Arc(parity ^ (symbol == "b"), symbol)], float
    )
    text = [[("a", 1.0)]] * 3
    assert noisy_channel.compose(odd_b_acceptor).weigh(text) == pytest.approx(
        3 * 0.9**2 * 0.1 + 0.1**3
    )
    assert noisy_channel.union(odd_b_acceptor).weigh(
        [*text, [("b", 1.0)]]
    ) == pytest.approx(2)
