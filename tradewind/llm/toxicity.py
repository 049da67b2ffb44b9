"""A toxicity classifier that scores clauses matched by a weighted pattern grammar."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, left, length, lit, log, log1p

from tradewind.llm.calibration import Calibration, calibrate, sample_labelled_documents
from tradewind.llm.tables import text_bytes
from tradewind.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_columns,
    slice_by_text_bytes,
)
from tradewind.llm.toxicity_grammar import (
    STEM_LENGTH,
    Lexicon,
    score_clauses,
    extract_words,
)
from tradewind.session import Materializer, scratch

# Likelihood-ratio (G-test) threshold, exceeded by chance for about one word in 30,000.
_SIGNIFICANCE_THRESHOLD = 16.0
# An insult must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_LIFT = 10.0
# Used without labels: a single untargeted insult is just enough to score a text as likely toxic.
_DEFAULT_CALIBRATION = Calibration(-3.0, (6.0, 0.0))

_FEATURES_TYPE = pa.struct(
    {"weight": pa.float64(), "clauses": pa.int64(), "words": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon = Lexicon()
    calibration: Calibration = _DEFAULT_CALIBRATION

    def evidence(self) -> Column:
        """Return a struct for ``text``: total match ``weight`` and counts of matching ``clauses`` and all ``words``."""
        schema = "weight double, clauses bigint, words bigint"
        return map_columns(
            partial(_extract_features, self.lexicon), schema, text_bytes()
        )

    def features(self) -> list[Column]:
        evidence = self.evidence()
        return [log1p(evidence["weight"]), log1p(evidence["words"])]

    def score(self) -> Column:
        """Return the document-level toxicity probability of the ``text`` column. Null is scored as empty text."""
        return self.calibration.probability(self.features())


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon = Lexicon(),
    max_per_label: int = 10_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on documents labelled toxic (1) or clean (0), using at most ``max_per_label`` per class.

    Up to ``max_terms`` words and ``max_terms`` stems associated with toxic documents are added to the lexicon
    as insults. The total clause weight is then calibrated against the labels, controlling for text length because
    long texts have more chance matches. If either class has no examples, the lexicon is used as given.
    """
    with scratch(documents.sparkSession) as materialize:
        sample = sample_labelled_documents(
            documents, labels, max_per_label, materialize
        )
        class_stats = sorted(
            sample.groupBy("label", "weight").agg(count("*").alias("size")).collect()
        )
        if len(class_stats) < 2:
            return ToxicityModel(lexicon)
        model = ToxicityModel(
            _extend_lexicon(lexicon, sample, class_stats, max_terms, materialize)
        )
        return replace(model, calibration=calibrate(sample, model.features()))


def _extend_lexicon(
    lexicon: Lexicon,
    sample: DataFrame,
    class_stats: list[Row],
    max_terms: int,
    materialize: Materializer,
) -> Lexicon:
    """Add words associated with toxic texts, plus toxic stems of words too rare to be significant on their own."""
    sum_exprs = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    partial_counts = map_batches(
        sample.select("label", "text"),
        _count_words,
        "term string, clean bigint, toxic bigint",
    )
    word_counts = materialize(
        partial_counts.filter(~col("term").isin(*lexicon.roles))
        .groupBy("term")
        .agg(*sum_exprs)
    )

    # Expected class proportions of the documents containing a word, if the word is independent of the label.
    clean, toxic = class_stats
    priors = {
        "clean": clean.size / (clean.size + toxic.size),
        "toxic": toxic.size / (clean.size + toxic.size),
    }
    doc_freq = col("clean") + col("toxic")
    g_statistic = 2 * sum(
        col(label) * log(greatest(label, lit(1)) / doc_freq / prior)
        for label, prior in priors.items()
    )
    is_toxic_term = (g_statistic >= _SIGNIFICANCE_THRESHOLD) & (
        col("toxic") / toxic.size >= _MIN_LIFT * col("clean") / clean.size
    )
    precision = col("toxic") / (
        col("toxic") + (col("clean") + 0.5) * clean.weight / toxic.weight
    )

    def collect_top_terms(term_counts: DataFrame) -> dict[str, float]:
        top_terms = (
            term_counts.filter(is_toxic_term)
            .orderBy(g_statistic.desc(), "term")
            .limit(max_terms)
        )
        return dict(top_terms.select("term", precision).collect())

    remaining_words = word_counts.filter(
        ~is_toxic_term & (length("term") >= STEM_LENGTH)
    )
    stem_counts = remaining_words.groupBy(
        left("term", lit(STEM_LENGTH)).alias("term")
    ).agg(*sum_exprs)
    return replace(
        lexicon,
        insults={**lexicon.insults, **collect_top_terms(word_counts)},
        stems={**lexicon.stems, **collect_top_terms(stem_counts)},
    )


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in slice_by_text_bytes(batches, 2**23):
        clean, toxic = doc_freq_by_label = Counter(), Counter()
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            doc_freq_by_label[label].update(set(extract_words(text)))
        terms = list(clean.keys() | toxic.keys())
        yield terms, [clean.get(term, 0) for term in terms], [
            toxic.get(term, 0) for term in terms
        ]


def _extract_features(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    scores = (score_clauses(text.as_py(), lexicon) for text in texts)
    return pa.array(
        [(sum(weights, 0.0), len(weights), num_words) for weights, num_words in scores],
        _FEATURES_TYPE,
    )
